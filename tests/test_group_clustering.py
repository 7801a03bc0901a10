"""K-means within groups, checked against plain NumPy, with groups of one and of many blocks."""

from __future__ import annotations

import numpy as np
import pytest
from cohortwise.operators.block_clustering import descend
from cohortwise.operators.clustering import VectorSpec
from cohortwise.plans import segmentation


def plain_silhouette(x, labels):
    scores = []
    for i, own in enumerate(labels):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        means = {c: d[labels == c].sum() / ((labels == c).sum() - (c == own)) for c in set(labels) if (labels == c).sum() > (c == own)}
        a, b = means.pop(own, None), min(means.values(), default=0)
        scores.append(0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    return np.mean(scores)


def plain_descent(x, centres):
    """Lloyd's algorithm with every distance computed at every iteration."""
    for iteration in range(1, 1000):
        labels = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        means = np.array([x[labels == c].mean(0) if (labels == c).any() else centres[c] for c in range(len(centres))])
        if np.allclose(means, centres, rtol=0, atol=1e-9):
            return labels, iteration
        centres = means


@pytest.mark.parametrize("k", [2, 5, 8])
def test_bounds_save_distances_and_change_no_label(k):
    dice = np.random.default_rng(k)
    x = np.vstack([dice.normal(c, 1.0, (400, 6)) for c in (0, 2, 4, 7)] + [np.zeros((50, 6))])
    starts = x[dice.choice(len(x), k, replace=False)]
    _, labels, computed = descend(x, starts)
    expected, iterations = plain_descent(x, starts)
    assert (labels == expected).all()
    assert computed < 0.7 * len(x) * k * iterations


@pytest.fixture(scope="module")
def groups():
    dice = np.random.default_rng(3)
    return {
        "clouds": np.vstack([dice.normal(c, 0.3, (60, 3)) for c in (0, 5, 10, 20)]),
        "pairs": np.repeat([[0.0, 0, 0], [9, 9, 9]], 5, axis=0),
        "equal": np.ones((4, 3)),
        "three": dice.normal(0, 1, (3, 3)),
        "two": dice.normal(0, 1, (2, 3)),
        "noise": dice.normal(0, 1, (70, 3)),
        None: np.zeros((5, 3)),
    }


def test_schools_are_segmented_by_themselves(spark, sf0001):
    found = segmentation.segment_each_school(spark, sf0001, n_init=2).toPandas()
    records = segmentation._records(spark, sf0001).select("record_id", "school").toPandas().dropna()
    sizes = records["school"].str.strip().str.upper().value_counts()
    assert len(found) == sizes[sizes >= 3].sum()
    for school, members in found.groupby("school"):
        assert sizes[school] == len(members) and set(members["Cluster"]) == set(range(members["k"].iloc[0]))
