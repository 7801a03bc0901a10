"""The robust estimates against all subsets of small groups."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from cohortwise.llm import quality


def least_determinant(x: np.ndarray, share: float) -> tuple[float, np.ndarray]:
    """Over all subsets of the wanted size: the least logarithm of a determinant, and that subset's mean."""
    floors = np.array(list(quality.FEATURES.values()))
    q = quality.chi_square_quantile(share, len(floors))
    spread = share / quality.chi_square_cdf(q, len(floors) + 2)
    found = []
    for subset in combinations(range(len(x)), int(np.ceil(share * len(x)))):
        inside = x[list(subset)]
        covariance = np.cov(inside.T, bias=True) * spread + np.diag(floors**2)
        found.append((np.linalg.slogdet(covariance)[1], subset))
    size, subset = min(found)
    return size, x[list(subset)].mean(0)


def test_estimates_have_the_least_determinant_of_all_subsets(spark):
    dice = np.random.default_rng(5)
    groups = {}
    for name, outliers in (("a", 0), ("b", 2), ("c", 3), (None, 3)):
        x = dice.normal((1.5, 0.3, 0.4, 0.5), (0.3, 0.2, 0.3, 0.4), (12, 4))
        x[:outliers] += dice.normal(6, 1, (outliers, 4))
        groups[name] = np.round(x * quality.UNIT).astype(int)
    rows = [(name, "s", *map(int, row)) for name, x in groups.items() for row in x]
    points = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{f} bigint" for f in quality.FEATURES))
    found = quality.fit_robust_estimates(points, ["lang", "source"], prior=0, settled=1e-9).collect()
    assert {r.lang for r in found} == set(groups) and len(found) == 4
    for row in found:
        size, centre = least_determinant(groups[row.lang] / quality.UNIT, 0.75)
        if row.lang == "a":  # without outliers many subsets are nearly as good
            assert size - 1e-9 <= row["size"] <= size + 1.0
        else:
            assert row["size"] == pytest.approx(size, abs=0.35) and np.abs(row.centre - centre).max() < 0.3
