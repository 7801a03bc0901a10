"""Clustering queries on the smallest tables against brute-force NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortwise.plans import segmentation as sg
from cohortwise.sources.tables import read_published
from test_segmentation import brute_silhouette


@pytest.fixture(scope="module")
def vectors(spark, sf0001):
    rows = sg.assemble_features(spark, sf0001).orderBy("record_id").collect()
    ids = np.array([r["record_id"] for r in rows])
    x = np.array([r["features"] for r in rows])
    return ids, x


def _seeded_labels(x, k):
    centers = x[:k]
    d = ((x[:, None, :] - centers[None]) ** 2).sum(-1)
    return d.argmin(1)


def _inertia(x, labels):
    return sum(((x[labels == c] - x[labels == c].mean(0)) ** 2).sum() for c in set(labels))


def test_vectors_have_one_level_per_block(vectors, spark, sf0001):
    _, x = vectors
    p = sg.prepared(spark, sf0001)
    for off, stat in zip(p.prep.offsets, p.prep.categorical):
        assert np.all(x[:, off:off + stat.n_levels].sum(1) == 1.0)
    assert x.shape[1] == p.prep.width


def test_seeded_assignment(spark, sf0001, vectors):
    ids, x = vectors
    got = {r["record_id"]: r["Cluster"] for r in sg.assign_clusters(spark, sf0001).collect()}
    expected = _seeded_labels(x, 2)
    assert [got[i] for i in ids] == expected.tolist()


def test_seeded_inertia_and_silhouette(spark, sf0001, vectors):
    _, x = vectors
    inertia = {r["k"]: r["inertia"] for r in sg.kmeans_inertia(spark, sf0001).collect()}
    sil = {r["k"]: r["silhouette_score"] for r in sg.silhouette(spark, sf0001).collect()}
    for k in range(2, 9):
        labels = _seeded_labels(x, k)
        assert math.isclose(inertia[k], _inertia(x, labels), rel_tol=1e-9)
        if len(set(labels)) >= 2:
            assert math.isclose(sil[k], brute_silhouette(x, labels), abs_tol=1e-9)


def _kmeans_best(x, k, starts, rng):
    best = math.inf
    for _ in range(starts):
        centers = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d = ((x[:, None, :] - np.array(centers)[None]) ** 2).sum(-1).min(1)
            centers.append(x[rng.choice(len(x), p=d / d.sum())])
        c = np.array(centers)
        for _ in range(300):
            lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([x[lab == j].mean(0) if np.any(lab == j) else c[j] for j in range(k)])
            if np.allclose(new, c, rtol=0, atol=1e-12):
                break
            c = new
        best = min(best, _inertia(x, lab))
    return best


def test_kmeans_fit_conditions(spark, sf0001, vectors):
    ids, x = vectors
    got = {r["record_id"]: r["Cluster"] for r in sg.kmeans_fit(spark, sf0001).collect()}
    labels = np.array([got[i] for i in ids])
    assert set(labels) == {0, 1}
    means = np.array([x[labels == c].mean(0) for c in range(2)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(x)), labels] <= d.min(1) * (1 + 1e-6) + 1e-12)
    assert _inertia(x, labels) <= 1.02 * _kmeans_best(x, 2, 20, np.random.default_rng(0))


def _frame(df):
    return df.toPandas().set_index("record_id").sort_index()


def test_summary_interpretation_and_points_of_seeded_clusters(spark, sf0001, vectors):
    ids, x = vectors
    labels = _seeded_labels(x, 2)
    points = _frame(sg.cluster_points(spark, sf0001)).loc[ids]
    assert np.allclose(points[["x", "y"]], x[:, :2]) and (points["Cluster"] == labels).all()

    domain = _frame(sg._domain(spark, sf0001)).loc[ids].groupby(labels).mean()
    found = sg.cluster_interpretation(spark, sf0001).toPandas().set_index("Cluster")
    assert np.abs(found[["GPA", "Attendance", "Workload"]] - domain).to_numpy().max() <= 0.005 + 1e-9
    low = [found[c] < found[c].mean() for c in ("GPA", "Attendance")]
    names = {(True, True): "At-risk", (False, False): "Higher-performing"}
    assert all(found["Interpretation"][c].startswith(names.get((low[0][c], low[1][c]), "Mixed")) for c in found.index)


def test_model_selection_and_the_chosen_k(spark, sf0001, vectors):
    ids, x = vectors
    selection = sg.kmeans_model_selection(spark, sf0001, n_init=5).toPandas().set_index("k")
    assert list(selection.index) == list(range(2, 9)) and selection["inertia"].is_monotonic_decreasing
    best = sg.best_k(spark, sf0001, n_init=5).first()
    assert best.best_k == selection["silhouette_score"].idxmax()
    assert math.isclose(best.silhouette_score, selection["silhouette_score"].max(), abs_tol=1e-9)

    both = _frame(sg.rules_beside_segments(spark, sf0001, n_init=5)).loc[ids]
    labels = both["Cluster"].to_numpy()
    assert math.isclose(brute_silhouette(x, labels), best.silhouette_score, abs_tol=1e-9)
    assert math.isclose(_inertia(x, labels), selection["inertia"][best.best_k], rel_tol=1e-9)
    assert (both.groupby("Cluster")["Interpretation"].nunique() == 1).all()


def test_new_terms_get_the_nearest_earlier_centre(spark, sf0001, scratch_dir):
    found = _frame(sg.assign_new_term(spark, sf0001, n_init=5, out_dir=scratch_dir))
    centres = np.array([r.center for r in read_published(spark, scratch_dir, "centers").orderBy("Cluster").collect()])
    x = _frame(sg.apply_preprocessor(spark, sf0001)).loc[found.index]
    distances = np.sqrt(((np.stack(x["features"])[:, None] - centres) ** 2).sum(2))
    assert (distances.argmin(1) == found["Cluster"]).all() and np.allclose(distances.min(1), found["distance"])

    records = sg._records(spark, sf0001).select("record_id", "student_id", "term", "submitted_at").toPandas()
    current = records.sort_values(["submitted_at", "record_id"]).groupby(["student_id", "term"]).last().reset_index()
    current["to_term"] = current.sort_values("term").groupby("student_id")["term"].shift(-1)
    expected = current.dropna(subset="to_term").groupby(["term", "to_term"]).size()
    stability = sg.segment_stability(spark, sf0001, n_init=5).toPandas().set_index(["from_term", "to_term"])
    assert stability["n_students"].to_dict() == expected.to_dict()
    assert (stability["n_same"] <= stability["n_students"]).all() and stability["n_same"].sum() > 0


def test_drift_matches_a_plain_comparison(spark, sf0001):
    found = sg.intake_drift(spark, sf0001).toPandas().set_index(["term", "column_name"])
    df = sg._records(spark, sf0001)
    layout = sg.prep.select_features(df)
    plain = df.select("term", *[sg.prep.numeric_value(df, c).alias(c) for c in layout.numeric], *layout.categorical).toPandas()
    old = plain[plain["term"] <= sg.TRAIN_LAST_TERM]
    assert set(found.index) == {(t, c) for t in set(plain["term"]) - set(old["term"]) for c in (*layout.numeric, *layout.categorical)}
    for (term, column), row in found.iterrows():
        a, b = old[column], plain[plain["term"] == term][column]
        assert math.isclose(row.missing_before, a.isna().mean()) and math.isclose(row.missing_after, b.isna().mean(), abs_tol=1e-12)
        a, b = a.dropna(), b.dropna()
        if column in layout.numeric:
            difference = max(abs((a <= v).mean() - (b <= v).mean()) for v in {*a, *b})
            assert math.isnan(row.unseen_share)
        else:
            shares = a.value_counts(normalize=True).sub(b.value_counts(normalize=True), fill_value=0)
            difference = shares.abs().sum() / 2
            assert math.isclose(row.unseen_share, (~b.isin(set(a))).mean(), abs_tol=1e-9)
        assert math.isclose(row.difference, difference, abs_tol=1e-9), column
