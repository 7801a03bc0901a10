"""Feature preparation, k-means, silhouette and cluster summaries."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.operators import clustering as cl
from cohortwise.operators import prepare as prep
from cohortwise.operators.block_clustering import distance_sums
from cohortwise.session import stable
from cohortwise.sources.intake import read_intake


def _numeric_rows(spark, points):
    rows = [(i, [float(v) for v in p], []) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "record_id long, num array<double>, codes array<int>")


def brute_silhouette(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_scale_and_impute(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, "b"), (2, 3.0, 5.0, "a"), (3, None, 5.0, "b"),
                                (4, 2.0, 5.0, "a"), (5, 2.0, 5.0, None)],
                               "record_id long, x double, y double, c string")
    layout = prep.FeatureLayout(["x", "y"], ["c"], ["record_id"])
    p = prep.fit_preprocessor(df, layout)
    assert p.numeric[0].fill == 2.0 and p.numeric[1].scale == 1.0
    assert p.categorical[0].fill == "a" and p.categorical[0].levels == ["a", "b"]
    rows = {r["record_id"]: r for r in prep.scaled_columns(df, p).collect()}
    assert rows[2]["y"] == 0.0
    feats = {r["record_id"]: r["f"] for r in
             prep.compact_columns(df, p).select("record_id", prep.dense_features(p).alias("f")).collect()}
    assert feats[5][2:] == [1.0, 0.0]
    unseen = spark.createDataFrame([(9, 1.0, 1.0, "z")], "record_id long, x double, y double, c string")
    assert prep.compact_columns(unseen, p).select(prep.dense_features(p).alias("f")).first()["f"][2:] == [0.0, 0.0]


def test_long_level_lists_stay_in_tables(spark):
    """Columns whose levels are joined from a table get the same vectors, levels and one-hot blocks."""
    df = spark.createDataFrame([(i, float(i), f"v{i * 7 % 40:02d}" if i % 9 else None, "ab"[i % 2]) for i in range(90)]
                               + [(90, 1.0, "é", "b"), (91, 1.0, "", "a")], "record_id long, x double, many string, few string")
    layout = prep.FeatureLayout(["x"], ["many", "few"], [])
    listed = prep.fit_preprocessor(df, layout)
    joined = prep.Preprocessor(listed.numeric, prep.fit_categorical(df, layout.categorical, most_listed=10))
    assert joined.categorical[0].levels is None and joined.categorical[1].levels == ["a", "b"]
    assert (joined.width, joined.offsets) == (listed.width, listed.offsets)
    new = df.union(spark.createDataFrame([(99, 2.0, "unseen", None)], df.schema))

    def vectors(p):
        rows = prep.compact_columns(new, p).select("record_id", prep.dense_features(p).alias("dense"), prep.sparse_features(p).alias("sparse"))
        return {r["record_id"]: r for r in rows.collect()}

    expected, found = vectors(listed), vectors(joined)
    assert expected == found and len(found) == 93
    for row in found.values():
        dense = np.zeros(row["sparse"]["size"])
        dense[row["sparse"]["indices"]] = row["sparse"]["values"]
        assert dense.tolist() == row["dense"]
    assert sorted(joined.to_table(spark).collect()) == sorted(listed.to_table(spark).collect())
    assert sorted(prep.one_hot_columns(new, joined).select("record_id", "many_onehot").collect()) == sorted(
        prep.one_hot_columns(new, listed).select("record_id", "many_onehot").collect())


def test_scale_law(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0)], "record_id long, x double")
    p = prep.fit_preprocessor(df, prep.FeatureLayout(["x"], [], []))
    assert sorted(r["x"] for r in prep.scaled_columns(df, p).collect()) == [-1.0, 1.0]


def test_silhouette_small_case(spark):
    data = _numeric_rows(spark, [[0.0], [1.0], [4.0], [5.0]]).withColumn(
        "labels", F.array(F.when(F.col("record_id") < 2, 0).otherwise(1)))
    scores = cl.silhouette_scores(data, cl.VectorSpec.numeric_only(1), [2], block_rows=2)
    assert math.isclose(scores[2], 0.746032, abs_tol=1e-6)


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 3))
    x[5] = x[6]  # a duplicate vector
    lab3 = (np.arange(120) * 7) % 3
    lab2 = (np.arange(120) * 5) % 2
    rows = [(i, x[i].tolist(), [], [int(lab2[i]), int(lab3[i])]) for i in range(120)]
    df = spark.createDataFrame(rows, "record_id long, num array<double>, codes array<int>, labels array<int>")
    scores = cl.silhouette_scores(df, cl.VectorSpec.numeric_only(3), [2, 3], block_rows=25)
    assert math.isclose(scores[2], brute_silhouette(x, lab2), abs_tol=1e-9)
    assert math.isclose(scores[3], brute_silhouette(x, lab3), abs_tol=1e-9)


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(0)
    centers = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    pts = np.vstack([c + rng.normal(scale=0.5, size=(40, 2)) for c in centers])
    data = stable(_numeric_rows(spark, pts.tolist()).repartition(4))
    spec = cl.VectorSpec.numeric_only(2)
    best = cl.kmeans_many(data, spec, [2, 3, 4], n_init=5, seed=1)
    assert all(r.converged for r in best.values())
    labelled = cl.assign_nearest(data, spec, {k: best[k].centers for k in (2, 3, 4)},
                                 ["record_id", "num", "codes"])
    rows = sorted(labelled.collect(), key=lambda r: r["record_id"])
    lab3 = np.array([r["labels"][1] for r in rows])
    assert len(set(lab3[:40])) == 1 and len(set(lab3[40:80])) == 1 and len(set(lab3)) == 3
    scores = cl.silhouette_scores(labelled, spec, [2, 3, 4])
    assert max(scores, key=lambda k: (scores[k], -k)) == 3
    # Fixed point: each point is nearest to the mean of its own cluster.
    means = np.array([pts[lab3 == c].mean(0) for c in range(3)])
    d = ((pts[:, None, :] - means[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(pts)), lab3] <= d.min(1) * (1 + 1e-6) + 1e-12)


def test_interpretation(spark):
    summary = spark.createDataFrame([(0, 3.0, 95.0, 1.0), (1, 1.0, 75.0, 1.0), (2, 3.0, 70.0, 1.0)],
                                    "Cluster int, GPA double, Attendance double, Workload double")
    got = {r["Cluster"]: r["Interpretation"] for r in cl.interpret_clusters(summary).collect()}
    assert got == {0: cl.HIGHER, 1: cl.AT_RISK, 2: cl.MIXED}


def test_too_few_records():
    from cohortwise.plans.segmentation import _k_range
    with pytest.raises(ValueError, match="at least 3"):
        _k_range(2)
    assert _k_range(4) == [2, 3]


def test_estimated_silhouette(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([c + rng.normal(scale=1.0, size=(150, 2)) for c in ([0, 0], [6, 0], [0, 6])])
    lab = np.repeat([0, 1, 2], 150)
    lab2 = (np.arange(450) % 2)
    rows = [(i, x[i].tolist(), [], [int(lab[i]), int(lab2[i])]) for i in range(450)]
    df = spark.createDataFrame(rows, "record_id long, num array<double>, codes array<int>, labels array<int>")
    spec = cl.VectorSpec.numeric_only(2)
    whole, n_left, n_right = cl.estimate_silhouette(df, spec, [3, 2], 10_000, 10_000, block_rows=100)
    assert (n_left, n_right) == (450, 450)
    assert math.isclose(whole[3], brute_silhouette(x, lab), abs_tol=1e-9)
    assert math.isclose(whole[2], brute_silhouette(x, lab2), abs_tol=1e-9)
    part, n_left, n_right = cl.estimate_silhouette(df, spec, [3, 2], 150, 300, block_rows=100)
    assert n_left < 450 and n_right < 450
    assert abs(part[3] - whole[3]) < 0.05


def test_no_cluster_is_empty_when_records_repeat(spark):
    spec = cl.VectorSpec.numeric_only(1)
    for values, k in (([0, 0, 0, 0, 5], 3), ([2, 2, 2, 2, 2], 4), ([0, 1, 9], 3)):
        data = stable(_numeric_rows(spark, [[v] for v in values]))
        best = cl.kmeans_many(data, spec, [2, k], n_init=3, seed=1)
        labelled = cl.assign_runs(data, spec, best)
        rows = labelled.collect()
        for t, clusters in enumerate((2, k)):
            assert {r["labels"][t] for r in rows} == set(range(clusters))
        by_label = {}
        for r in rows:
            by_label.setdefault(r["labels"][1], set()).add(r["num"][0])
        assert all(len(v) == 1 for v in by_label.values())
        assert all(math.isfinite(s) for s in cl.silhouette_scores(labelled, spec, [2, k]).values())


def test_rounding_follows_the_exact_double(spark):
    values = [2.675, 2.665, 0.125, 0.375, 1.005, 2.5, -2.675, 97.635, 3.14159]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(cl.round_half_even(F.col("v"), 2)).collect()] == [round(v, 2) for v in values]


@pytest.mark.parametrize("step", [30, 100_000])
def test_leading_k_agrees_with_all_pairs(spark, step):
    dice = np.random.default_rng(6)
    x = np.vstack([dice.normal(c, 1.0, (150, 2)) for c in (0, 8, 16)])
    coarse, fine = np.repeat([0, 0, 1], 150), np.repeat([0, 1, 2], 150)
    split = np.where((fine == 0) & (x[:, 0] > 0), 3, fine)
    rows = [(i, [float(v) for v in x[i]], [], [int(coarse[i]), int(fine[i]), int(split[i])]) for i in range(len(x))]
    data = spark.createDataFrame(rows, "record_id bigint, num array<double>, codes array<int>, labels array<int>")
    spec = cl.VectorSpec.numeric_only(2)
    exact = cl.silhouette_scores(data, spec, [2, 3, 4])
    chosen, scores = cl.leading_k(data, spec, [2, 3, 4], step=step)
    assert chosen == 3 == max(exact, key=exact.get)
    assert all(scores[k] == pytest.approx(exact[k], abs=1e-6 if step > len(x) else 0.1) for k in exact)


def test_exact_silhouette_of_many_blocks(spark):
    """Blocks that meet in several parts give the sums of all pairs."""
    dice = np.random.default_rng(4)
    x, labels = dice.normal(size=(700, 2)), np.arange(700) % 3
    rows = [(i, x[i].tolist(), [], [int(labels[i])]) for i in range(len(x))]
    data = spark.createDataFrame(rows, "record_id long, num array<double>, codes array<int>, labels array<int>")
    found = cl.silhouette_scores(data, cl.VectorSpec.numeric_only(2), [3], block_rows=40, side_rows=150)
    assert found[3] == pytest.approx(brute_silhouette(x, labels), abs=1e-9)


def test_blocks_that_met_all_records_are_scored_at_once(spark, monkeypatch):
    """Sums of distances are larger than the records; they are only shuffled where a task can't hold the other side."""
    x, labels = np.random.default_rng(5).normal(size=(90, 2)), np.arange(90) % 3
    rows = [(i, x[i].tolist(), [], [int(labels[i])]) for i in range(len(x))]
    data = spark.createDataFrame(rows, "record_id long, num array<double>, codes array<int>, labels array<int>")
    grouped, group = [], type(data).groupBy
    monkeypatch.setattr(type(data), "groupBy", lambda self, *by: grouped.append(by) or group(self, *by))
    found = cl.silhouette_scores(data, cl.VectorSpec.numeric_only(2), [3], block_rows=20)
    assert found[3] == pytest.approx(brute_silhouette(x, labels), abs=1e-9)
    assert ("block",) not in grouped


def test_written_tables_take_no_memory_beside(spark):
    rows = stable(spark.range(5))
    assert not rows.is_cached and sorted(r["id"] for r in rows.collect()) == list(range(5))


def test_vectors_as_bytes_come_back_whole(spark):
    """Iterations read one binary value a record; levels that were never seen stay empty."""
    rows = spark.createDataFrame([(i, [i / 7, -float(i)], [i % 3 - 1, i % 2]) for i in range(1200)],
                                 "record_id long, num array<double>, codes array<int>").coalesce(1)
    spec = cl.VectorSpec(2, (2, 4), 6)
    found = np.vstack([x for b in cl._as_bytes(rows, spec).toArrow().to_batches() for x in cl._byte_vectors(b, spec)])
    assert np.array_equal(found, np.vstack([cl.batch_vectors(b, spec) for b in rows.toArrow().to_batches()]))


def test_settled_records_are_left_out_of_late_iterations(spark, monkeypatch):
    """On data that comes to rest slowly the fit is that of plain iterations, which few records take part in at the end."""
    dice = np.random.default_rng(8)
    x = np.vstack([dice.normal(c, 1.5, (1500, 2)) for c in (0, 4, 8)])
    data, spec = stable(_numeric_rows(spark, x.tolist()).repartition(4)), cl.VectorSpec.numeric_only(2)
    read, step = [], cl._lloyd_step
    monkeypatch.setattr(cl, "_lloyd_step", lambda rows, *rest: read.append(rows.count()) or step(rows, *rest))
    run = cl.kmeans_many(data, spec, [3], n_init=2, seed=1, race_rows=300)[3]

    centres = run.centers
    labels = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
    assert run.converged and run.sizes.tolist() == np.bincount(labels).tolist()
    assert np.allclose(centres, [x[labels == c].mean(0) for c in range(3)], atol=1e-9)
    assert run.inertia == pytest.approx(((x - centres[labels]) ** 2).sum(), rel=1e-9)
    assert read[0] == len(x) and read[-1] < len(x) / 4


def test_only_the_best_start_descends_over_all_records(spark, monkeypatch):
    """Starts are told apart on samples and by one look at all records; then one of each k reads all, a few times."""
    x = np.random.default_rng(9).uniform(size=(6000, 2))
    data, spec = stable(_numeric_rows(spark, x.tolist()).repartition(4)), cl.VectorSpec.numeric_only(2)
    read, step = [], cl._lloyd_step
    monkeypatch.setattr(cl, "_lloyd_step", lambda rows, centres, *rest: read.append(
        (rows.count(), sum(map(len, centres)))) or step(rows, centres, *rest))
    run = cl.kmeans_many(data, spec, [5], n_init=6, seed=1, race_rows=200)[5]

    centres = run.centers
    labels = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
    assert run.converged and np.allclose(centres, [x[labels == c].mean(0) for c in range(5)], atol=1e-6)
    whole = [slots for rows, slots in read if rows == len(x)]
    assert whole[0] > 5 and set(whole[1:]) == {5}
    assert sum(rows * slots for rows, slots in read) < 0.5 * len(read) * len(x) * whole[0]


def test_one_hot_looks_a_level_up_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def code(i):
        seen.add(1)
        return i

    rows = spark.range(5, numPartitions=1).select(prep._one_hot(code(F.col("id").cast("int") - 1), 4).alias("v")).collect()
    assert [r["v"] for r in rows] == [[0.0] * 4] + np.eye(4).tolist()
    assert seen.value == 5


def test_vectors_of_many_columns_are_made_by_code_that_java_compiles(spark, sf0001, capsys):
    """Java interprets methods of more than 8,000 bytes, which takes several times as long for every record."""
    records = read_intake(spark, sf0001)
    p = prep.fit_preprocessor(records, prep.select_features(records))
    prep.compact_columns(records, p).select("record_id", "num", "codes").explain("codegen")
    assert all(int(size) < 8_000 for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))


def test_equal_records_have_no_distance_in_single_precision():
    x = np.random.default_rng(3).normal(size=(60, 40)).astype(np.float32)
    found = distance_sums(x, x, np.eye(60, dtype=np.float32))
    assert not found.diagonal().any()
    assert np.allclose(found, np.sqrt(((x[:, None].astype(float) - x) ** 2).sum(2)), atol=1e-4)
