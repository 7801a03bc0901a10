"""Segmentation jobs: prepare features, choose k by silhouette, label records.

Preparation statistics are fitted once and applied as literals; the prepared
records are materialised once (checkpoint or persist) and every k-means run,
labelling and silhouette pass reads that copy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.operators import clustering as cl
from cohortwise.operators import prepare as prep
from cohortwise.operators.curation import current_records
from cohortwise.operators.group_clustering import BLOCK_ROWS, cluster_groups
from cohortwise.operators.scoring import score_records
from cohortwise.session import stable
from cohortwise.sources.intake import distinct_records, read_intake, read_table
from cohortwise.sources.tables import output_root, publish

K_RANGE = tuple(range(2, 9))
TRAIN_LAST_TERM = "2023-2"
NEW_TERMS = ("2024-1", "2024-2")


def _records(spark: SparkSession, root: str) -> DataFrame:
    """The distinct records, materialised: every statistic is a pass over them."""
    return stable(distinct_records(read_intake(spark, root)))


def _spec(p: prep.Preprocessor) -> cl.VectorSpec:
    return cl.VectorSpec(len(p.numeric), tuple(p.offsets), p.width)


class Prepared:
    """Records with their clustering vectors in dense and compact form."""

    def __init__(self, records: DataFrame, preprocessor: prep.Preprocessor | None = None,
                 layout: prep.FeatureLayout | None = None, keep=("record_id",)):
        self.layout = layout or prep.select_features(records)
        self.prep = preprocessor or prep.fit_preprocessor(records, self.layout)
        self.spec = _spec(self.prep)
        self.frame = prep.compact_columns(records, self.prep).select(*keep, "num", "codes")
        self._stable = None

    @property
    def rows(self) -> DataFrame:
        """The compact vectors, materialised once, spread over the cluster's cores."""
        if self._stable is None:
            parts = self.frame.sparkSession.sparkContext.defaultParallelism
            self._stable = stable(self.frame.repartition(parts))
        return self._stable

    def dense(self, frame: DataFrame | None = None) -> DataFrame:
        """``frame`` (default: the materialised rows) with its dense ``features``."""
        frame = self.rows if frame is None else frame
        return frame.withColumn("features", prep.dense_features(self.prep))


def prepared(spark: SparkSession, root: str) -> Prepared:
    return Prepared(_records(spark, root))


# --- preparation queries -------------------------------------------------------

def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Role and block position of every intake column."""
    return prep.layout_table(spark, prep.select_features(read_intake(spark, root)))


def impute_numeric(spark: SparkSession, root: str) -> DataFrame:
    df = _records(spark, root)
    layout = prep.select_features(df)
    medians = prep.fit_medians(df, layout.numeric)
    return prep.impute_numeric(df, layout, medians).select("record_id", *layout.numeric)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    df = _records(spark, root)
    layout = prep.select_features(df)
    p = prep.fit_preprocessor(df, layout)
    return prep.scaled_columns(df, p).select("record_id", *layout.numeric)


def impute_categorical(spark: SparkSession, root: str) -> DataFrame:
    df = _records(spark, root)
    layout = prep.select_features(df)
    stats = prep.Preprocessor([], prep.fit_categorical(df, layout.categorical))
    return prep.imputed_categorical(df, stats).select("record_id", *layout.categorical)


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    df = _records(spark, root)
    layout = prep.select_features(df)
    stats = prep.Preprocessor([], prep.fit_categorical(df, layout.categorical))
    return prep.one_hot_columns(df, stats).select(
        "record_id", *[f"{c}_onehot" for c in layout.categorical])


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    p = prepared(spark, root)
    return p.dense(p.frame).select("record_id", "features",
                                   F.lit(p.prep.width).cast("int").alias("n_features"))


def sparse_features(spark: SparkSession, root: str) -> DataFrame:
    """The vectors of ``assemble_features`` as positions and values, whose size doesn't grow with the number of levels."""
    p = prepared(spark, root)
    return p.frame.select("record_id", prep.sparse_features(p.prep).alias("v")).select("record_id", "v.*")


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("term") <= F.lit(TRAIN_LAST_TERM))


def _new_terms(df: DataFrame) -> DataFrame:
    return df.where(F.col("term").isin(*NEW_TERMS))


def fit_preprocessor(spark: SparkSession, root: str) -> DataFrame:
    """Preparation statistics learned on the earlier terms only."""
    df = _records(spark, root)
    train = _train(df)
    return prep.fit_preprocessor(train, prep.select_features(df)).to_table(spark)


def apply_preprocessor(spark: SparkSession, root: str) -> DataFrame:
    """Newest terms prepared with statistics learned on earlier terms."""
    df = _records(spark, root)
    fitted = prep.fit_preprocessor(_train(df), prep.select_features(df))
    return prep.compact_columns(_new_terms(df), fitted).select("record_id", prep.dense_features(fitted).alias("features"))


def dataset_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the raw intake and of the prepared matrix."""
    raw = read_intake(spark, root)
    p = prepared(spark, root)
    n_rows = raw.count()
    n_records = raw.select("record_id").distinct().count()
    return spark.createDataFrame(
        [(n_rows, len(raw.columns), n_records, p.prep.width)],
        "n_rows long, n_columns int, n_records long, n_features int")


# --- seeded labelling (deterministic centres) ----------------------------------

def _domain(spark: SparkSession, root: str) -> DataFrame:
    return score_records(_records(spark, root)).select("record_id", "GPA", "Attendance", "Workload")


def _seeded(p: Prepared, ks) -> DataFrame:
    """Records labelled for every k in ``ks`` by the seeded centres.

    The centres of a given k are the vectors of the k records with the
    smallest record ids, numbered in id order; each record takes the centre at
    the least squared distance (ties to the lower number). Adds ``labels``
    (aligned with ``ks``).
    """
    first = p.rows.orderBy("record_id").limit(max(ks)).collect()
    vectors = cl.expand(np.array([r["num"] for r in first]).reshape(len(first), p.spec.n_numeric),
                        np.array([r["codes"] for r in first], dtype=np.int64).reshape(
                            len(first), len(p.spec.offsets)), p.spec)
    centers = {k: vectors[:k] for k in ks}
    return cl.assign_nearest(p.rows, p.spec, centers, ["record_id", "num", "codes"], exact=True)


def assign_clusters(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Every record labelled by its nearest seeded centre, with domain features."""
    labelled = _seeded(prepared(spark, root), [k])
    return _domain(spark, root).join(
        labelled.select("record_id", F.col("labels")[0].alias("Cluster")), "record_id")


def kmeans_inertia(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster sum of squares of the seeded labellings, k = 2..8."""
    p = prepared(spark, root)
    labelled = stable(_seeded(p, K_RANGE))
    inertia = cl.labelled_inertia(labelled, p.spec, list(K_RANGE))
    return spark.createDataFrame([(k, inertia[k]) for k in K_RANGE], "k int, inertia double")


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Exact Euclidean silhouette of the seeded labellings, k = 2..8.

    A k whose labelling has fewer than two non-empty clusters is skipped.
    """
    p = prepared(spark, root)
    labelled = stable(_seeded(p, K_RANGE))
    counts = labelled.agg(*[F.countDistinct(F.col("labels")[t]).alias(f"c{k}")
                            for t, k in enumerate(K_RANGE)]).first()
    keep = [t for t, k in enumerate(K_RANGE) if counts[f"c{k}"] >= 2]
    ks = [K_RANGE[t] for t in keep]
    data = labelled.select("record_id", "num", "codes",
                           F.array(*[F.col("labels")[t] for t in keep]).alias("labels"))
    scores = cl.silhouette_scores(data, p.spec, ks)
    return spark.createDataFrame([(k, scores[k]) for k in ks], "k int, silhouette_score double")


def approx_silhouette(spark: SparkSession, root: str, scored_rows: int = 2_000,
                      reference_rows: int = 20_000) -> DataFrame:
    """Silhouette of the seeded labellings estimated at bounded cost.

    About ``scored_rows`` sampled records are scored against mean distances
    estimated from about ``reference_rows`` other sampled records, so the
    work stays fixed as the intake grows (exact when both cover every record).
    """
    p = prepared(spark, root)
    labelled = stable(_seeded(p, K_RANGE))
    scores, n_scored, n_ref = cl.estimate_silhouette(labelled, p.spec, list(K_RANGE),
                                                     scored_rows, reference_rows)
    return spark.createDataFrame([(k, scores[k], n_scored, n_ref) for k in K_RANGE],
                                 "k int, silhouette_score double, scored_records long, "
                                 "reference_records long")


def _seeded_k2(spark, root):
    p = prepared(spark, root)
    labelled = _seeded(p, [2]).withColumn("Cluster", F.col("labels")[0])
    return p, labelled


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    _, labelled = _seeded_k2(spark, root)
    joined = _domain(spark, root).join(labelled.select("record_id", "Cluster"), "record_id")
    return cl.cluster_summary(joined)


def cluster_interpretation(spark: SparkSession, root: str) -> DataFrame:
    return cl.interpret_clusters(cluster_summary(spark, root))


def _points(p: Prepared, labelled: DataFrame) -> DataFrame:
    """First two vector coordinates (the second is 0 for one-element vectors)."""
    return labelled.select("record_id", prep.feature_at(p.prep, 0).alias("x"), prep.feature_at(p.prep, 1).alias("y"), "Cluster")


def cluster_points(spark: SparkSession, root: str) -> DataFrame:
    """First two vector coordinates per record with its seeded k = 2 label."""
    p, labelled = _seeded_k2(spark, root)
    return _points(p, labelled)


# --- fitted k-means ------------------------------------------------------------

def _fitted(p: Prepared, ks, n_init: int, seed: int):
    """The best fit of every k, and all records with their labels under each."""
    best = cl.kmeans_many(p.rows, p.spec, ks, n_init=n_init, seed=seed)
    return best, stable(cl.assign_runs(p.rows, p.spec, best))


def _k_range(n: int):
    if n < 3:
        raise ValueError(f"Need at least 3 records to choose the number of clusters, got {n}")
    return list(range(2, min(8, n - 1) + 1))


def kmeans_fit(spark: SparkSession, root: str, k: int = 2, n_init: int = 20,
               seed: int = 42) -> DataFrame:
    """Best of ``n_init`` k-means++ starts for one k; labels per record."""
    p = prepared(spark, root)
    best = cl.kmeans_many(p.rows, p.spec, [k], n_init=n_init, seed=seed)
    return cl.assign_runs(p.rows, p.spec, best).select("record_id", F.col("labels")[0].alias("Cluster"))


def kmeans_model_selection(spark: SparkSession, root: str, n_init: int = 20,
                           seed: int = 42) -> DataFrame:
    """Inertia and exact silhouette of the best fit for each k = 2..min(8, n - 1)."""
    p = prepared(spark, root)
    ks = _k_range(p.rows.count())
    best, labelled = _fitted(p, ks, n_init, seed)
    scores = cl.silhouette_scores(labelled, p.spec, ks)
    return spark.createDataFrame([(k, float(best[k].inertia), scores[k]) for k in ks],
                                 "k int, inertia double, silhouette_score double")


def best_k(spark: SparkSession, root: str, n_init: int = 20, seed: int = 42) -> DataFrame:
    """The k with the highest silhouette and that score, from as many records as the choice needs.

    Inertia is ignored; equal scores go to the smaller k.
    """
    p = prepared(spark, root)
    ks = _k_range(p.rows.count())
    _, labelled = _fitted(p, ks, n_init, seed)
    chosen, scores = cl.leading_k(labelled, p.spec, ks)
    return spark.createDataFrame([(chosen, scores[chosen])], "best_k int, silhouette_score double")


def segment(records: DataFrame, n_init: int = 20, seed: int = 42) -> dict[str, DataFrame]:
    """The segmentation flow on distinct records, returning its result tables.

    Keys: ``labelled_students`` (domain features and cluster per record, the
    best-silhouette fit), ``model_selection``, ``cluster_summary`` (with
    interpretation) and ``cluster_points``.
    """
    spark = records.sparkSession
    p = Prepared(records)
    ks = _k_range(p.rows.count())
    best, labelled = _fitted(p, ks, n_init, seed)
    chosen, scores = cl.leading_k(labelled, p.spec, ks)
    selection = spark.createDataFrame([(k, float(best[k].inertia), scores[k]) for k in ks],
                                      "k int, inertia double, silhouette_score double")
    t = ks.index(chosen)
    labels = labelled.select("record_id", F.col("labels")[t].alias("Cluster"))
    result = stable(score_records(records).select("record_id", "GPA", "Attendance", "Workload")
                    .join(labels, "record_id"))
    summary = cl.interpret_clusters(cl.cluster_summary(result))
    points = _points(p, p.rows.join(labels, "record_id"))
    return {"labelled_students": result, "model_selection": selection,
            "cluster_summary": summary, "cluster_points": points}


def segment_students(spark: SparkSession, root: str, n_init: int = 20, seed: int = 42,
                     out_dir: str | None = None) -> DataFrame:
    """Prepare, sweep k, keep the best-silhouette fit, label, summarise and publish.

    Publishes the model-selection table, labelled records, the interpreted
    cluster summary and the two-coordinate cluster points. Fewer than three
    distinct records is an error.
    """
    out = output_root(spark, out_dir)
    tables = segment(_records(spark, root), n_init, seed)
    for name in ("model_selection", "labelled_students", "cluster_summary", "cluster_points"):
        publish(tables[name], out, name)
    return tables["labelled_students"]


def _earlier_segments(df: DataFrame, k: int, n_init: int, seed: int, out: str) -> tuple[Prepared, np.ndarray]:
    """Segments fitted on the earlier terms: their preparation and centres, which are published too."""
    train = Prepared(_train(df), layout=prep.select_features(df))
    centers = cl.kmeans_many(train.rows, train.spec, [k], n_init=n_init, seed=seed)[k].centers
    publish(train.prep.to_table(df.sparkSession), out, "preprocessor")
    publish(df.sparkSession.createDataFrame([(i, [float(v) for v in centers[i]]) for i in range(k)],
                                            "Cluster int, center array<double>"), out, "centers")
    return train, centers


def segment_stability(spark: SparkSession, root: str, k: int = 2, n_init: int = 20, seed: int = 42,
                      out_dir: str | None = None) -> DataFrame:
    """How often students stay in their segment from one of their terms to the next.

    Segments are fitted on the earlier terms. The current record of every student and term gets the
    nearest centre; each is paired with the student's next term. One row per pair of
    terms: how many students made that step, and how many stayed in their segment.
    """
    df = _records(spark, root)
    train, centers = _earlier_segments(df, k, n_init, seed, output_root(spark, out_dir))
    keep = ["record_id", "student_id", "term"]
    current = Prepared(current_records(df), preprocessor=train.prep, layout=train.layout, keep=keep)
    placed = cl.assign_nearest(current.frame, train.spec, {k: centers}, [*keep, "num", "codes"]).select(
        "student_id", "term", F.col("labels")[0].alias("segment"))
    order = Window.partitionBy("student_id").orderBy("term")
    steps = placed.select(F.col("term").alias("from_term"), F.lead("term").over(order).alias("to_term"),
                          (F.col("segment") == F.lead("segment").over(order)).alias("same"))
    return steps.where("to_term is not null").groupBy("from_term", "to_term").agg(
        F.count("*").alias("n_students"), F.count_if("same").alias("n_same"))


def rules_beside_segments(spark: SparkSession, root: str, n_init: int = 20, seed: int = 42,
                          out_dir: str | None = None) -> DataFrame:
    """The rules' decision beside the interpretation of the segment, for every record.

    Students whom the rules flag and whose segment does well, or the other way round, deserve
    a second look. Publishes how many records each combination has.
    """
    records = _records(spark, root)
    tables = segment(records, n_init, seed)
    meaning = tables["cluster_summary"].select("Cluster", "Interpretation")
    placed = tables["labelled_students"].select("record_id", "Cluster").join(meaning, "Cluster")
    decided = score_records(records).select("record_id", "Decision", "has_evidence")
    result = stable(decided.join(placed, "record_id").select("record_id", "Decision", "has_evidence", "Cluster", "Interpretation"))
    counts = result.groupBy("Interpretation", "Decision", "has_evidence").agg(F.count("*").alias("n_records"))
    publish(counts, output_root(spark, out_dir), "decisions_by_segment")
    return result


def intake_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each newer term's intake has moved from the terms that segments are fitted on.

    One row per later term and clustering column. ``difference`` is the largest gap between the
    two distributions of a numeric column, and half the summed differences in share
    of a categorical one; ``unseen_share`` is the share of categorical values that the
    earlier terms never had. Null where either side has no values.
    """
    df = _records(spark, root)
    layout = prep.select_features(df)
    later = [r["term"] for r in df.where(F.col("term") > TRAIN_LAST_TERM).select("term").distinct().collect()]
    nothing = F.lit(None)
    values = F.explode(F.array(
        *[F.struct(F.lit(c).alias("column_name"), prep.numeric_value(df, c).cast("double").alias("number"),
                   nothing.cast("string").alias("text")) for c in layout.numeric],
        *[F.struct(F.lit(c).alias("column_name"), nothing.cast("double").alias("number"),
                   F.col(c).cast("string").alias("text")) for c in layout.categorical])).alias("value")
    old = F.col("term") <= TRAIN_LAST_TERM
    counts = df.select(F.when(~old, F.col("term")).alias("term"), values).select("term", "value.*").groupBy(
        "term", "column_name", "number", "text").agg(F.count("*").alias("n"))
    terms = F.when(F.col("term").isNull(), F.array(*map(F.lit, later)).cast("array<string>")).otherwise(F.array("term"))
    sides = counts.select(F.explode(terms).alias("term"), "column_name", "number", "text",
                          F.when(F.col("term").isNull(), F.col("n")).otherwise(0).alias("before"),
                          F.when(F.col("term").isNotNull(), F.col("n")).otherwise(0).alias("after"))
    sides = sides.groupBy("term", "column_name", "number", "text").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))

    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    column = Window.partitionBy("term", "column_name")
    up_to = column.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    shares = {}
    for side in ("before", "after"):
        counted = F.when(present, F.col(side)).otherwise(0)
        total = F.sum(counted).over(column)
        shares[f"{side}_share"] = F.try_divide(counted, total)
        shares[f"{side}_up_to"] = F.try_divide(F.sum(counted).over(up_to), total)
    sides = sides.withColumns(shares).withColumn("present", present)
    numeric = F.col("column_name").isin(layout.numeric)
    gap = F.max(F.abs(F.col("before_up_to") - F.col("after_up_to")))
    moved = F.sum(F.abs(F.col("before_share") - F.col("after_share"))) / 2
    unseen = F.sum(F.when(F.col("before") == 0, F.col("after_share")).otherwise(F.col("after_share") * 0))
    missing = [F.try_divide(F.sum(F.when(~F.col("present"), F.col(side)).otherwise(0)), F.sum(side)).alias(f"missing_{side}")
               for side in ("before", "after")]
    return sides.groupBy("term", "column_name").agg(*missing, gap.alias("gap"), moved.alias("moved"), unseen.alias("unseen")).select(
        "term", "column_name", "missing_before", "missing_after", F.when(numeric, F.col("gap")).otherwise(F.col("moved")).alias("difference"),
        F.when(~numeric, F.col("unseen")).alias("unseen_share"))


def assign_new_term(spark: SparkSession, root: str, k: int = 2, n_init: int = 20,
                    seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Fit on earlier terms, then assign the newest terms without refitting.

    Publishes the fitted preprocessing statistics and the fitted centres.
    """
    df = _records(spark, root)
    train, centers = _earlier_segments(df, k, n_init, seed, output_root(spark, out_dir))
    new = Prepared(_new_terms(df), preprocessor=train.prep, layout=train.layout)
    assigned = cl.assign_nearest(new.frame, train.spec, {k: centers},
                                 ["record_id", "num", "codes"], with_distance=True)
    return assigned.select("record_id", F.col("labels")[0].alias("Cluster"),
                           F.col("distances")[0].alias("distance"))


def segment_embeddings(spark: SparkSession, root: str, n_init: int = 20,
                       seed: int = 42) -> DataFrame:
    """The k sweep with silhouette on the shared embedding vectors (unscaled)."""
    emb = read_table(spark, root, "embeddings").where(F.col("embedding").isNotNull())
    dims = emb.select(F.size("embedding").alias("d")).groupBy("d").count() \
        .orderBy(F.desc("count"), F.desc("d")).first()["d"]
    rows = emb.where(F.size("embedding") == dims).select(
        F.col("vec_id").alias("record_id"),
        F.col("embedding").cast("array<double>").alias("num"),
        F.array().cast("array<int>").alias("codes"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stable(rows.repartition(parts))
    spec = cl.VectorSpec.numeric_only(int(dims))
    ks = _k_range(rows.count())
    best = cl.kmeans_many(rows, spec, ks, n_init=n_init, seed=seed)
    labelled = stable(cl.assign_runs(rows, spec, best))
    scores = cl.silhouette_scores(labelled, spec, ks)
    return spark.createDataFrame([(k, float(best[k].inertia), scores[k]) for k in ks],
                                 "k int, inertia double, silhouette_score double")


# --- per-school segmentation ----------------------------------------------------

def segment_each_school(spark: SparkSession, root: str, n_init: int = 20, seed: int = 42,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Segment each school's records separately, k chosen per school by silhouette.

    Schools are tidied (trimmed, upper-cased); records without a school and
    schools with fewer than 3 records are left out. Every statistic is fitted within the
    school; a numeric column with no value in a
    school is filled with its median over all records.
    """
    records = _records(spark, root).withColumn("school", F.upper(F.trim(F.col("school"))))
    layout = prep.select_features(records)
    vectors, spec = prep.grouped_vectors(records.where(F.col("school").isNotNull()), "school", layout,
                                         prep.fit_medians(records, layout.numeric))
    found = cluster_groups(vectors.withColumnRenamed("school", "grp"), spec, n_init, seed, block_rows)
    return found.select("record_id", F.col("grp").alias("school"), "k", "Cluster")
