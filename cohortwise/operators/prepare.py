"""Preparing mixed numeric and categorical records for clustering.

Fitting learns a small set of statistics (medians, means, population
deviations, most frequent values and sorted level lists) with three aggregate
passes. Applying them is a per-row projection, so new records can be prepared
without refitting. Only statistics of bounded size reach the driver: the levels of a
column with more than ``MOST_LISTED`` stay a table, which is joined to the records.

Numeric columns are imputed with exact medians and standardised with the
population deviation; categorical columns are imputed with their most
frequent value (ties to the smallest) and one-hot encoded over sorted levels,
none dropped; an unseen level encodes as an all-zero block.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.functions.numeric import coerce_numeric, null_non_finite
from cohortwise.operators.clustering import VectorSpec
from cohortwise.operators.features import attach_small
from cohortwise.operators.identity import number_rows
from cohortwise.session import stable

# Columns never used as features: identity, time, and the final grade (the
# outcome the segmentation must not see).
IDENTITY_COLUMNS = ("record_id", "student_id", "school", "term", "submitted_at")
TARGET_COLUMNS = ("G3",)
# Columns with more levels than this keep them in a table.
MOST_LISTED = 10_000
# Text columns that hold numbers and enter the numeric block once parsed.
NUMERIC_TEXT_COLUMNS = ("G1", "G2")


@dataclass(frozen=True)
class FeatureLayout:
    numeric: list[str]
    categorical: list[str]
    dropped: list[str]


def select_features(df: DataFrame, identity=IDENTITY_COLUMNS, target=TARGET_COLUMNS,
                    numeric_text=NUMERIC_TEXT_COLUMNS) -> FeatureLayout:
    """Split columns into numeric and categorical blocks, in input order."""
    numeric, categorical, dropped = [], [], []
    for f in df.schema.fields:
        if f.name in identity or f.name in target:
            dropped.append(f.name)
        elif isinstance(f.dataType, T.NumericType) or f.name in numeric_text:
            numeric.append(f.name)
        elif isinstance(f.dataType, (T.StringType, T.BooleanType)):
            categorical.append(f.name)
        else:
            dropped.append(f.name)
    return FeatureLayout(numeric, categorical, dropped)


def layout_table(spark: SparkSession, layout: FeatureLayout) -> DataFrame:
    rows = ([(c, "numeric", i) for i, c in enumerate(layout.numeric)]
            + [(c, "categorical", i) for i, c in enumerate(layout.categorical)]
            + [(c, "dropped", None) for c in layout.dropped])
    return spark.createDataFrame(rows, "column_name string, role string, position int")


def numeric_value(df: DataFrame, c: str):
    """A numeric feature as a finite double or null (text is parsed)."""
    if isinstance(df.schema[c].dataType, T.StringType):
        return coerce_numeric(c)
    return null_non_finite(c)


@dataclass(frozen=True)
class NumericStat:
    name: str
    fill: float
    mean: float
    scale: float


@dataclass(frozen=True)
class CategoricalStat:
    """``levels`` in sorted order, or for a column with very many a table of each ``value`` and its ``code``."""

    name: str
    fill: str
    n_levels: int
    levels: list[str] | None = None
    table: DataFrame | None = None


@dataclass(frozen=True)
class Preprocessor:
    numeric: list[NumericStat] = field(default_factory=list)
    categorical: list[CategoricalStat] = field(default_factory=list)

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(c.n_levels for c in self.categorical)

    @property
    def offsets(self) -> list[int]:
        out, at = [], len(self.numeric)
        for c in self.categorical:
            out.append(at)
            at += c.n_levels
        return out

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = ([(s.name, "numeric", repr(float(s.fill)), s.mean, s.scale, None) for s in self.numeric]
                + [(s.name, "categorical", s.fill, None, None, s.levels)
                   for s in self.categorical])
        fitted = spark.createDataFrame(
            rows, "column_name string, role string, fill string, mean double, scale double, "
                  "levels array<string>")
        for s in self.categorical:
            if s.table is not None:
                every = s.table.agg(F.array_sort(F.collect_list("value")).alias("every"))
                fitted = fitted.join(every, F.col("column_name") == s.name, "left").withColumn(
                    "levels", F.coalesce("levels", "every")).drop("every")
        return fitted


def impute_numeric(df: DataFrame, layout: FeatureLayout, medians: dict[str, float]) -> DataFrame:
    """Numeric block as doubles with nulls replaced by the given medians."""
    return df.withColumns({c: F.coalesce(numeric_value(df, c), F.lit(float(medians[c])))
                           for c in layout.numeric})


def fit_medians(df: DataFrame, columns: list[str]) -> dict[str, float]:
    row = df.agg(*[F.median(numeric_value(df, c)).alias(c) for c in columns]).first()
    empty = [c for c in columns if row[c] is None]
    if empty:
        raise ValueError("No non-null values to take a median of in: " + ", ".join(empty))
    return {c: float(row[c]) for c in columns}


def fit_categorical(df: DataFrame, columns: list[str], most_listed: int = MOST_LISTED) -> list[CategoricalStat]:
    """Most frequent value and sorted levels per column, from one grouped pass.

    Values are counted per (column, value) with map-side combining. Level lists of up to
    ``most_listed`` values come back to the driver; longer ones are numbered where they
    are, by a range-partitioned sort, so that no task holds all levels of a column.
    """
    if not columns:
        return []
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value").where(F.col("value").isNotNull())
    counts = stable(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    found = {r["column_name"]: r for r in counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))["v"].alias("mode"),
        F.count("*").alias("n_levels")).collect()}
    missing = [c for c in columns if c not in found]
    if missing:
        raise ValueError("No non-null values to impute from in: " + ", ".join(missing))
    long_lists = [c for c in columns if found[c]["n_levels"] > most_listed]
    listed = {r["column_name"]: list(r["levels"]) for r in counts.where(~F.col("column_name").isin(long_lists)).groupBy(
        "column_name").agg(F.array_sort(F.collect_list("value")).alias("levels")).collect()}
    tables = {c: stable(number_rows(counts.where(F.col("column_name") == c).select("value"), ["value"], "place").select(
        "value", (F.col("place") - 1).cast("int").alias("code"))) for c in long_lists}
    counts.unpersist()
    return [CategoricalStat(c, found[c]["mode"], found[c]["n_levels"], listed.get(c), tables.get(c)) for c in columns]


def fit_preprocessor(df: DataFrame, layout: FeatureLayout,
                     fallback_medians: dict[str, float] | None = None) -> Preprocessor:
    """Learn every preparation statistic from ``df`` (distinct records).

    ``fallback_medians`` fills a numeric column that has no value in ``df``
    (used when fitting per group).
    """
    if fallback_medians:
        row = df.agg(*[F.median(numeric_value(df, c)).alias(c) for c in layout.numeric]).first()
        medians = {c: float(row[c]) if row[c] is not None else fallback_medians[c]
                   for c in layout.numeric}
    else:
        medians = fit_medians(df, layout.numeric)
    filled = impute_numeric(df, layout, medians)
    moments = filled.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c)
                           for c in layout.numeric]).first()
    numeric = []
    for c in layout.numeric:
        sd = moments[c]["s"]
        numeric.append(NumericStat(c, medians[c], float(moments[c]["m"]),
                                   float(sd) if sd and sd > 0 else 1.0))
    return Preprocessor(numeric, fit_categorical(df, layout.categorical))


def _scaled(df: DataFrame, s: NumericStat):
    x = F.coalesce(numeric_value(df, s.name), F.lit(float(s.fill)))
    return (x - F.lit(s.mean)) / F.lit(s.scale)


def _filled_text(s: CategoricalStat):
    return F.coalesce(F.col(s.name).cast("string"), F.lit(s.fill))


def scaled_columns(df: DataFrame, prep: Preprocessor) -> DataFrame:
    return df.withColumns({s.name: _scaled(df, s) for s in prep.numeric})


def imputed_categorical(df: DataFrame, prep: Preprocessor) -> DataFrame:
    return df.withColumns({s.name: _filled_text(s) for s in prep.categorical})


def _level_code(s: CategoricalStat):
    """0-based index of the record's (imputed) level, -1 for an unseen level; see ``_with_long_lists``.

    A level list is a map of literals, which the optimizer folds into one
    constant, so wide level lists never become generated code.
    """
    if s.levels is None:
        return F.coalesce(F.col(f"__code {s.name}"), F.lit(-1))
    table = F.create_map(*[x for i, v in enumerate(s.levels) for x in (F.lit(v), F.lit(i))])
    return F.coalesce(F.try_element_at(table, _filled_text(s)), F.lit(-1)).cast("int")


def _level_codes(stats: list[CategoricalStat], values: list):
    """``_level_code`` of a value for every column, as one array; -1 for null, too.

    All columns share one lookup. With one for each, the generated code of a record gets so
    long that Java never compiles it, and every record takes several times as long.
    """
    if not stats:
        return F.array().cast("array<int>")
    lists = [s.levels or [""] for s in stats]
    tables = F.array(*[F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i))]) for levels in lists])
    codes = F.zip_with(F.array(*values), tables, lambda value, table: F.coalesce(F.try_element_at(table, value), F.lit(-1)))
    if all(s.levels is not None for s in stats):
        return codes
    joined = [F.lit(None) if s.levels is not None else F.when(value.isNull(), -1).otherwise(_level_code(s))
              for s, value in zip(stats, values)]
    return F.zip_with(codes, F.array(*joined).cast("array<int>"), lambda code, other: F.coalesce(other, code))


def _with_long_lists(df: DataFrame, stats: list[CategoricalStat]) -> DataFrame:
    """``df`` with the level codes of those columns whose levels are in tables."""
    for s in stats:
        if s.table is not None:
            value, code = f"__value {s.name}", f"__code {s.name}"
            levels = s.table.select(F.col("value").alias(value), F.col("code").alias(code))
            df = df.join(levels, _filled_text(s) == F.col(value), "left").drop(value)
    return df


def _one_hot(code, n_levels: int):
    """1.0 at ``code`` among ``n_levels`` zeros. The code is looked up once for the record, not once for every level."""
    def zeros(n):
        return F.array_repeat(F.lit(0.0), n)

    return F.transform(F.array(code), lambda at: F.when(at < 0, zeros(n_levels)).otherwise(
        F.concat(zeros(at), F.array(F.lit(1.0)), zeros(F.lit(n_levels - 1) - at))))[0]


def one_hot_columns(df: DataFrame, prep: Preprocessor, suffix: str = "_onehot") -> DataFrame:
    """``<column>_onehot`` arrays: 1.0 at the record's level, else 0.0."""
    return _with_long_lists(df, prep.categorical).withColumns(
        {f"{s.name}{suffix}": _one_hot(_level_code(s), s.n_levels) for s in prep.categorical})


def dense_features(prep: Preprocessor, num: str = "num", codes: str = "codes"):
    """The dense clustering vector from the compact columns: numeric block, then
    one one-hot block per categorical column."""
    blocks = [_one_hot(F.col(codes)[j], s.n_levels) for j, s in enumerate(prep.categorical)]
    return F.concat(F.col(num), *blocks) if blocks else F.col(num)


def feature_at(prep: Preprocessor, i: int, num: str = "num", codes: str = "codes"):
    """Element ``i`` of the dense vector, 0 beyond its end, from the compact columns."""
    if i < len(prep.numeric):
        return F.col(num)[i]
    for j, (offset, s) in enumerate(zip(prep.offsets, prep.categorical)):
        if i < offset + s.n_levels:
            return (F.col(codes)[j] == i - offset).cast("double")
    return F.lit(0.0)


def sparse_features(prep: Preprocessor, num: str = "num", codes: str = "codes"):
    """The same vector as the positions and values of its entries, from the compact columns.

    Its size doesn't depend on the number of levels: all numeric entries, and one per
    categorical column, or none for an unseen level.
    """
    n = len(prep.numeric)
    numeric = [F.struct(F.lit(i).alias("at"), F.col(num)[i].alias("value")) for i in range(n)]
    levels = [F.struct(F.when(F.col(codes)[j] >= 0, F.col(codes)[j] + offset).alias("at"), F.lit(1.0).alias("value"))
              for j, offset in enumerate(prep.offsets)]
    entries = F.filter(F.array(*numeric, *levels), lambda e: e["at"].isNotNull())
    return F.struct(F.lit(prep.width).alias("size"), entries["at"].alias("indices"), entries["value"].alias("values"))


def compact_columns(df: DataFrame, prep: Preprocessor) -> DataFrame:
    """Compact form of the same vector for clustering kernels.

    ``num`` holds the scaled numeric block and ``codes`` the 0-based level index
    of every categorical column (-1 for a level not seen when fitting). The
    dense vector is ``num`` followed by one-hot blocks of ``codes``; kernels
    expand it batch by batch, so wide one-hot vectors never travel as rows.
    """
    numeric = F.array(*[_scaled(df, s) for s in prep.numeric]) if prep.numeric \
        else F.array().cast("array<double>")
    codes = _level_codes(prep.categorical, [_filled_text(s) for s in prep.categorical])
    return _with_long_lists(df, prep.categorical).withColumns({"num": numeric, "codes": codes})


def grouped_vectors(df: DataFrame, group: str, layout: FeatureLayout,
                    fallback: dict[str, float]) -> tuple[DataFrame, VectorSpec]:
    """``record_id``, ``group`` and compact vectors whose statistics are those of each record's group.

    A numeric column without any value in a group is filled from ``fallback``, a
    categorical one stays an all-zero block. A level that a group doesn't have is 0 in all of
    its vectors, so one numbering of the levels serves every group.
    """
    categorical = fit_categorical(df, layout.categorical)
    values = df.select("record_id", group, *[numeric_value(df, c).cast("double").alias(c) for c in layout.numeric],
                       *[F.col(c).cast("string").alias(c) for c in layout.categorical])
    fills = values.groupBy(group).agg(*[F.coalesce(F.median(c), F.lit(fallback[c])).alias(f"fill {c}") for c in layout.numeric],
                                      *[F.mode(c, deterministic=True).alias(f"fill {c}") for c in layout.categorical])
    filled = attach_small(values, fills, [group])
    filled = filled.select("record_id", group, *[F.coalesce(c, f"fill {c}").alias(c) for c in (*layout.numeric, *layout.categorical)])
    moments = filled.groupBy(group).agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("scale")).alias(f"of {c}")
                                          for c in layout.numeric])
    scaled = [(F.col(c) - F.col(f"of {c}")["mean"]) / F.when(F.col(f"of {c}")["scale"] > 0, F.col(f"of {c}")["scale"]).otherwise(1.0)
              for c in layout.numeric]
    stats = Preprocessor([NumericStat(c, 0.0, 0.0, 1.0) for c in layout.numeric], categorical)
    codes = _level_codes(categorical, [F.col(s.name) for s in categorical])
    vectors = _with_long_lists(attach_small(filled, moments, [group]), categorical).select("record_id", group, F.array(*scaled).alias("num"), codes.alias("codes"))
    return vectors, VectorSpec(len(layout.numeric), tuple(stats.offsets), stats.width)
