"""Reading the student intake and its companion tables.

The intake arrives as per-term submissions. Exact re-deliveries share a
``record_id``; a *distinct record* is one row per ``record_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortwise.sources.csv import read_typed_csv

# Columns the scoring job cannot run without, in the order errors name them.
REQUIRED_COLUMNS = ("studytime", "absences", "G1", "G2", "G3")

INTAKE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("school", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("famsize", T.StringType()),
    T.StructField("Pstatus", T.StringType()),
    T.StructField("Medu", T.IntegerType()),
    T.StructField("Fedu", T.IntegerType()),
    T.StructField("Mjob", T.StringType()),
    T.StructField("Fjob", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("guardian", T.StringType()),
    T.StructField("traveltime", T.IntegerType()),
    T.StructField("studytime", T.IntegerType()),
    T.StructField("failures", T.IntegerType()),
    T.StructField("schoolsup", T.StringType()),
    T.StructField("famsup", T.StringType()),
    T.StructField("paid", T.StringType()),
    T.StructField("activities", T.StringType()),
    T.StructField("nursery", T.StringType()),
    T.StructField("higher", T.StringType()),
    T.StructField("internet", T.StringType()),
    T.StructField("romantic", T.StringType()),
    T.StructField("famrel", T.IntegerType()),
    T.StructField("freetime", T.IntegerType()),
    T.StructField("goout", T.IntegerType()),
    T.StructField("Dalc", T.IntegerType()),
    T.StructField("Walc", T.IntegerType()),
    T.StructField("health", T.IntegerType()),
    T.StructField("absences", T.DoubleType()),
    T.StructField("G1", T.StringType()),
    T.StructField("G2", T.StringType()),
    T.StructField("G3", T.StringType()),
])

GRADE_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("grade", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

ABSENCE_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("school", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("absent_on", T.DateType()),
    T.StructField("lesson", T.IntegerType()),
    T.StructField("excused", T.BooleanType()),
    T.StructField("recorded_at", T.TimestampType()),
])


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def read_intake(spark: SparkSession, root: str) -> DataFrame:
    """The raw intake of term submissions, exactly as delivered.

    ``root`` is a folder of Parquet tables, or the semicolon-separated intake
    itself where it ends in ``.csv`` (a file, a folder or a pattern).
    """
    if root.endswith(".csv"):
        return read_typed_csv(spark, root, INTAKE_SCHEMA)
    return read_table(spark, root, "student_records")


def distinct_records(df: DataFrame) -> DataFrame:
    """Collapse exact re-deliveries: one row per ``record_id``.

    Rows sharing a ``record_id`` are byte-for-byte copies, so keeping any one
    is exact. The aggregate has a map-side partial step, so copies within a
    partition are dropped before the shuffle.
    """
    return df.dropDuplicates(["record_id"])


def validate_intake(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail on an empty intake, then on missing required columns.

    Column names are matched ignoring case. The emptiness check runs first, as
    a single-row probe (``isEmpty``) rather than a full count.
    """
    if df.isEmpty():
        raise ValueError("The intake is empty: it has no rows.")
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise ValueError("The intake lacks required columns: " + ", ".join(missing))
    return df
