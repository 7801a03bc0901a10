"""Rows of delimited text files, numbered by their place, with line breaks allowed inside quotes.

Files are read line by line, so that large ones are split between tasks. Whether a line
begins inside quotes depends on all quotes before it; each split therefore reports only
whether it holds an odd number of them, and how many rows begin in it in either case. From
these few numbers per split follow the state and the row number at which every split starts.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.session import stable

# Stands for a missing field while a row is taken apart; no character has this code point.
NULL = "\ufdd0"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their split (``file``, ``start``), order ``at``, and whether an ``odd`` number of quotes precedes them there."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file", "start").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("odd_line", quotes % 2 == 1)
    return lines.withColumn("odd", F.coalesce(F.count_if("odd_line").over(before), F.lit(0)) % 2 == 1)


def read_rows(spark: SparkSession, path: str, sep: str, place: str) -> DataFrame:
    """Every row of the files at ``path`` with all columns as text and ``place``, its number from 1.

    Rows are counted through the files in order of name, header lines and blank lines left
    out. Quotes within quoted text are doubled. Empty fields are null; a quoted empty
    field is empty text. A missing path, files with different headers and a quote that is
    never closed are errors; files without any line give an empty table without columns.
    """
    lines = stable(_lines(spark, path))
    filled = ~F.col("value").isin("", "\r")
    splits = lines.groupBy("file", "start").agg(
        (F.count_if("odd_line") % 2).alias("turns"), F.count_if(filled & ~F.col("odd")).alias("outside"),
        F.count_if(filled & F.col("odd")).alias("inside"))
    # One row per split of the files: these windows sort few rows, however long the files are.
    in_file = Window.partitionBy("file").orderBy("start")
    so_far = in_file.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("opened", F.coalesce(F.sum("turns").over(so_far), F.lit(0)) % 2 == 1)
    splits = splits.withColumn("begun", F.when(F.col("opened"), F.col("inside")).otherwise(F.col("outside")))
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("rows_before", F.coalesce(F.sum("begun").over(earlier), F.lit(0)))
    splits = splits.withColumn("header", F.first("rows_before").over(in_file) + 1)
    splits = splits.withColumn("headers", F.dense_rank().over(Window.orderBy("header")))
    splits = stable(splits)
    unclosed = splits.groupBy("file").agg(F.sum("turns").alias("n")).filter("n % 2 = 1").first()
    if unclosed:
        raise ValueError(f"A quote is never closed in {unclosed.file}")

    starts = splits.select(F.col("file").alias("file_"), F.col("start").alias("start_"), "opened", "rows_before", "header", "headers")
    lines = lines.join(starts, (F.col("file") == F.col("file_")) & (F.col("start") == F.col("start_")))
    within = F.col("odd") != F.col("opened")
    lines = lines.withColumn("within", within).withColumn("begins", ~within & filled).filter("within or begins")
    up_to = Window.partitionBy("file", "start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("row", F.col("rows_before") + F.count_if("begins").over(up_to))
    # Most rows are one line; only the lines of others have to meet.
    single = F.col("begins") & ~F.col("odd_line")
    parts = F.sort_array(F.collect_list(F.struct("file", "start", "at", "value")))
    joined = lines.filter(~single).groupBy("row", "header", "headers").agg(F.array_join(parts["value"], "\n").alias("value"))
    rows = lines.filter(single).select("row", "header", "headers", "value").union(joined)
    rows = stable(rows.withColumn("value", F.regexp_replace("value", r"\r\z", "")))

    headers = rows.filter("row = header").select("value").distinct().limit(2).collect()
    if not headers:
        return spark.createDataFrame([], f"`{place}` bigint")
    if len(headers) > 1:
        raise ValueError(f"The files at {path} have different headers.")
    names = next(csv.reader(io.StringIO(headers[0].value, newline=""), delimiter=sep))
    schema = ", ".join(f"_{i} string" for i in range(len(names)))
    fields = F.from_csv("value", schema, {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true",
                                          "nullValue": NULL, "emptyValue": ""})
    rows = rows.filter("row != header").select((F.col("row") - F.col("headers")).alias(place), fields.alias("fields"))
    # Kept as columns: otherwise every expression on a column may take its row apart again.
    return stable(rows.select(place, *[F.col(f"fields._{i}").alias(name) for i, name in enumerate(names)]))
