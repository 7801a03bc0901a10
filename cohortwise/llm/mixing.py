"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Complete passes over a source come first; the
rest of its budget is filled by Efraimidis-Spirakis sampling: each document draws an
exponential key divided by its quality weight, and documents are taken in key order
until the budget is reached. Keys depend on ids only, so reruns agree.

Prefix sums do not sort a source in one task: keys fall into about as many bins as the
square root of the source's documents, whole bins are added up first, and only the
single bin in which the budget ends is sorted. Bins follow the source's own quantiles of
the key, so they stay small whatever its qualities are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.scratch import written

QUANTILES = 64
SPACE_CLASS = r"\x20\x09-\x0D"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE_CLASS}]+")), F.lit(0)).cast("long")


def plain_share(text: Column) -> Column:
    """A quality weight in [0.05, 1]: falls with the share of mark-up characters in the text."""
    marks = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 4 * marks / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def budgets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
            most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` of every source.

    ``sizes`` has columns ``source`` and ``size``. Sources, in code-point order with null
    last, take the ``weights`` in turn and share ``share`` times all words in that
    proportion. No target exceeds ``most`` times its source; the excess goes to the
    others by weight. All work is on one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
             .withColumn("weight", F.get(turn, (F.row_number().over(order) - 1) % len(weights)))
             .withColumn("cap", F.col("source_size") * F.lit(float(most)))
             .withColumn("level", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    up_to = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, 0)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    used = F.sum("cap").over(up_to) + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(up_to))
    table = table.withColumn("total", total).withColumn("full", used <= F.col("total"))
    free = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", left * F.col("weight") / free))
    return table.select("source", "source_size", "n_docs", target.alias("target"))


def _bin(key: Column, borders: Column, bins: Column) -> Column:
    """A number that never falls as ``key`` grows: which quantiles it lies between, and where between them."""
    place = F.greatest(F.lit(1), F.least(F.size(F.filter(borders, lambda b: b <= key)), F.size(borders) - 1))
    low, high = F.element_at(borders, place), F.element_at(borders, place + 1)
    parts = F.ceil(bins / QUANTILES)
    part = F.coalesce(F.floor(F.try_divide(key - low, high - low) * parts), F.lit(0))
    return place * parts + F.greatest(F.lit(0), F.least(part, parts - 1))


def mix_sources(sizes: DataFrame, *, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 7) -> DataFrame:
    """``id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` of every document.

    ``sizes`` has columns ``id``, ``source``, ``size`` (words) and ``quality`` (a positive
    sampling weight). ``taken`` counts the words that the mix takes from the document,
    complete passes included; the document at which a source's budget ends gives the
    missing words only, so a source's taken words equal its rounded target. Null sources
    form one source; documents without words give none. A null quality counts as 1.
    Repeated rows are drawn alike, each by itself.
    """
    table = written(budgets(sizes, weights, share, most), "source-budgets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    table = table.withColumn("passes", passes).withColumn(
        "rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size")).withColumn(
        "bins", F.ceil(F.sqrt("n_docs"))).withColumnRenamed("source", "of")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    keyed = (sizes.join(table, sizes["source"].eqNullSafe(table["of"])).drop("of")
             .withColumn("key", -F.log(uniform) / F.coalesce("quality", F.lit(1.0))))
    keyed = written(keyed, "sampling-keys")
    borders = written(keyed.groupBy(F.col("source").alias("of")).agg(
        F.percentile_approx("key", [i / QUANTILES for i in range(QUANTILES + 1)], 1000).alias("borders")), "key-quantiles")
    keyed = keyed.join(borders, keyed["source"].eqNullSafe(borders["of"])).withColumn(
        "bin", _bin(F.col("key"), F.col("borders"), F.col("bins"))).drop("of", "borders")
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = (keyed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"), F.first("rest").alias("budget"))
            .withColumn("ahead", F.coalesce(F.sum("bin_size").over(before), F.lit(0)))
            .withColumn("open", F.col("ahead") + F.col("bin_size") > F.col("budget"))
            .filter("open and ahead <= budget and bin_size > 0"))
    # One bin of each source at most: the one in which its budget ends.
    last = written(sums.select(F.col("source").alias("of"), F.col("bin").alias("last_bin"), "ahead"), "last-bins")
    placed = keyed.join(last, keyed["source"].eqNullSafe(last["of"]), "left").drop("of")
    columns = ["id", "source", "size", "source_size", "target"]
    whole = F.when(F.col("last_bin").isNull() | (F.col("bin") < F.col("last_bin")), F.col("size")).otherwise(0)
    whole = F.when(F.col("rest") > 0, whole).otherwise(0)
    outside = placed.filter("last_bin is null or bin != last_bin").select(
        *columns, (F.col("passes") * F.col("size") + whole).cast("long").alias("taken"))
    running = Window.partitionBy("source").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    missing = F.col("rest") - F.col("ahead") - (F.sum("size").over(running) - F.col("size"))
    inside = placed.filter("bin = last_bin").select(
        *columns, (F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least("size", missing))).cast("long").alias("taken"))
    return outside.union(inside)
