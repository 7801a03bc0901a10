"""SimHash near-duplicates by a grid join over segment popcounts.

A fingerprint is mapped to the number of set bits in each of its 32 two-bit
segments. The Manhattan distance of two such vectors never exceeds the number of
differing bits, so texts within ``max_bits`` lie that close on the grid too. The
grid is cut into ``max_bits // 2 + 1`` bands of segments; then at least one band
of a linked pair differs by one step at most, and an equality join of each band's
cell with the cells one step around finds every such pair. The exact bit distance
decides inside the join.

For random fingerprints about one pair in 20,000 meets in a cell. Equal
fingerprints are joined as one row, so copies cost nothing here.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.components import connected_components
from cohortwise.llm.fingerprint import simhash
from cohortwise.llm.scratch import free_name, written

SEGMENTS = 32


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """SimHash of each text as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="uint64").astype("int64")

    return values(text)


def segment_counts(fingerprint: Column) -> Column:
    """Set bits of every two-bit segment, each number kept in that segment's two bits."""
    other = F.shiftrightunsigned(fingerprint, 1)
    one = fingerprint.bitwiseXOR(other).bitwiseAND(F.lit(0x5555555555555555))
    two = fingerprint.bitwiseAND(other).bitwiseAND(F.lit(0x5555555555555555))
    return one.bitwiseOR(F.shiftleft(two, 1))


def _bands(max_bits: int) -> list[range]:
    bands = max_bits // 2 + 1
    cuts = [SEGMENTS * i // bands for i in range(bands + 1)]
    return [range(low, high) for low, high in zip(cuts, cuts[1:])]


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def _cells(counts: Column, band: range) -> tuple[Column, list[Column]]:
    """The band's own cell, and the cells one step away (null where a segment has no such number)."""
    cell = counts.bitwiseAND(_signed(sum(3 << 2 * i for i in band)))
    around = []
    for i in band:
        count = F.shiftrightunsigned(cell, 2 * i).bitwiseAND(F.lit(3))
        around += [F.when(count < 2, cell.bitwiseXOR(_signed(1 << 2 * i))),   # 0 <-> 1
                   F.when(count > 0, cell.bitwiseXOR(_signed(3 << 2 * i)))]   # 1 <-> 2
    return cell, around


def linked_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Every pair of different fingerprints at most ``max_bits`` apart: ``a < b``.

    ``prints`` has one column, ``fingerprint``, without repeated values.
    """
    counts = segment_counts(F.col("fingerprint"))
    home, around = [], []
    for k, band in enumerate(_bands(max_bits)):
        own, near = _cells(counts, band)
        home.append(F.struct(F.lit(k).alias("band"), own.alias("cell")))
        around += [F.struct(F.lit(k).alias("band"), c.alias("cell")) for c in (own, *near)]
    members = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*home)).alias("at")).select("b", "at.*")
    visitors = (prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*around)).alias("at"))
                .select("a", F.col("at.band").alias("to_band"), F.col("at.cell").alias("to_cell"))
                .filter("to_cell is not null"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return visitors.join(members, (F.col("band") == F.col("to_band")) & (F.col("cell") == F.col("to_cell"))
                         & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (a long) and ``component_id``.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or fewer,
    and ``component_id`` is the smallest id reachable over links. Null and wordless
    texts have fingerprint zero and are linked like any other. Repeated rows give
    repeated rows; null ids are ignored when the smallest is taken.
    """
    key = free_name(docs.select(F.col(f"`{id}`")), "fingerprint")
    rows = written(docs.select(F.col(f"`{id}`"), fingerprints(F.col(f"`{text}`"), shingle).alias(key)),
                   "fingerprints")
    prints = rows.groupBy(F.col(key).alias("fingerprint")).agg(F.min(f"`{id}`").alias("lowest"))
    prints = written(prints, "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(prints.select("fingerprint"), max_bits))
    grouped = prints.join(groups, prints["fingerprint"] == groups["vertex"], "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    ids = grouped.select(F.col("fingerprint").alias("print_"), F.col("component").alias("of")).join(
        lowest, F.col("of") == F.col("component")).select("print_", "component_id")
    return rows.join(ids, F.col(key) == F.col("print_")).drop("print_")
