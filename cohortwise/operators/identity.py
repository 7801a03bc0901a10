"""Stable positional numbering of rows without a single-task window.

A global ``row_number()`` window moves every row to one task. Instead rows are
range-partitioned on the ordering columns and sorted within partitions; each
row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, ordinal in
the lower 33 bits). Per-partition counts, one number per partition, give the
offsets. The partitioned frame is materialised first, so retries and later
reads see the same boundaries.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.session import stable

_LOW_BITS = 33


def number_rows(df: DataFrame, order_by: list[str], name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order_by``, which must be a total order."""
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(partitions, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = stable(ranged)
    part = F.shiftright(F.col("__mid"), _LOW_BITS)
    sizes = dict(ranged.groupBy(part.alias("p")).count().collect())
    offsets, starts = sorted(sizes), [0, *accumulate(sizes[p] for p in sorted(sizes))]
    mapping = F.create_map(*[x for p, s in zip(offsets, starts) for x in (F.lit(p), F.lit(s))])
    local = F.col("__mid") - F.shiftleft(part, _LOW_BITS)
    return ranged.withColumn(name, (F.element_at(mapping, part) + local + 1).cast("long")).drop("__mid")
