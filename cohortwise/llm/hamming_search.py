"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments with an index each. For a query, the segments
are probed at growing radius: after radius r in all of them, every code within
4 * (r + 1) - 1 bits has been met, so the search ends as soon as the k-th verified
distance is no larger than that. Nothing is estimated.

The rows are dealt over shards and the queries over blocks; every block meets every
shard in a task of its own, which returns its best k only.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS, SEGMENTS = 64, 4
WIDTH = BITS // SEGMENTS


def sign_code(vector: Column, bits: int = BITS) -> Column:
    """The signs of the first 64 numbers of a vector as a long; null for a null vector."""
    code = F.lit(0).cast("long")
    for i in range(bits):
        code = code.bitwiseOR(F.when(F.get(vector, F.lit(i)) > 0, F.lit(-(1 << 63) if i == 63 else 1 << i)).otherwise(F.lit(0)))
    return F.when(vector.isNotNull(), code)


class SegmentIndex:
    """The codes of one shard, sorted by each segment's value."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.codes, self.ids = codes[order], ids[order]
        self.order, self.starts = [], []
        for s in range(SEGMENTS):
            values = (self.codes >> np.uint64(s * WIDTH)) & np.uint64(2**WIDTH - 1)
            by_value = np.argsort(values, kind="stable")
            self.order.append(by_value)
            self.starts.append(np.searchsorted(values[by_value], np.arange(2**WIDTH + 1, dtype=np.uint64)))

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the ``k`` nearest codes, by distance, then id."""
        met = np.zeros(len(self.codes), bool)
        found, distance = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(WIDTH + 1):
            new = []
            for s in range(SEGMENTS):
                values = int(query >> np.uint64(s * WIDTH)) & (2**WIDTH - 1) ^ MASKS[radius]
                low, size = self.starts[s][values], self.starts[s][values + 1] - self.starts[s][values]
                ends = np.cumsum(size)
                new.append(self.order[s][np.repeat(low - ends + size, size) + np.arange(ends[-1])])
            candidates = np.unique(np.concatenate(new))
            candidates = candidates[~met[candidates]]
            met[candidates] = True
            found = np.concatenate((found, candidates))
            distance = np.concatenate((distance, np.bitwise_count(self.codes[candidates] ^ query).astype(np.int64)))
            best = np.lexsort((found, distance))[:k]
            found, distance = found[best], distance[best]
            if len(found) >= min(k, len(self.codes)) and (
                    len(found) == len(self.codes) or distance[-1] < SEGMENTS * (radius + 1)):
                break
        return found, distance


#: Per radius, every way to flip that many bits of a segment.
MASKS = [np.array([sum(1 << b for b in flips) for flips in combinations(range(WIDTH), r)], np.int64)
         for r in range(WIDTH + 1)]


def nearest_codes(codes: DataFrame, queries: DataFrame, *, k: int = 10, shard_rows: int = 250_000,
                  block_rows: int = 20_000) -> DataFrame:
    """``query_id``, ``rank`` (from one), ``neighbour_id`` and ``distance`` in bits.

    Both tables have columns ``id`` and ``code`` (a long). Every query gets its ``k``
    nearest rows, or all if there are fewer; ties go to the smaller id. A row is never
    its own neighbour. Rows without id or code take no part; repeated rows are
    neighbours like any other, but an id is asked once, with its smallest code.
    """
    codes = codes.select("id", "code").dropna()
    queries = queries.select("id", "code").dropna().groupBy("id").agg(F.min("code").alias("code"))
    shards = max(1, -(-codes.count() // shard_rows))
    blocks = max(codes.sparkSession.sparkContext.defaultParallelism // shards, -(-queries.count() // block_rows), 1)
    part = F.pmod(F.xxhash64("id", "code"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    rows = codes.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), part.alias("shard"), "id", "code",
                        F.lit(False).alias("asks"))
    asking = queries.select(block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "id",
                            "code", F.lit(True).alias("asks"))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        asks = pdf["asks"].to_numpy()
        ids, own = pdf["id"].to_numpy(), pdf["code"].to_numpy().astype(np.uint64)
        index = SegmentIndex(own[~asks], ids[~asks])
        answers: list[tuple] = []
        for query, code in zip(ids[asks], own[asks]) if len(index.ids) else ():
            itself = int(np.searchsorted(index.ids, query, "right") - np.searchsorted(index.ids, query))
            found, distance = index.nearest(code, k + itself)
            others = index.ids[found] != query
            answers += zip([query] * k, index.ids[found][others][:k], distance[others][:k])
        return pd.DataFrame(answers, columns=["query_id", "neighbour_id", "distance"])

    best = rows.union(asking).groupBy("block", "shard").applyInPandas(
        search, "query_id bigint, neighbour_id bigint, distance int")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")
