"""MinHash near-duplicates of whole texts, by fast similarity sketches.

A sketch has a fixed number of bins. In every round each element of a text's set is hashed to a
bin and a value; a bin keeps the least value of the first round that reaches it, and
sketching stops once every bin is filled. If random rounds have not filled them,
one more round per bin puts all elements there, so a set of one element fills its
sketch too. Two sketches agree in a bin with the chance that is the similarity of
the sets, and agreement over all bins is at least as concentrated as with independent hashes.

Texts that agree in all bins of a band share a bucket. A bucket isn't turned into all of
its pairs: its members are compared with a centre first, and then only with
members that the links found so far don't already join to them. Links are always
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.components import connected_components
from cohortwise.llm.scratch import written

BANDS = 64
BAND_BINS = 8
BINS = BANDS * BAND_BINS
BLOCK_ELEMENTS = 200_000
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
WEIGHTS = (np.arange(1, BAND_BINS + 1, dtype=np.uint64) * FIRST) | np.uint64(1)
UNFILLED = np.uint64(2**64 - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * SECOND
    values = (values ^ (values >> np.uint64(29))) * FIRST
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, shingle: int = 2) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; a shorter text is one shingle, a wordless one none.

    Words are cut at ASCII white space, with the letters A-Z lower-cased.
    """
    words = text.encode().lower().split() if text else []
    size = min(shingle, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        found = _mixed(found * SECOND + hashes[k:k + len(found)])
    return np.unique(found)


def sketch(elements: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The similarity sketch of a set of 64-bit numbers that isn't empty."""
    found = np.full(bins, UNFILLED)
    step = max(1, 4 * bins // len(elements))
    for first in range(0, 2 * bins, step):
        rounds = np.arange(first, min(first + step, 2 * bins), dtype=np.uint64)[:, None]
        values = _mixed(elements + (rounds + np.uint64(1)) * FIRST)
        at = np.where(rounds < bins, values % np.uint64(bins), rounds - np.uint64(bins))
        np.minimum.at(found, at.astype(np.int64).ravel(), ((rounds << np.uint64(53)) | (values >> np.uint64(11))).ravel())
        if found.max() != UNFILLED:
            break
    return found


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One number per band of a sketch, equal where all bins of the band are."""
    return _mixed((bins.reshape(-1, BAND_BINS) * WEIGHTS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)


def _sketches(shingle: int):
    @F.pandas_udf("n long, digest binary, bands array<long>")
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = shingle_set(text, shingle)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), band_keys(sketch(found)))
                            if len(found) else (0, None, None))
            yield pd.DataFrame(rows, columns=["n", "digest", "bands"])

    return sketches


def _elements(shingle: int):
    @F.pandas_udf("v binary, elements array<long>")
    def elements(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(text, shingle) for text in texts]
            yield pd.DataFrame({"v": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "elements": [s.view(np.int64) for s in sets]})

    return elements


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    left, right = (sets.select(F.col("v").alias(side), F.col("elements").alias(f"of_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(left, "a").join(right, "b").filter(100 * shared.cast("long") >= percent * union).select("a", "b")


def shared_elements(sets: list[np.ndarray], step: int = 4096) -> np.ndarray:
    """How many elements every two of the sets share, exactly."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    rows, numbers = rows[common[numbers]], (np.cumsum(common) - 1)[numbers[common[numbers]]]
    order = np.argsort(numbers, kind="stable")
    rows, numbers = rows[order], numbers[order]
    total = np.zeros((len(sets), len(sets)))
    for first in range(0, int(common.sum()), step):
        low, high = np.searchsorted(numbers, [first, first + step])
        part = np.zeros((len(sets), step), np.float32)
        part[rows[low:high], numbers[low:high] - first] = 1.0
        total += part @ part.T
    return total.astype(np.int64)


def _other_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that have different ``component``; as few as join them all.

    A bucket is compared in pairs of blocks of about BLOCK_ELEMENTS elements. No pair becomes a row.
    """
    blocks = members.groupBy("key").agg(F.ceil(F.sum("n") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("v"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = members.join(blocks, "key").join(sets, "v").select("key", "v", "component", "elements", own.alias("own"), other)
    rows = rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        names, found = block["v"].tolist(), []
        elements = [np.asarray(e) for e in block["elements"]]
        sizes, shared = np.array(list(map(len, elements))), shared_elements(elements)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        top = dict(zip(block["component"], block["component"]))

        def find(c: bytes) -> bytes:
            while top[c] != c:
                c = top[c] = top[top[c]]
            return c

        _, component = np.unique(block["component"], return_inverse=True)
        for i, j in zip(*np.nonzero(np.triu(linked & (component[:, None] != component)))):
            a, b = find(block["component"].iat[i]), find(block["component"].iat[j])
            if a != b:
                top[a] = b
                found.append(sorted((names[i], names[j])))
        return pd.DataFrame(found, columns=["a", "b"])

    return rows.groupBy("key", "low", "high").applyInPandas(compare, "a binary, b binary")


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Enough links between ``members`` (``key``, ``v``, ``n``) of common buckets to join all that are joined by any."""
    near = (100 * F.least("n", "n_") >= percent * F.greatest("n", "n_")) & (F.col("v") != F.col("v_"))
    ordered = [F.least("v", "v_").alias("a"), F.greatest("v", "v_").alias("b")]

    # The text that shares most buckets with others is likely the one that a group of copies was made from.
    sizes = members.groupBy("key").agg(F.count("*").alias("size"))
    drawn = members.join(sizes, "key").groupBy("v", "n").agg(F.sum("size").alias("met"))
    centres = members.join(drawn.select("v", "met"), "v").groupBy("key").agg(
        F.max(F.struct("met", "v", "n")).alias("centre")).select("key", F.col("centre.v").alias("v_"), F.col("centre.n").alias("n_"))
    pairs = members.join(centres, "key").filter(near).select(*ordered).distinct()
    found = written(_confirmed(pairs, sets, percent), "centre-links")

    # What the centres have joined needs no more links inside; every other pair of a bucket is compared.
    joined = connected_components(found).select(F.col("vertex").alias("v"), "component")
    open_ = members.join(joined, "v", "left").withColumn("component", F.coalesce("component", "v"))
    # Similar texts meet in many buckets; of those with the same members, one is enough.
    mixed = open_.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("v")).alias("members")).filter("low != high")
    mixed = mixed.groupBy("low", "high", "size", "members").agg(F.min("key").alias("key"))
    open_ = written(open_.join(mixed.select("key"), "key"), "open-members")
    return found.union(written(_other_links(open_, sets, percent), "other-links"))


def similar_texts(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if they share ``percent`` of their distinct word shingles
    (intersection over union); ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the rows that have it. A pair at exactly 80 percent shares no
    bucket, and so is missed, once in 100,000 times; closer pairs far less often. Null and
    wordless texts are linked with nothing. Repeated rows give repeated rows; null ids
    are ignored when the smallest is taken, and a row with nothing but null ids around it is kept.
    """
    docs = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    rows = written(docs.select("id", _sketches(shingle)("text").alias("s")).select("id", "s.*"), "sketches")
    texts = rows.filter("n > 0")
    distinct = written(texts.groupBy("digest").agg(F.min("id").alias("lowest"), F.first("n").alias("n"), F.first("bands").alias("bands")),
                       "distinct-sets")
    members = distinct.select(F.explode("bands").alias("key"), F.col("digest").alias("v"), "n")
    shared = members.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1").select("key")
    members = written(members.join(shared, "key"), "bucket-members")

    needed = members.select("v").distinct()
    owners = distinct.join(needed, F.col("digest") == F.col("v"), "left_semi").select(F.col("lowest").alias("owner")).distinct()
    found = docs.join(owners, F.col("id").eqNullSafe(F.col("owner")), "left_semi")
    sets = found.select(_elements(shingle)("text").alias("s")).select("s.*").join(needed, "v", "left_semi")
    sets = written(sets.dropDuplicates(["v"]), "full-sets")

    groups = connected_components(_links(members, sets, percent))
    grouped = distinct.join(groups, F.col("digest") == F.col("vertex"), "left").select(
        "digest", "lowest", F.coalesce("component", "digest").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    names = grouped.select("digest", "component").join(lowest, "component").select("digest", "component_id")
    result = texts.join(names, "digest").select("id", "n", "component_id").union(
        rows.filter("n = 0").select("id", "n", F.col("id")))
    return result.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
