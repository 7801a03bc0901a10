"""Collocations: phrases whose words stand together more often than their parts suggest.

Counting follows the stripes pattern. A prefix keys a counter of the words that follow it;
every task sends one stripe per prefix it has seen, and stripes are added up word by word.
The merged stripes hold all that scoring needs: extensions, the count of every part, and
for each phrase the largest count among the phrases that extend it.

Phrases grow a word at a time, and one is counted only where both its parts without the
last and without the first word are frequent. A bitmap of fixed largest size tells the
tasks which parts are; it can let a rare part pass, which costs time, but never hides a
frequent one. A prefix that holds over a thousandth of all words (so a thousand at most)
has its stripe split by the next word, so that no task meets it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortwise.llm.scratch import written

BOUNDARY = b"\n"
FOLD = bytes.maketrans(b".,;:!?\v\f\r\t", BOUNDARY * 9 + b" ")
BATCH_BYTES = 1 << 24
MOST_BITS = 1 << 28
HOT_SHARE = 1000
HOT_BLOCKS = 1024
STRIPE = "lang string, prefix string, block int, words array<string>, counts array<bigint>"
ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_slots(hashes: np.ndarray, size: int, lang: str, bits: int) -> np.ndarray:
    """For every run of ``size`` words, given by their hashes, its place in a bitmap of ``bits`` bits."""
    n = max(0, len(hashes) - size + 1)
    mixed = np.full(n, xxhash.xxh64_intdigest(lang), np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:k + n]) * ODD
        mixed ^= mixed >> np.uint64(29)
    return (mixed & np.uint64(bits - 1)).astype(np.int64)


def _numbered(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different value stands first, and the number of every element's value."""
    _, first, number = np.unique(key, return_index=True, return_inverse=True)
    return first, number


def stripes(lang: str, data: bytes, size: int, frequent: np.ndarray | None, hot: set[str]) -> pa.RecordBatch:
    """The stripes of all phrases of ``size`` words in ``data``: lower-case words and boundaries, split by spaces.

    ``frequent`` is the bitmap of frequent phrases one word shorter; ``hot`` holds the
    prefixes whose stripes are split into HOT_BLOCKS blocks.
    """
    words = pc.split_pattern(pa.array([data], pa.large_binary()).cast(pa.large_string()), " ").values
    coded = words.dictionary_encode()
    names, ids = coded.dictionary.cast(pa.string()), coded.indices.to_numpy()
    spelled = names.cast(pa.binary()).to_pylist()
    empty, boundary = (spelled.index(x) if x in spelled else -1 for x in (b"", BOUNDARY))
    ids = ids[ids != empty].astype(np.int64)
    n = max(0, len(ids) - size + 1)
    stops = np.concatenate(([0], np.cumsum(ids == boundary)))
    whole = stops[size:size + n] == stops[:n]
    hashes = word_hashes(spelled)
    if frequent is not None:
        slots = window_slots(hashes[ids], size - 1, lang, 8 * len(frequent))
        known = (frequent[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
        whole &= known[:n] & known[1:n + 1]
    at = np.flatnonzero(whole)
    prefix, example = np.zeros(len(at), np.int64), np.zeros(min(1, len(at)), np.int64)
    for k in range(size - 1):
        example, prefix = _numbered(prefix * len(spelled) + ids[at + k])
    pair, counts = np.unique(prefix * len(spelled) + ids[at + size - 1], return_counts=True)
    prefix, last = np.divmod(pair, len(spelled))
    starts = at[example]
    parts = [names.take(pa.array(ids[starts + k])) for k in range(size - 1)]
    spelling = pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""] * len(starts), pa.string())
    split = pc.is_in(spelling, pa.array(sorted(hot), pa.string())).to_numpy(zero_copy_only=False)
    block = np.where(split[prefix], (hashes[last] >> np.uint64(32)).astype(np.int64) % HOT_BLOCKS, 0)
    order = np.argsort(prefix * HOT_BLOCKS + block, kind="stable")
    key = (prefix * HOT_BLOCKS + block)[order]
    opens = np.flatnonzero(np.diff(key, prepend=-1))
    offsets = pa.array(np.append(opens, len(key)), pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array([lang] * len(opens), pa.string()), spelling.take(pa.array(prefix[order][opens])),
        pa.array(block[order][opens], pa.int32()),
        pa.ListArray.from_arrays(offsets, names.take(pa.array(last[order]))),
        pa.ListArray.from_arrays(offsets, pa.array(counts[order], pa.int64())),
    ], ["lang", "prefix", "block", "words", "counts"])


def _slices(texts: Iterator[bytes]) -> Iterator[bytes]:
    """``texts`` joined into pieces of about BATCH_BYTES, cut only where phrases end; ready for ``stripes``."""
    held, size = [], 0
    for text in texts:
        text, start = text.lower().translate(FOLD), 0
        while start < len(text):
            end = len(text)
            if end - start > BATCH_BYTES:
                end = text.find(BOUNDARY, start + BATCH_BYTES) + 1 or end
            held.append(text[start:end])
            size, start = size + end - start, end
            if size >= BATCH_BYTES:
                yield BOUNDARY.join(held).replace(BOUNDARY, b" \n ")
                held, size = [], 0
    if held:
        yield BOUNDARY.join(held).replace(BOUNDARY, b" \n ")


def _counted(docs: DataFrame, size: int, frequent: Broadcast | None, hot: set[str]) -> DataFrame:
    """``lang, prefix, word, f``: the merged stripes of all phrases of ``size`` words."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = frequent and np.frombuffer(frequent.value, np.uint8)
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                texts = batch.column("text").filter(pc.equal(langs, lang))
                for data in _slices(t.as_py() for t in texts):
                    found = stripes(lang, data, size, bitmap, hot)
                    for first in range(0, len(found), 10_000):
                        yield found.slice(first, 10_000)

    entries = F.explode(F.arrays_zip("words", "counts")).alias("entry")
    partial = docs.mapInArrow(local, STRIPE).repartition("lang", "prefix", "block")
    return (partial.select("lang", "prefix", "block", entries)
            .groupBy("lang", "prefix", "block", F.col("entry.words").alias("word"))
            .agg(F.sum("entry.counts").alias("f")).drop("block"))


def _bitmap(phrases: DataFrame, size: int) -> bytes:
    """A bitmap in which every phrase of ``size`` words has its bit set; MOST_BITS bits at most."""
    rows = phrases.count()
    bits = 1 << 16
    while bits < min(MOST_BITS, 32 * rows):
        bits *= 2

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_slots(word_hashes(phrase.encode().split(b" ")), size, lang, bits)[0]
                     for lang, phrase in zip(*(batch.column(c).to_pylist() for c in ("lang", "phrase")))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["slot"])

    places = phrases.select("lang", "phrase").mapInArrow(slots, "slot bigint")
    mask = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    filled = places.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(mask).alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[filled.column("at").to_numpy()] = filled.column("bits").to_numpy()
    return bitmap.tobytes()


def count_phrases(docs: DataFrame, *, text: str = "text", lang: str = "lang", longest: int = 5,
                  least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times, and the words per language.

    The first table has ``lang``, ``size``, ``prefix`` (all words but the last),
    ``phrase`` and ``f``; the second ``lang`` and ``n``. Words are cut at spaces and tabs,
    phrases end at ``.,;:!?`` and at line ends; letters A-Z are lower-cased. Rows
    without a language count as ``und``, null texts as empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    levels, hot, frequent = [], {""}, None
    for size in range(1, longest + 1):
        found = _counted(docs, size, frequent, hot)
        if size == 1:
            found = written(found, "words")
            totals = written(found.groupBy("lang").agg(F.sum("f").alias("n")), "word-totals")
            every = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        phrase = F.col("word") if size == 1 else F.concat_ws(" ", "prefix", "word")
        found = found.filter(F.col("f") >= least).select("lang", F.lit(size).alias("size"), "prefix", phrase.alias("phrase"), "f")
        if size > 1:
            found = written(found, "phrases")
        levels.append(found)
        if size < longest:
            hot = {r.phrase for r in found.filter(F.col("f") * HOT_SHARE > every).select("phrase").distinct().collect()}
            frequent = spark.sparkContext.broadcast(_bitmap(found, size))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    return phrases, totals


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", longest: int = 5, least: int = 100,
                 covered: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of ``a`` occurrences is cut in two where ``1000 * a * n / (l * r)``, rounded
    down, is lowest (the first such place); ``l`` and ``r`` count its two parts and ``n`` all
    words of the language. Phrases inside a longer frequent phrase that has at
    least ``covered`` percent of their occurrences are dropped. Ties in rank go to
    the larger ``a``, then to the phrase first in byte order. See ``count_phrases``
    for words and phrases; an empty table gives an empty result.
    """
    phrases, totals = count_phrases(docs, text=text, lang=lang, longest=longest, least=least)
    longer = phrases.filter("size > 1")
    candidates = longer.select("lang", "phrase", F.col("f").alias("a"))
    # Any longer phrase contains one that is longer by a word and no rarer, so those suffice.
    tail = F.substr("phrase", F.instr("phrase", F.lit(" ")) + 1)
    inside = longer.filter("size > 2").select("lang", F.explode(F.array("prefix", tail)).alias("phrase"), "f")
    covers = inside.groupBy("lang", "phrase").agg(F.max("f").alias("most"))
    kept = candidates.join(covers, ["lang", "phrase"], "left").filter(
        F.col("most").isNull() | (100 * F.col("most") < covered * F.col("a"))).drop("most")

    words = F.split("phrase", " ")
    kept = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("rest"))
    counts = phrases.select("lang", "phrase", "f")
    kept = kept.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    kept = kept.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    kept = kept.join(totals, "lang").withColumn("score", F.expr(
        "(cast(1000 * cast(a as decimal(18, 0)) as decimal(22, 0)) * cast(n as decimal(15, 0)))"
        " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    lowest = kept.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn(
        "rank", F.row_number().over(order).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
