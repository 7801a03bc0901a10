"""Scoring texts with a context-mixing language model learned from word counts.

Learning takes one pass over the texts, which counts words, and a few over the counts.
Five parts in six of the training texts fill the model's tables; on the sixth part the
weights, the last table and the share given to plain word frequency are fitted. Scoring is
one more pass. The tasks get tables of fixed size and what is known of at most ``FREQUENT``
common words; what is known of the other words is joined to the texts that hold them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm import context_mixing as cm
from cohortwise.llm.scratch import written

FREQUENT = 200_000
BLOCK = 1 << 16
NEWTON_STEPS = 4
SHARES = (0.02, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.98)
#: Word counts at which the share of plain frequency may change.
CLASSES = (1, 2, 10, 100, 1000, 10000)


def count_words(texts: DataFrame) -> DataFrame:
    """Every word of the texts with its counts.

    ``texts`` has ``text`` and ``part``: 0 fits the tables, 1 tunes, 2 is held out. ``n``
    counts a word in parts 0 and 1, ``n_fit`` in part 0, and ``uses`` everywhere.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = (Counter(), Counter(), Counter())

        def flush() -> pd.DataFrame:
            words = list(found[0] | found[1] | found[2])
            rows = pd.DataFrame({"word": words} | {f"n{i}": [part[w] for w in words] for i, part in enumerate(found)})
            for part in found:
                part.clear()
            return rows

        for pdf in batches:
            for part, text in zip(pdf["part"], pdf["text"], strict=True):
                found[part].update(cm.coded_words(text))
                if sum(map(len, found)) > FREQUENT:
                    yield flush()
        yield flush()

    parts = texts.select("part", "text").mapInPandas(count, "word binary, n0 long, n1 long, n2 long")
    counts = parts.groupBy("word").agg(F.sum(F.col("n0") + F.col("n1")).alias("n"), F.sum("n0").alias("n_fit"),
                                       F.sum(F.col("n0") + F.col("n1") + F.col("n2")).alias("uses"))
    return written(counts, "word-counts")


def add_paths(counts: DataFrame) -> DataFrame:
    """``counts`` with ``path``: what training knows of every decision after the whole word so far.

    No word is left out of the evidence, however rare, and none shares its place with
    another. Words are dealt in sorted order to lists. Words with the same beginning stand
    together, so only what the first or last word of a list begins with can go on in
    another list; the counts for these beginnings are added up first.
    """
    columns = [c for c in counts.columns if c != "word"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({c: [pdf[c].tolist()] for c in pdf.columns})

    lists = written(counts.repartitionByRange("word").sortWithinPartitions("word").mapInPandas(
        pack, ", ".join(["word array<binary>", *[f"{c} array<long>" for c in columns]])), "sorted-words")

    def at_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for words, n_fit in zip(pdf["word"], pdf["n_fit"], strict=True):
                before, byte, sizes = cm.steps(list(words))
                rows = pd.DataFrame({"before": before, "byte": byte.astype(np.int16), "n_fit": np.repeat(n_fit, sizes)})
                rows = rows[np.isin(before, cm.steps([words[0], words[-1]])[0])]
                rows = rows.groupby(["before", "byte"], as_index=False).sum()
                yield rows.assign(lists=(~rows["before"].duplicated()).astype(np.int64))

    ends = written(lists.select("word", "n_fit").mapInPandas(at_ends, "before long, byte short, n_fit long, lists long"), "list-ends")
    shared = ends.groupBy("before").agg(F.sum("lists").alias("lists")).filter("lists > 1")
    sums = ends.join(shared, "before", "left_semi").groupBy("before", "byte").agg(F.sum("n_fit").alias("n_fit")).toArrow()
    known = counts.sparkSession.sparkContext.broadcast(sums)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, byte, n_fit = (column.to_numpy() for column in known.value.columns)
        for pdf in batches:
            for own in pdf.to_dict("records"):
                words = list(own["word"])
                here = np.isin(before, cm.steps([words[0], words[-1]])[0])
                yield pd.DataFrame(own | {"word": words, "path": cm.paths(words, own["n_fit"], (before[here], byte[here], n_fit[here]))})

    rows = lists.mapInPandas(unpack, ", ".join(["word binary", *[f"{c} long" for c in columns], "path binary"]))
    result = written(rows, "word-paths")
    known.destroy()
    return result


def frequent_words(words: DataFrame) -> DataFrame:
    """The most used words, at most ``FREQUENT``; words of about equal use are in or out together."""
    level = F.floor(4 * F.log2("uses"))
    least, total = math.inf, 0
    for own, kinds in sorted(words.groupBy(level).count().collect(), reverse=True):
        total += kinds
        if total > FREQUENT:
            break
        least = own
    return words.filter(level >= F.lit(float(least))).select("word", "n", "path")


def _batched(pdf: pd.DataFrame, size: int = cm.AT_ONCE) -> Iterator[pd.DataFrame]:
    return (pdf.iloc[i:i + size] for i in range(0, len(pdf), size))


def fill_tables(counts: DataFrame) -> np.ndarray:
    """States of all slots."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(2 * cm.SLOTS, np.int64)
        for pdf in batches:
            for part in _batched(pdf):
                slots, answers, taken = cm.decisions(part["word"].tolist())
                times = np.repeat(part["n_fit"].to_numpy(), taken)
                for own in slots.T:
                    np.add.at(table, 2 * own.astype(np.int64) + answers, times)
        for i in range(0, len(table), BLOCK):
            if table[i:i + BLOCK].any():
                yield pd.DataFrame({"at": [i // BLOCK], "counts": [table[i:i + BLOCK].tobytes()]})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for pdf in batches:
            for at, part in pdf.itertuples(index=False):
                sums[at] = sums.get(at, 0) + np.frombuffer(part, np.int64)
        for at, total in sums.items():
            yield pd.DataFrame({"at": [at], "states": [cm.slot_states(total.reshape(-1, 2)).tobytes()]})

    parts = counts.filter("n_fit > 0").select("word", "n_fit").mapInPandas(add_up, "at int, counts binary")
    states = np.full(cm.SLOTS, cm.slot_states(np.zeros(2)), np.int16)
    for at, found in parts.repartition("at").mapInPandas(join, "at int, states binary").collect():
        states[at * BLOCK // 2:(at + 1) * BLOCK // 2] = np.frombuffer(found, np.int16)
    return states


def _sum_over_words(words: DataFrame, states: Broadcast, method: str, weights: np.ndarray) -> np.ndarray:
    """Sum of an array that ``Mixer.method`` gives for words and their ``times``; of fixed size."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer = cm.Mixer(states.value, weights)
        for pdf in batches:
            total = sum(getattr(mixer, method)(part["word"].tolist(), part["path"].tolist(), part["times"].to_numpy())
                        for part in _batched(pdf))
            yield pd.DataFrame({"at": np.arange(np.size(total)), "value": np.ravel(total)})

    rows = words.select("word", "path", "times").mapInPandas(sums, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
    result = np.zeros(max((r[0] for r in rows), default=-1) + 1)
    result[[r[0] for r in rows]] = [r[1] for r in rows]
    return result


def fit_mixer(tuning: DataFrame, states: Broadcast) -> tuple[np.ndarray, np.ndarray | None]:
    """Weights and last table that suit the tuning words (``word``, ``path``, ``times``)."""
    rest, k = 10.0, cm.CONTEXTS  # pull towards the first weights, for gates that are rarely met
    start = weights = np.full((cm.GATES, k), cm.FIRST_WEIGHT)
    for _ in range(NEWTON_STEPS):
        sums = _sum_over_words(tuning, states, "newton_sums", weights)
        if not sums.size:
            return weights, None
        sums = sums.reshape(cm.GATES, -1)
        slope = sums[:, :k] - rest * (weights - start)
        curve = sums[:, k:].reshape(-1, k, k) + rest * np.eye(k)
        weights = weights + np.linalg.solve(curve, slope[:, :, None])[:, :, 0]
    met = _sum_over_words(tuning, states, "answers_met", weights).reshape(cm.GATES, cm.BUCKETS, 2)
    middle = cm.squash(np.arange(cm.BUCKETS) / 2 - 12)
    return weights, (met[..., 1] + 20 * middle) / (met.sum(axis=2) + 20)


def _count_class(n: Column) -> Column:
    return sum(((n >= low).cast("int") for low in CLASSES[1:]), (n >= CLASSES[0]).cast("int"))


def _mixed(share: Column, base: Column, bits: Column) -> Column:
    return F.log10(share * base + (1 - share) * F.pow(F.lit(2.0), -bits))


def fit_shares(counts: DataFrame, states: Broadcast, weights: np.ndarray) -> list[float]:
    """Per class of word count, the share of plain frequency that codes the tuning words best."""

    def cost(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer = cm.Mixer(states.value, weights)
        for pdf in batches:
            for part in _batched(pdf):
                yield part[["n_fit", "times"]].assign(bits=mixer.static_bits(part["word"].tolist(), part["path"].tolist()))

    total = counts.agg(F.sum("n_fit"), F.count_if(F.col("n_fit") > 0)).first()
    base = (F.col("n_fit") + 1) / F.lit(float((total[0] or 0) + total[1] + 1))
    sums = [F.sum(F.col("times") * _mixed(F.lit(s), base, F.col("bits"))) for s in SHARES]
    rows = (counts.filter("n > n_fit").select("word", "path", "n_fit", (F.col("n") - F.col("n_fit")).alias("times"))
            .mapInPandas(cost, "n_fit long, times long, bits double")
            .groupBy(_count_class(F.col("n_fit"))).agg(*sums).collect())
    best = {row[0]: SHARES[int(np.argmax(row[1:]))] for row in rows}
    return [best.get(i, 0.5) for i in range(len(CLASSES) + 1)]


def score_texts(docs: DataFrame, held_out: Column, tunes: Column, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log-probabilities of every text under word frequency and under the model.

    The model learns from rows that are not ``held_out``; of these, the ``tunes`` ones fit
    its weights. Tokens are the lower-cased words and one end. Returns ``id``, ``held_out``,
    ``n_bytes`` (coded), ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (frequency with one added to every count), ``score`` and
    ``bits_per_byte``. Null and empty texts are an end only. Rows are scored one by one, so
    repeated rows get equal scores.
    """
    part = F.when(~held_out, F.when(tunes, 1).otherwise(0)).otherwise(2)
    source = docs.select(F.col(f"`{id}`").alias("id"), held_out.alias("held_out"), part.alias("part"), F.col(f"`{text}`").alias("text"))
    words = add_paths(count_words(source))
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    context = docs.sparkSession.sparkContext
    states = context.broadcast(fill_tables(words))
    tuning = words.filter("n > n_fit").select("word", "path", (F.col("n") - F.col("n_fit")).alias("times"))
    weights, last = fit_mixer(tuning, states)
    shares = np.array(fit_shares(words, states, weights))
    divisor = float(tokens + kinds + 1)
    common = context.broadcast(frequent_words(words).toArrow())  # as columns: as many objects would fill the driver

    def find_rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = set(common.value["word"].to_pylist())
        for pdf in batches:
            yield pdf.assign(rare=[list(set(cm.coded_words(text)) - known) for text in pdf["text"]])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer = cm.Mixer(states.value, weights, last)
        word, n, path = (column.to_pylist() for column in common.value.columns)
        known = dict(zip(word, zip(n, path, strict=True), strict=True))
        for pdf in batches:
            for part in _batched(pdf, 200):
                texts = [cm.coded_words(text) for text in part["text"]]
                rare = {w: (n, path) for own in part[["word", "n", "path"]].itertuples(index=False) if own[0] is not None
                        for w, n, path in zip(*own, strict=True)}
                found = rare | {w: known[w] for text in texts for w in text if w in known}
                sizes = np.array(list(map(len, texts)))
                starts = np.cumsum(sizes) - sizes
                bits = mixer.bits(texts, lambda w: found[w][1])
                n = np.fromiter((found[w][0] for text in texts for w in text), np.int64, sizes.sum())
                base, share = (n + 1) / divisor, shares[np.searchsorted(CLASSES, n, "right")]
                yield part[["id", "held_out"]].assign(
                    n_bytes=[sum(map(len, text)) + len(text) - 1 for text in texts], n_tokens=sizes,
                    n_known=np.add.reduceat((n > 0).astype(np.int64), starts), base_score=np.add.reduceat(np.log10(base), starts),
                    score=np.add.reduceat(np.log10(share * base + (1 - share) * 2.0**-bits), starts))

    id_type = dict(source.dtypes)["id"]
    columns = f"id {id_type}, held_out boolean"
    rows = written(source.select(F.monotonically_increasing_id().alias("row"), "id", "held_out", "text").mapInPandas(
        find_rare, f"row long, {columns}, text string, rare array<binary>"), "texts-to-score")
    own = (rows.select("row", F.explode("rare").alias("word")).join(words.select("word", "n", "path"), "word")
           .groupBy(F.col("row").alias("of")).agg(F.collect_list(F.struct("word", "n", "path")).alias("own")))
    scored = written(
        rows.join(own, F.col("row") == F.col("of"), "left").select("id", "held_out", "text", "own.word", "own.n", "own.path")
        .mapInPandas(score, f"{columns}, n_bytes long, n_tokens long, n_known long, base_score double, score double"), "scored-texts")
    states.destroy()
    common.destroy()
    return scored.select(
        F.col("id").alias(id), "held_out", "n_bytes", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score", "score", (-F.col("score") / F.lit(float(np.log10(2))) / F.col("n_bytes")).alias("bits_per_byte"))
