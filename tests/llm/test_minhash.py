"""MinHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.llm import minhash, queries

SCHEMA = "doc_id bigint, text string"


def plain_set(text: str | None, shingle: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(shingle, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if size else frozenset()


def plain(rows, shingle=5, percent=80) -> list[tuple]:
    sets = [plain_set(text, shingle) for _, text in rows]
    label = list(range(len(rows)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and (a is b or 100 * len(a & b) >= percent * len(a | b)):
                label[top(i)] = top(j)
    lowest = {}
    for i, (name, _) in enumerate(rows):
        if name is not None:
            lowest[top(i)] = min(name, lowest.get(top(i), name))
    return [(name, len(s), lowest.get(top(i)), name == lowest.get(top(i))) for i, ((name, _), s) in enumerate(zip(rows, sets))]


@pytest.fixture(scope="module")
def made_up():
    """Random words, copies with a few words changed, chains of such copies, shared passages and odd rows."""
    dice = random.Random(7)
    words = ["".join(dice.choices("aeiourstnlé", k=dice.randint(2, 8))) for _ in range(800)]
    texts = [" ".join(dice.choices(words, k=dice.randint(5, 200))) for _ in range(120)]
    passage = " ".join(dice.choices(words, k=90))
    texts += [f"{passage} {' '.join(dice.choices(words, k=70))}" for _ in range(30)]
    for start in range(0, 60, 3):
        text = texts[start]
        for _ in range(6):
            changed = text.split()
            for _ in range(max(1, len(changed) // 40)):
                changed[dice.randrange(len(changed))] = dice.choice(words)
            texts.append(" ".join(changed))
            text = texts[-1] if start % 2 else text
    texts += [texts[4]] * 25 + [texts[5].upper()]
    texts += [None, None, "", " \n", "\u0085", "one", "One", "one two", "one two one two", "x " * 50_000, "tail " + "x " * 50_000]
    return [(i + 10, text) for i, text in enumerate(texts)] + [(12, texts[2]), (12, texts[3]), (None, texts[0]), (None, "alone without an id")]


@pytest.mark.parametrize("shingle, percent", [(2, 80), (5, 80), (1, 90)])
def test_equals_all_pairs(spark, made_up, shingle, percent):
    docs = spark.createDataFrame(made_up, SCHEMA).withColumn("V", F.lit(1)).withColumn("component_id", F.lit("x")).repartition(3)
    found = minhash.similar_texts(docs, shingle=shingle, percent=percent).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    # A row with nothing but null ids around it is kept.
    expected = [(*r[:3], r[3] or r[2] is None) for r in plain(made_up, shingle, percent)]
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)


def test_agreement_of_sketches_is_the_similarity():
    dice = np.random.default_rng(1)
    for size, shared in ((1, 1), (3, 2), (40, 30), (3000, 2500)):
        agree = []
        for _ in range(30):
            pool = dice.integers(0, 2**64, 2 * size - shared, dtype=np.uint64)
            agree.append(np.mean(minhash.sketch(pool[:size]) == minhash.sketch(pool[size - shared:])))
        assert abs(np.mean(agree) - shared / (2 * size - shared)) < 0.03 + 0.3 * (size < 9)


def test_shared_elements_are_counted_exactly():
    dice = np.random.default_rng(2)
    sets = [np.unique(dice.integers(0, 60, size)) for size in (0, 1, 5, 30, 80, 80)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    for i in range(len(sets)):
        expected[i][i] = len([e for e in sets[i] if sum(e in s for s in sets) > 1])
    assert minhash.shared_elements(sets, step=7).tolist() == expected


def test_large_buckets_are_compared_in_blocks(spark, made_up, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_ELEMENTS", 300)
    found = minhash.similar_texts(spark.createDataFrame(made_up, SCHEMA), shingle=2).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id) == sorted(r[::2] for r in ((a, 0, c) for a, _, c, _ in plain(made_up, 2)) if r[0])


def test_an_empty_table(spark):
    assert minhash.similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_over_all_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, queries.similar_documents(spark, sf0001).collect())) == sorted(plain(rows, 2))
