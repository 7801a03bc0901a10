"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortwise.llm import phrases, queries

SCHEMA = "doc_id bigint, lang string, text string"


def plain(rows, longest=5, least=100, covered=100, top=2000) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        n = totals[lang]
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i:i + size]] = max(inner[p[i:i + size]], a)
        scored = []
        for p, a in frequent.items():
            if inner[p] and 100 * inner[p] >= covered * a:
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.fixture(scope="module")
def made_up():
    """Random words with set phrases among them, and odd rows."""
    dice = random.Random(11)
    vocabulary = ["The", "the", "river", "é", "日本", "\u0085", "x\x1cy", "a", "b", "c", "d\0", "\"q\"", "|"]
    sayings = ["New York City Hall clerk said", "as soon as", "é É é", "a a a a a a a", "b c. d b c"]
    rows = []
    for i in range(400):
        parts = [dice.choice(sayings) if dice.random() < 0.2 else dice.choice(vocabulary) for _ in range(60)]
        glue = [dice.choice([" "] * 12 + ["  ", "\t", ", ", ".", "\r\n", " ! "]) for _ in parts]
        rows.append((i, dice.choice(["en", "en", "en", "de", None, "und"]), "".join(p + g for p, g in zip(parts, glue))))
    odd = [None, "", " ", "...", "one", "\n\n", "the river " * 20_000, "x" * 40_000]
    return rows + [(900 + i, "en", text) for i, text in enumerate(odd)] + rows[:5]


@pytest.mark.parametrize("settings", [{}, {"least": 20, "longest": 3, "covered": 80, "top": 15}, {"least": 2, "longest": 4}])
def test_equals_the_plain_count(spark, made_up, settings):
    docs = spark.createDataFrame(made_up, SCHEMA).withColumn("PHRASE", F.lit(1)).withColumn("f", F.lit(1)).repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs, **settings).collect())) == plain(made_up, **settings)


def test_long_texts_are_cut_where_phrases_end(monkeypatch):
    text = b" ".join([b"one two. three four."] * 9)
    whole = list(phrases._slices(iter([text])))
    monkeypatch.setattr(phrases, "BATCH_BYTES", 10)
    cut = list(phrases._slices(iter([text])))
    assert len(whole) == 1 and len(cut) == 9 and b"".join(cut).split() == whole[0].split()
    assert all(piece.split()[-1] in (b"two", b"four") for piece in cut)


def test_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000_001
    levels = [("en", 1, "", "p", 100), ("en", 1, "", "q", 101), ("en", 2, "p", "p q", 100)]
    made = spark.createDataFrame(levels, "lang string, size int, prefix string, phrase string, f bigint")
    monkeypatch.setattr(phrases, "count_phrases", lambda *a, **b: (made, spark.createDataFrame([("en", big)], "lang string, n bigint")))
    assert phrases.collocations(made).first().score == 1000 * 100 * big // (100 * 101)


def test_query_over_all_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "lang", "text").collect()
    assert sorted(map(tuple, queries.collocations(spark, sf0001).collect())) == plain(rows)
