"""Rearranged texts against a plain version, and their exact way back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwise.llm import queries
from cohortwise.llm.fill_middle import CharacterIndex, MiddleSettings, fill_in_middle, restore

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made up for these tests.
ODD = [None, "", " ", "a", " a", "a ", "\u0085 \x1c x\x0b", "one <P> two", "a < S> <M", "<", "<S", "é ß 日本 🙂 é z", "🙂",
       "S>x M> P>", "word " * 50_000, "é" * 70_000, "x\0y \0"]


def plain(key: object, text: str | None) -> tuple:
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_plain_version_and_comes_back(spark):
    rows = [(i * len(ODD) + k, text) for i in range(12) for k, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows + rows[:2] + [(None, "no id")], "doc_id bigint, text string")
    docs = docs.withColumn("MIDDLE", F.lit(1)).withColumn("output", F.lit("x"))
    made = fill_in_middle(docs)
    assert made.columns == [*docs.columns, "middle_"]
    found = made.withColumn("back", restore(F.col("middle_.output"), F.col("middle_.form"))).collect()
    assert len(found) == len(rows) + 3
    for row in found:
        m = row.middle_
        assert (m.n, m.form, m.prefix_chars, m.middle_chars, m.output) == plain("" if row.doc_id is None else row.doc_id, row.text)
        assert row.back == (row.text or "")
    assert {row.middle_.form for row in found} == {"plain", "psm", "spm"}


def test_cuts_between_characters(spark):
    settings = MiddleSettings(rate=100, unit="characters")
    docs = spark.createDataFrame([(i, "é日🙂a" * i) for i in range(40)], "doc_id int, text string")
    for row in fill_in_middle(docs, settings=settings).withColumn(
            "back", restore(F.col("middle.output"), F.col("middle.form"))).collect():
        assert row.middle.n == 4 * row.doc_id and row.back == row.text
        if row.doc_id:
            start = row.middle.prefix_chars
            assert row.middle.output.endswith("<M>" + row.text[start:start + row.middle.middle_chars])


@given(st.text())
def test_index_converts_both_ways(text):
    data = text.encode()
    points = np.arange(len(text) + 1)
    offsets = np.array([len(text[:i].encode()) for i in points])
    index = CharacterIndex(data)
    assert index.length == len(text)
    assert np.array_equal(index.to_bytes(points), offsets) and np.array_equal(index.to_characters(offsets), points)


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("<P>", "(S)", "<M>"), ("<P>", "<<S", "<M>"), ("<P", "<PS", "<M")])
def test_marks_that_could_arise_by_chance_are_refused(marks):
    with pytest.raises(ValueError):
        MiddleSettings(marks=marks)


def test_an_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_query_over_all_documents(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    found = queries.middle_forms(spark, sf0001).collect()
    assert len(found) == len(docs)
    for row in found:
        n, form, prefix, middle, output = plain(row.doc_id, docs[row.doc_id])
        shas = [hashlib.sha256(t.encode()).hexdigest() for t in (output, docs[row.doc_id] or "")]
        assert tuple(row) == (row.doc_id, n, form, prefix, middle, *shas)
