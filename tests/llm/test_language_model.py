"""Language-model scores: exact word frequencies, a decodable code, and held-out texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.llm import context_mixing as cm
from cohortwise.llm import language_model, queries


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    return docs, queries.text_scores(spark, sf0001).collect()


def test_base_scores_match_plain_counts(scored):
    docs, rows = scored
    held = {i for i in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, text in docs.items() if i not in held for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    assert len(rows) == len(docs)
    for r in rows:
        own = tokens(docs[r.doc_id])
        expected = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in own)
        assert r.base_score == pytest.approx(expected, rel=1e-9)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), total)
        assert r.n_known == sum(t in counts for t in own)


def test_model_beats_word_frequency_on_held_out_texts(scored):
    held = [r for r in scored[1] if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_every_word_has_its_own_path():
    words = [b"the", b"then", b"", b"\xff\x00", "é".encode(), cm.END]
    _, answers, taken = cm.decisions(words)
    assert taken.sum() == len(answers)
    paths = ["".join("01"[int(a)] for a in part) for part in np.split(answers, np.cumsum(taken)[:-1])]
    assert not any(a != b and b.startswith(a) for a in paths for b in paths)


def test_decisions_do_not_depend_on_neighbours():
    words = [b"river", b"stone", cm.END, b"x" * 500]
    together = np.split(cm.decisions(words)[0], np.cumsum(cm.decisions(words)[2])[:-1])
    for word, part in zip(words, together, strict=True):
        assert (cm.decisions([word])[0] == part).all()


@pytest.mark.parametrize("together", [1, 3, 1000])
def test_paths_hold_the_evidence_of_every_word(spark, monkeypatch, together):
    monkeypatch.setattr(language_model, "FREQUENT", 2)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, together)
    texts = [(0, "the the then river"), (0, "riven the \u00e9"), (1, "rivet"), (2, "rover the")]
    try:
        words = language_model.add_paths(language_model.count_words(spark.createDataFrame(texts, "part int, text string"))).collect()
    finally:
        spark.conf.set(size, before)
    assert {bytes(r.word) for r in words} == {w for _, text in texts for w in tokens(text)}
    fit = Counter(w if w == cm.END else w + b" " for part, text in texts if part == 0 for w in tokens(text))
    for r in words:
        word, expected = bytes(r.word) if r.word == cm.END else bytes(r.word) + b" ", []
        for i, byte in enumerate(word):
            for step in range(cm.LENGTHS[byte]):
                sides = [0, 0]
                for other, n in fit.items():
                    if other[:i] == word[:i] and len(other) > i and (cm.ANSWERS[other[i], :step] == cm.ANSWERS[byte, :step]).all():
                        sides[int(cm.ANSWERS[other[i], step])] += n
                expected.append(cm.slot_states(np.array(sides)))
        assert np.frombuffer(r.path, np.int16).tolist() == expected


def test_common_words_are_corrected_too():
    word, states = b"river", np.full(cm.SLOTS, cm.slot_states(np.array([300, 200])), np.int16)
    path = np.full(cm.decisions([word])[2][0], cm.slot_states(np.array([300, 200])), np.int16).tobytes()
    bits = cm.Mixer(states).bits([[word] * 200], lambda _: path)
    assert bits[-1] != bits[0]


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (2, ""), (3, "same words " * 20_000), (4, "new"), (None, "same")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("row", F.lit(1))
    found = language_model.score_texts(docs, F.coalesce(F.col("doc_id") == 4, F.lit(False)), F.lit(False))
    by_id = {r.doc_id: r for r in found.collect()}
    assert by_id[1].n_tokens == 1 and by_id[1].score == by_id[2].score < 0
    assert by_id[3].n_tokens == 40_001 and by_id[4].n_known == 1
    assert language_model.score_texts(docs.limit(0), F.lit(False), F.lit(False)).count() == 0
