"""The whole way from raw documents to piece numbers."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cohortwise.llm import queries


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select(corpus_pipeline.COLUMNS)
    # Made up for this test: copies, a secret, and rows without an id.
    text = " ".join(f"the word {i} and of a tale" for i in range(40))
    more = [(10**6 + i, f"{text} api_key = {'Zk3' * 9}", "en", "web", 1) for i in range(5)] + [(None, text, "en", "web", 1)] * 2
    docs = docs.union(spark.createDataFrame(more, docs.schema))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == corpus_pipeline.COLUMNS
        seen[name] = docs.collect()
    distinct = [r.doc_id for r in seen["SimHash near-dedup"]]
    assert len(set(distinct) - {None}) == len(distinct) - distinct.count(None) < len(seen["quality rules"])
    assert sum(i is not None and i >= 10**6 for i in distinct) <= 1
    assert not any("Zk3" in r.text for r in seen["secret scans"])
    whole = {(r.doc_id, r.text) for r in seen["secret scans"]}
    assert {(r.doc_id, r.text) for r in seen["mixing sources to target weights"]} <= whole


def test_the_result_encodes_whole_texts(spark, sf0001):
    library = SentencePieceProcessor(model_file=queries.tokenizer_file(queries.PIECE_MODEL))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = corpus_pipeline.run(spark, sf0001).collect()
    assert found and all(r.verified for r in found)
    plain = [r for r in found if not re.search(r"\*\*|\[|secret|token|key|pass|AKIA|[0-9a-f]{20}", texts[r.doc_id], re.I)]
    assert plain and all(list(r.ids) == library.encode(texts[r.doc_id]) for r in plain[:50])
