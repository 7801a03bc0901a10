"""SentencePiece encoding and decoding of whole texts in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.scratch import free_name
from cohortwise.llm.sentencepiece_model import codec

TEXTS_AT_ONCE = 500


def ship(df: DataFrame, path: str) -> str:
    """Send a model file to all executors with the job; returns its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode_pieces(docs: DataFrame, model: str, *, text: str = "text") -> DataFrame:
    """All columns of ``docs``, and a last one, ``pieces``: a struct of two.

    ``ids`` holds the piece numbers of the whole text, without begin or end;
    ``verified`` says that they decode to the (normalised) text and equal those of the
    sentencepiece library. Null and empty texts have no pieces. If the name is taken,
    underscores are added to it. ``model`` is a file on the driver.
    """
    name = ship(docs, model)

    @F.arrow_udf("ids array<int>, verified boolean")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(SparkFiles.get(name))
        for batch in batches:
            ids, counts, passed = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [np.ones(0, bool)]
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                found = own.encode(batch.slice(first, TEXTS_AT_ONCE).to_pylist())
                for kept, part in zip((ids, counts, passed), found, strict=True):
                    kept.append(part)
            ends = np.cumsum(np.concatenate(counts)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.StructArray.from_arrays([lists, pa.array(np.concatenate(passed))], ["ids", "verified"])

    return docs.withColumn(free_name(docs, "pieces"), encoded(F.col(f"`{text}`")))


def decode_pieces(docs: DataFrame, ids: Column, model: str, *, into: str = "text") -> DataFrame:
    """``docs`` with column ``into``: the text of the piece numbers ``ids``; null for null."""
    name = ship(docs, model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(SparkFiles.get(name))
        for batch in batches:
            texts = []
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.slice(first, TEXTS_AT_ONCE).to_pylist()
                back = own.decode([row or [] for row in rows])
                texts += [None if row is None else text for row, text in zip(rows, back, strict=True)]
            yield pa.array(texts, pa.string())

    return docs.withColumn(into, decoded(ids))
