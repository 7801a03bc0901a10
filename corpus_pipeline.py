"""From raw documents to training input: five text operators in a row.

``run`` applies the stages of STAGES to the documents of one folder. Each stage reads
what the one before has kept, written as Parquet in the session's shared checkpoint
folder; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import mixing, near_duplicates, pieces, quality, secrets
from cohortwise.llm.queries import PIECE_MODEL, tokenizer_file
from cohortwise.llm.scratch import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judge_quality(docs)
    return judged.filter(F.col(judged.columns[-1])["kept"]).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Rows that share an id are one document; one of them stays. Rows without an id all stay.
    """
    groups = near_duplicates.near_duplicates(docs)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.filter("doc_id is null"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares: a document has a row for every time it is taken.

    The document at which a source's budget ends is taken whole if that comes nearer to the budget.
    """
    text = F.col("text")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", mixing.count_words(text).alias("size"),
                        mixing.plain_share(text).alias("quality"))
    taken = mixing.mix_sources(written(sizes, "document-sizes")).filter("taken > 0").select(
        F.col("id").alias("taken_id"), "size", "taken").distinct()
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    rows = docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_id"])).filter(copies > 0)
    return rows.select(*docs.columns, F.explode(F.sequence(F.lit(1), copies))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document the piece numbers a model trains on."""
    encoded = pieces.encode_pieces(docs.select("doc_id", "source", "text"), tokenizer_file(PIECE_MODEL))
    return encoded.select("doc_id", "source", "pieces.ids", "pieces.verified")


STAGES = [
    ("quality rules", keep_good_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_by_source),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training input made from ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(COLUMNS)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.split()[0].lower())
    return docs
