"""The text operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import (fill_middle, hamming_search, html_text, language_model, minhash, mixing, near_duplicates,
                            phrases, pieces, quality, secrets, token_counts, warc)
from cohortwise.llm.scratch import written

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
BASE_KINDS = ("assign", "access", "hex")


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors, by the bits of their signs, for every twentieth vector."""
    codes = _table(spark, sf_dir, "embeddings").select(
        F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    codes = written(codes, "sign-codes")
    return hamming_search.nearest_codes(codes, codes.filter("id % 20 = 0"), k=10)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    docs = quality.judge_quality(_table(spark, sf_dir, "documents"), carry=["doc_id"])
    return docs.select("doc_id", "quality.*")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    found = near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the three base rules."""
    found = secrets.scan_secrets(_table(spark, sf_dir, "documents"))
    kinds = [rule.kind for rule in secrets.RULES]

    def of(*wanted: str) -> Column:
        numbers = F.array(*[F.lit(kinds.index(kind)) for kind in wanted])
        return F.filter("spans", lambda span: F.array_contains(numbers, span["rule"]))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.describe_spans(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        secrets.describe_spans(F.col("spans")).alias("spans"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document; one in seven is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return language_model.score_texts(_table(spark, sf_dir, "documents"), fold == 2, fold == 3)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    text = F.col("text")
    sizes = _table(spark, sf_dir, "documents").select(
        F.col("doc_id").alias("id"), "source", mixing.count_words(text).alias("size"),
        mixing.plain_share(text).alias("quality"))
    mix = mixing.mix_sources(written(sizes, "document-sizes"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    text = html_text.extract_text(F.col("html"))
    return _table(spark, sf_dir, "pages").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the archives hold of every page after writing, normalising and reading them."""
    found = warc.archive_pages(_table(spark, sf_dir, "pages"))
    number = {c: F.substring_index(c, ":", -1).cast("long") for c in ("record_id", "refers_to")}
    return found.select(number["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        number["refers_to"].alias("refers_to"))


def token_totals(spark: SparkSession, sf_dir: str, tokenizers: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit``."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file(WORD_VOCABULARY, tokenizers))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def sentencepiece_ids(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Piece numbers of every document, with a check of the round trip and of the reference library."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_pieces(docs, tokenizer_file(PIECE_MODEL, tokenizers))
    return encoded.select("doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"), "pieces.verified", "pieces.ids")


def middle_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of both directions."""
    made = fill_middle.fill_in_middle(_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "middle.*")
    back = fill_middle.restore(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       *(F.sha2(c.cast("binary"), 256).alias(name) for name, c in
                         (("output_sha256", F.col("output")), ("restored_sha256", back))))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of every language, from all documents."""
    return phrases.collocations(_table(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, with the one to keep of each."""
    return minhash.similar_texts(_table(spark, sf_dir, "documents"), shingle=2)
