"""Corpus jobs over the ``documents`` table of a data folder: (spark, data_dir, **parameters) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import toxicity
from vitrine.llm.exact_duplicates import mark_copies
from vitrine.llm.licences import find_licenses
from vitrine.llm.mixing import mix_sources
from vitrine.llm.near_duplicates import near_duplicates
from vitrine.llm.packing import pack, tokenise
from vitrine.llm.personal_data import BASE_KINDS, find_personal_data
from vitrine.llm.quality_classifier import classify_quality, with_statistics
from vitrine.llm.quality_rules import rate_quality
from vitrine.llm.secret_scan import find_secrets
from vitrine.llm.sharding import shard_documents
from vitrine.llm.spans import count_kind, written
from vitrine.llm.storage import read_documents, stored
from vitrine.llm.whitening import whiten


def find_near_duplicates(spark: SparkSession, data_dir: str, similarity: float = 0.8) -> DataFrame:
    """The near-duplicate class of every document and which document of it stays."""
    return near_duplicates(read_documents(spark, data_dir), similarity)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of every text, ignoring the case of A to Z, and which document stays."""
    return mark_copies(read_documents(spark, data_dir))


def assign_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """A shard and a slot in it for every document; shards differ by one row at most.

    ``law`` names that promise. ``grown_shard`` is only known to laws under
    which another shard leaves all other rows in place, so here it is NULL.
    """
    text = F.coalesce("text", F.lit(""))
    sized = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_documents(sized, shards, text="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, capacity: int = 2048, ranks_file: str | None = None
) -> DataFrame:
    """A place in a training sequence for every piece of every document.

    ``ranks_file`` is a byte-level vocabulary of ranks; by default the one in
    the folder that TOKENIZER_DIR names.
    """
    pieces = tokenise(read_documents(spark, data_dir), ranks_file or default_ranks(), capacity)
    placed = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(placed, capacity)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def mix_documents(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """The place of every document in a mix of all sources at target weights."""
    return mix_sources(read_documents(spark, data_dir).select("doc_id", "source"), weights)


def check_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules.

    ``base_failed`` says that it has fewer than 50 words, or that repeated
    three-word windows cover more than half of them.
    """
    rated = rate_quality(read_documents(spark, data_dir).select("doc_id", "text"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"), "failed",
    )


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and verdict for every document, by a model trained on the ``labels`` table."""
    docs = read_documents(spark, data_dir)
    model = toxicity.train(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))
    return toxicity.rate_toxicity(docs.select("doc_id", toxicity.word_features("text").alias("words")), model)


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    known = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return find_licenses(read_documents(spark, data_dir))


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the ``labels`` table.

    A third of all documents, chosen by the CRC of their id, is held out: their
    labels are not learned from and can measure the model.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet")).where(~held_out)
    measured = stored(with_statistics(read_documents(spark, data_dir)), "statistics")
    return classify_quality(measured, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def whiten_embeddings(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """Every embedding on the first principal components of all, each with variance 1."""
    rows = whiten(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")), components=components)
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
