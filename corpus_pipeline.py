"""From raw documents to packed training sequences, one committed table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import toxicity
from vitrine.llm.exact_duplicates import without_copies
from vitrine.llm.jobs import default_ranks
from vitrine.llm.mixing import in_mixed_order, mix_sources
from vitrine.llm.near_duplicates import without_near_duplicates
from vitrine.llm.packing import pack_in_order, tokenise
from vitrine.llm.storage import read_documents, stored

CAPACITY = 2048


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones among them, does not reject."""
    model = toxicity.train(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))
    whole = docs.select(toxicity.word_features("text").alias("words"), *docs.columns)
    return toxicity.rate_toxicity(whole, model).where("NOT toxic").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, laid out so that every stretch of the table holds the sources at their target weights."""
    return in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of ``CAPACITY`` tokens, in mixed order.

    The mixed order depends on ids and sources only, so it is found again from these two columns.
    """
    positions = mix_sources(docs.select("doc_id", "source"))
    return pack_in_order(tokenise(docs, default_ranks(), CAPACITY), positions, CAPACITY)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads the committed table of the one before."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
