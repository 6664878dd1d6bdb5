"""Reading the input tables of a data folder and the catalogue snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.schemas import CATALOGUE_SCHEMAS, TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with its explicit schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_catalogue(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a stored catalogue snapshot (``movies``, ``games``, ``songs`` or ``books``)."""
    return spark.read.schema(CATALOGUE_SCHEMAS[table]).parquet(path)
