"""Start-up load: ingest each catalogue whose table is missing or empty.

Each catalogue lives in its own folder of versions (``v-<time>-<id>``); a
version counts only once Spark's committer has written its ``_SUCCESS``
marker, so a stopped load never leaves a half-written table behind. Each
catalogue is guarded on its own: a load stopped after movies loads only the
others on the next run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.ingest import clean_catalogue
from vitrine.sources.schemas import CATALOGUE_SCHEMAS, TABLE_SCHEMAS
from vitrine.sources.sinks import current_version, new_version_path, write_parquet

LOAD_ORDER = ["games", "songs", "movies", "books"]


def read_current(spark: SparkSession, catalogue_root: str, table: str) -> DataFrame | None:
    """The newest committed version of a catalogue or another stored table, or None when there is none."""
    path = current_version(spark, os.path.join(catalogue_root, table))
    return None if path is None else spark.read.schema((CATALOGUE_SCHEMAS | TABLE_SCHEMAS)[table]).parquet(path)


def initial_load(
    spark: SparkSession, feeds_dir: str, catalogue_root: str, sources: dict[str, str] | None = None
) -> DataFrame:
    """Load missing or empty catalogues from their feeds; one (catalogue, action, rows) row each."""
    report = []
    for table in LOAD_ORDER:
        current = read_current(spark, catalogue_root, table)
        if current is not None and not current.isEmpty():
            report.append((table, "skipped", current.count()))
            continue
        df = clean_catalogue(spark, feeds_dir, table, (sources or {}).get(table))
        path = write_parquet(df, new_version_path(os.path.join(catalogue_root, table)))
        report.append((table, "loaded", spark.read.parquet(path).count()))
    schema = "catalogue string, action string, rows bigint"
    return spark.createDataFrame(report, schema).select("catalogue", "action", F.col("rows").cast("bigint"))


