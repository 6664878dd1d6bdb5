"""Continuous ingest of feed files landing in a folder.

A file source picks up only files it has not seen (its progress lives in
the stream's checkpoint), and each micro-batch is merged into the catalogue
with ``foreachBatch``: the new rows are cleaned with the same row-level
steps as the batch ingest, then keep-first de-duplication runs over the
current catalogue plus the new rows. Keep-first is a minimum per key, so
merging file by file, in any arrival order, ends with exactly the rows of a
batch ingest over the whole feed; a later file holding a key copy with a
lower line_no replaces the earlier survivor. Every merge writes a new
committed version of the catalogue, so replaying a micro-batch after a
failure is harmless: the same rows meet again and keep-first absorbs them.

Songs are de-duplicated twice: by names, then by track id. A row that lost by
track id can come back when a later file beats its winner by name. So the
rows left by the first pass are stored too, and the second pass runs over
them after every merge. A row beaten by name never returns, so nothing else
need be kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.catalogue import NATURAL_KEYS
from vitrine.operators.dedupe import keep_first
from vitrine.operators.ingest import CLEANERS, FEED_OF_TABLE, usable_rows
from vitrine.plans.initial_load import read_current
from vitrine.sources.schemas import FEED_SCHEMAS
from vitrine.sources.sinks import new_version_path, write_and_read, write_parquet


def merge_song_rows(spark: SparkSession, batch: DataFrame, catalogue_root: str) -> DataFrame:
    """The song feed's first row per name, artist and album so far, as a new committed version."""
    seen = read_current(spark, catalogue_root, "song_feed")
    rows = batch if seen is None else batch.unionByName(seen)
    path = new_version_path(os.path.join(catalogue_root, "song_feed"))
    return write_and_read(spark, usable_rows(rows, "songs", groupings=1), path)


def merge_batch(spark: SparkSession, batch: DataFrame, table: str, catalogue_root: str, source: str | None = None) -> str:
    """Clean one micro-batch of feed rows and merge it into the catalogue; returns the new version path."""
    cleaner = CLEANERS[table]
    if table == "songs":
        batch = merge_song_rows(spark, batch, catalogue_root)
    fresh = cleaner(batch, source) if source else cleaner(batch)
    if table == "songs":
        return write_parquet(fresh, new_version_path(os.path.join(catalogue_root, table)))
    current = read_current(spark, catalogue_root, table)
    if current is not None:
        fresh = fresh.unionByName(current)
    keys = [F.col(k) if k == "premiere" else F.lower(F.col(k)) for k in NATURAL_KEYS[table]]
    merged = keep_first(fresh, keys, "id")
    return write_parquet(merged, new_version_path(os.path.join(catalogue_root, table)))


def start_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    catalogue_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting Parquet feed files from ``landing_dir`` into ``catalogue_root/table``."""
    reader = spark.readStream.schema(FEED_SCHEMAS[FEED_OF_TABLE[table]])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(
        lambda df, _batch_id: merge_batch(spark, df, table, catalogue_root)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
