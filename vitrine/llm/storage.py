"""Reading the document table and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.sinks import write_and_read
from vitrine.sources.workspace import new_run_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet into the shared folder and read it back.

    Later steps then read only the columns they need, and a lost executor
    costs a re-read of files, not a recomputation. The folder is the one named
    by ``spark.checkpoint.dir``; a session without it is an error, since no
    other folder is sure to be shared by all executors.
    """
    return write_and_read(df.sparkSession, df, new_run_dir(df.sparkSession, name))


def in_slices(batches: Iterator[pa.RecordBatch], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, so that work on a batch needs little memory."""
    for batch in batches:
        rows = max(1, len(batch) * size // max(size, batch.nbytes))
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))
