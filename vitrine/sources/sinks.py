"""Writers: committed Parquet snapshots, versioned catalogue folders and JSON lines."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> str:
    """Write a new Parquet folder; refuses to touch an existing path.

    Spark's file committer publishes the files and the ``_SUCCESS`` marker
    only when every task has finished, so readers never see half a table.
    """
    df.write.mode("errorifexists").parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` at ``path`` and return a DataFrame reading it back.

    Reading the written files cuts the lineage, so a lost executor re-reads
    files instead of recomputing the whole plan.
    """
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a ``_SUCCESS`` marker, i.e. at least one write to it has committed."""
    fs, hpath, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Version folders of a table that hold a ``_SUCCESS`` marker, oldest first."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v-"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                found.append(p.toString())
    return sorted(found, key=lambda s: s.rsplit("/", 1)[-1])


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version folder of a table, or None."""
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def new_version_path(table_dir: str) -> str:
    """A fresh version folder name; names sort by creation time."""
    return os.path.join(table_dir, f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def json_lines(df: DataFrame, key: str, keep_nulls: bool) -> DataFrame:
    """One JSON object per row, keyed by ``key``: dates as yyyy-MM-dd, lists as arrays.

    With ``keep_nulls`` false, fields whose value is NULL are left out.
    """
    options = {"ignoreNullFields": "false" if keep_nulls else "true", "dateFormat": "yyyy-MM-dd"}
    return df.select(F.col(key), F.to_json(F.struct(*df.columns), options).alias("json"))
