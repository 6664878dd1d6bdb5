"""A SparkSession configured for these jobs when the caller has none."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app: str = "vitrine",
    shuffle_partitions: int | None = None,
    max_partition_bytes: str | None = None,
    advisory_partition_bytes: str | None = None,
) -> SparkSession:
    """Session with AQE (coalescing and skew-join splitting) and the web UI off.

    For large inputs set ``shuffle_partitions`` so that a shuffle partition
    holds a few hundred megabytes (AQE coalesces small ones), and
    ``max_partition_bytes`` / ``advisory_partition_bytes`` (for example
    "256m") for scan splits and post-shuffle partitions.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes:
        b = b.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    if advisory_partition_bytes:
        b = b.config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
    return b.getOrCreate()
