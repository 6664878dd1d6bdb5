"""A de-duplicated request log kept by a stream.

Change requests arrive as files, in any order and with retried copies. Each
micro-batch keeps only seqs the log has not seen: the log itself, stored as
committed Parquet parts, is the memory of seen seqs, so a restart resumes
without state held in the stream. Positions and late flags are computed
over the whole log when it is read, so the result equals the batch
de-duplication of all files together.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.actors import distinct_requests
from vitrine.operators.ordinal import number_in_order, running_max_before
from vitrine.sources.sinks import committed_versions, write_parquet


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame | None:
    parts = committed_versions(spark, log_dir)
    return spark.read.schema(schema).parquet(*parts) if parts else None


def append_new(spark: SparkSession, batch: DataFrame, log_dir: str) -> None:
    """Append the micro-batch's requests whose seq the log does not hold yet."""
    fresh = distinct_requests(batch)
    seen = read_log(spark, log_dir, batch.schema)
    if seen is not None:
        fresh = fresh.join(seen.select("seq"), "seq", "left_anti")
    write_parquet(fresh.select(*batch.columns), os.path.join(log_dir, f"v-{uuid.uuid4().hex}"))


def ordered_log(log: DataFrame) -> DataFrame:
    """(seq, received_at, action, position, late) of a log with one row per seq.

    ``position`` ranks seq from 1; ``late`` marks a request received before
    the latest arrival among lower seqs.
    """
    distinct = distinct_requests(log).select("seq", "received_at", "action")
    ranked = number_in_order(distinct, "seq", "position", 1)
    flagged = running_max_before(ranked, "seq", "received_at", "_prev_max")
    return flagged.select(
        "seq", "received_at", "action", "position",
        F.coalesce(F.col("received_at") < F.col("_prev_max"), F.lit(False)).alias("late"),
    )


def start_log_stream(
    spark: SparkSession, landing: str, log_dir: str, checkpoint_dir: str, schema: T.StructType, available_now: bool = True
) -> StreamingQuery:
    """Keep ``log_dir`` as the de-duplicated log of the request files landing in ``landing``."""
    stream = spark.readStream.schema(schema).parquet(landing)
    writer = stream.writeStream.foreachBatch(lambda df, _id: append_new(spark, df, log_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
