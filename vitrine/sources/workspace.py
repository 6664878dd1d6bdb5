"""Output folders for snapshots and reports.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so a snapshot
is never written over the one being read, and an interrupted run leaves the
previous output intact.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_root(spark), "checkpoints"))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return os.path.join(shared_root(spark), "vitrine", job, uuid.uuid4().hex)
