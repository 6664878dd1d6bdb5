"""Groups of items that names link: items that share a name belong together, and so on through further items."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.sinks import write_and_read


def group_of_names(links: DataFrame, work_dir: str) -> DataFrame:
    """(name, group) for every name in ``links``, pairs ``a``, ``b`` of integers that belong together.

    ``group`` is the smallest name that can be reached. Every round hands each
    name the smallest label around it and then that label's own label, so even
    a long chain settles in few rounds. Names without links are not returned.
    Rounds are written below ``work_dir``.
    """
    spark = links.sparkSession
    both = links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a")).distinct()
    edges = write_and_read(spark, both, os.path.join(work_dir, "links"))
    labels = write_and_read(
        spark, edges.groupBy(F.col("a").alias("name")).agg(F.least(F.min("b"), F.first("a")).alias("group")), os.path.join(work_dir, "0")
    )
    rounds = 0
    while True:
        rounds += 1
        around = edges.join(labels.withColumnRenamed("name", "b"), "b").groupBy(F.col("a").alias("name")).agg(F.min("group").alias("near"))
        nearer = labels.join(around, "name").select("name", F.col("group").alias("old"), F.least("group", "near").alias("near"))
        jump = labels.select(F.col("name").alias("near"), F.col("group").alias("far"))
        moved = nearer.join(jump, "near", "left").select("name", "old", F.least("near", "far").alias("group"))
        moved = write_and_read(spark, moved, os.path.join(work_dir, str(rounds)))
        labels = moved.select("name", "group")
        if moved.where("`group` != old").isEmpty():
            return labels
