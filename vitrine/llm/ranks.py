"""Gapless numbering inside groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_in_groups(df: DataFrame, group: str, order: list[str], rank: str, cells: int) -> DataFrame:
    """Add ``rank``: 0, 1, 2, ... inside each value of ``group`` (NULL is a group of its own).

    Each group is dealt by the hash of ``order`` into ``cells`` cells. One
    counting pass gives the rows before each cell, and rows are numbered
    inside their cell only, so a group with a third of all rows still spreads
    over ``cells`` window partitions. The broadcast table has at most
    (number of groups x ``cells``) rows. ``df`` is read twice and must give
    the same rows each time.
    """
    dealt = df.withColumn("_vt_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    counts = dealt.groupBy(F.col(group).alias("_vt_group"), F.col("_vt_cell").alias("_vt_at")).agg(
        F.count("*").alias("_vt_n")
    )
    earlier = Window.partitionBy("_vt_group").orderBy("_vt_at").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(
        "_vt_group", "_vt_at", F.coalesce(F.sum("_vt_n").over(earlier), F.lit(0)).alias("_vt_base")
    )
    inside = Window.partitionBy(group, "_vt_cell").orderBy(*order)
    joined = dealt.join(
        F.broadcast(bases),
        F.col(group).eqNullSafe(F.col("_vt_group")) & (F.col("_vt_cell") == F.col("_vt_at")),
    )
    return joined.withColumn(rank, F.col("_vt_base") + F.row_number().over(inside) - 1).drop(
        "_vt_cell", "_vt_group", "_vt_at", "_vt_base"
    )
