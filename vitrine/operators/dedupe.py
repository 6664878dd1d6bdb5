"""Keep-first de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[Column], order: str) -> DataFrame:
    """Keep, per key, the row with the lowest ``order`` value (which must be unique).

    NULL key parts group together. Spark limits each key to its first row
    before the shuffle as well, so a key that holds a large share of the rows
    sends one row per task. Columns that a caller does not use are never read.
    """
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn("_nth", first).where("_nth = 1").drop("_nth")
