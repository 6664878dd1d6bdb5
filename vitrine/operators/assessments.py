"""Assessments linked to catalogue records: titles, orphans, activity and libraries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.domains import PRIV_RATE


def with_current_title(assessments: DataFrame, union: DataFrame) -> DataFrame:
    """Attach ``title``: the current title of the record named by (category, id_number), or NULL."""
    recs = union.select(F.col("category").alias("_rc"), F.col("id").alias("_rid"), F.col("title"))
    cond = (assessments["category"] == recs["_rc"]) & (assessments["id_number"] == recs["_rid"])
    return assessments.join(recs, cond, "left").drop("_rc", "_rid")


def resolve_titles(assessments: DataFrame, union: DataFrame) -> DataFrame:
    return with_current_title(assessments, union).select("id", "category", "id_number", "db_record", "title")


def orphans(assessments: DataFrame, union: DataFrame) -> DataFrame:
    """Assessments whose (category, id_number) names no catalogue row."""
    recs = union.select(F.col("category").alias("_rc"), F.col("id").alias("_rid"))
    cond = (assessments["category"] == recs["_rc"]) & (assessments["id_number"] == recs["_rid"])
    return assessments.join(recs, cond, "left_anti")


def refreshed(assessments: DataFrame, union: DataFrame) -> DataFrame:
    """All columns, with db_record set to the target's current title where the target exists; plus ``changed``."""
    t = with_current_title(assessments, union)
    new = F.coalesce(F.col("title"), F.col("db_record"))
    return t.withColumn("changed", ~new.eqNullSafe(F.col("db_record"))).withColumn("db_record", new).drop("title")


def hot_records(assessments: DataFrame) -> DataFrame:
    """Activity per record: users, finished, rated and the most frequent private rate.

    Ties between rates go to the later label of the scale. Both steps are
    partial aggregations, so a record assessed by a large share of users is
    combined map-side.
    """
    rank = F.array_position(F.array(*[F.lit(x) for x in PRIV_RATE]), F.col("priv_rate"))
    per_rate = assessments.groupBy("category", "id_number", "priv_rate").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.coalesce(F.col("finished"), F.lit(False))).alias("_fin"),
    ).withColumn("_rank", rank)
    rated = F.col("priv_rate").isNotNull()
    return per_rate.groupBy("category", "id_number").agg(
        F.sum("_n").cast("bigint").alias("users"),
        F.sum("_fin").cast("bigint").alias("finished"),
        F.coalesce(F.sum(F.when(rated, F.col("_n"))), F.lit(0)).cast("bigint").alias("rated"),
        F.max_by(F.when(rated, F.col("priv_rate")), F.when(rated, F.struct("_n", "_rank"))).alias("top_priv_rate"),
    )


def user_library(assessments: DataFrame, accounts: DataFrame, union: DataFrame) -> DataFrame:
    """Assessments of existing accounts (matched on exact username) with the current record titles."""
    owners = accounts.select(F.col("id").alias("account_id"), F.col("username").alias("created_by"))
    t = with_current_title(assessments.join(owners, "created_by"), union)
    return t.select(
        "account_id", "id", "category", "id_number", "title", "finished", "watchlist", "wishlist", "priv_rate"
    )


def approx_users(assessments: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct users per category (HyperLogLog++, relative standard deviation ``rsd``)."""
    return assessments.groupBy("category").agg(
        F.approx_count_distinct("created_by", rsd).cast("bigint").alias("users")
    )
