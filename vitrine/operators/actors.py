"""Actors of change requests: who is a known, active account, and with which role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per seq: retried requests are exact copies, so any copy will do."""
    return log.dropDuplicates(["seq"])


def active_accounts(accounts: DataFrame) -> DataFrame:
    """(id, username, role) of accounts whose is_active is not false (NULL counts as active)."""
    return accounts.where(F.coalesce(F.col("is_active"), F.lit(True))).select(
        F.col("id").alias("_acct_id"), F.col("username").alias("_acct_name"), F.col("role").alias("role")
    )


def attach_actor(requests: DataFrame, accounts: DataFrame, active_only: bool = True) -> DataFrame:
    """Attach ``role`` and ``known`` by matching (actor_id, actor) to (id, username) exactly."""
    accts = (
        active_accounts(accounts)
        if active_only
        else accounts.select(
            F.col("id").alias("_acct_id"), F.col("username").alias("_acct_name"), F.col("role").alias("role")
        )
    ).withColumn("known", F.lit(True))
    joined = requests.join(
        accts,
        (requests["actor_id"] == accts["_acct_id"]) & (requests["actor"] == accts["_acct_name"]),
        "left",
    )
    return joined.drop("_acct_id", "_acct_name").withColumn("known", F.coalesce("known", F.lit(False)))


def active_actors(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """(seq, actor_id, role) of distinct requests whose actor is a known, active account."""
    reqs = distinct_requests(requests)
    return attach_actor(reqs, accounts).where("known").select("seq", "actor_id", "role")


def is_admin() -> F.Column:
    return F.coalesce(F.col("role") == "admin", F.lit(False))
