"""Recommendations from users' private rates.

A rate is explained by the mean of all rates, how a record is rated above it,
how a user rates above it, and how much a user favours a category. Each part
is shrunk towards zero when few rates support it. Within a category every user
thus ranks records alike, so a user's best ten are found among the category's
first ten plus as many as the user has assessed, without pairing all users
with all records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.domains import CATEGORIES, PRIV_RATE

RECORD = ["category", "id_number"]
#: Rates that a record, a user or a user's category needs to keep half of its lift.
SUPPORT = 8


@dataclass(frozen=True)
class RateModel:
    """The parts of an expected rate; each table has its key columns and a lift."""

    mean: float
    records: DataFrame
    users: DataFrame
    tastes: DataFrame

    def expected(self, rows: DataFrame) -> DataFrame:
        """``rows`` (created_by, category, id_number) with the ``expected`` rate; unknown keys have no lift."""
        parts = ((self.records, RECORD), (self.users, ["created_by"]), (self.tastes, ["created_by", "category"]))
        total = F.lit(self.mean)
        for i, (lifts, keys) in enumerate(parts):
            rows = rows.join(lifts.withColumnRenamed("lift", f"_lift{i}"), keys, "left")
            total = total + F.coalesce(F.col(f"_lift{i}"), F.lit(0.0))
        return rows.withColumn("expected", total).drop("_lift0", "_lift1", "_lift2")


def known_rates(assessments: DataFrame) -> DataFrame:
    """(id, created_by, category, id_number, rate): private rates as 1 to 7; rows without a known one are left out."""
    rate = F.array_position(F.array(*map(F.lit, PRIV_RATE)), F.col("priv_rate")).cast("double")
    return assessments.select("id", "created_by", *RECORD, rate.alias("rate")).where("rate > 0")


def fit_rates(rates: DataFrame) -> RateModel:
    """Fit the parts one after another, each on what the earlier ones leave unexplained."""
    mean = rates.agg(F.avg("rate")).first()[0] or 0.0
    left, tables = rates.withColumn("_left", F.col("rate") - mean), []
    for keys in (RECORD, ["created_by"], ["created_by", "category"]):
        lifts = left.groupBy(*keys).agg((F.sum("_left") / (F.count("*") + SUPPORT)).alias("lift"))
        left = left.join(lifts, keys).withColumn("_left", F.col("_left") - F.col("lift")).drop("lift")
        tables.append(lifts)
    return RateModel(mean, *tables)


def held_out_error(rates: DataFrame) -> DataFrame:
    """One row: root mean squared error on a fifth of the rates left out of training, the model's and the mean's."""
    fold = F.pmod(F.xxhash64("id"), F.lit(5))
    model = fit_rates(rates.where(fold != 0))

    def error(guess):
        return F.sqrt(F.avg((F.col("rate") - guess) ** 2))

    return model.expected(rates.where(fold == 0)).agg(
        F.count("*").alias("rates"), error(F.col("expected")).alias("error"), error(F.lit(model.mean)).alias("mean_error")
    )


def recommend(assessments: DataFrame, catalogue: DataFrame, model: RateModel, count: int = 10) -> DataFrame:
    """The ``count`` records with the highest expected rate for each user with a rate: created_by, rank, record, predicted.

    ``catalogue`` has (category, id). Offered are its rated records that the
    user has not assessed, with or without a rate.
    """
    seen = assessments.select("created_by", *RECORD).distinct()
    counts = seen.groupBy("created_by", "category").agg(F.count("*").alias("_seen"))
    most = counts.agg(F.max("_seen")).first()[0] or 0
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("lift"), "id_number"))
    ranking = (
        model.records.join(catalogue.select("category", F.col("id").alias("id_number")), RECORD, "left_semi")
        .select(*RECORD, F.col("lift").alias("_lift"), place.alias("_place"))
        .where(F.col("_place") <= count + most)
    )
    wanted = (
        model.users.withColumn("category", F.explode(F.array(*map(F.lit, CATEGORIES))))
        .join(counts, ["created_by", "category"], "left")
        .join(model.tastes.withColumnRenamed("lift", "_taste"), ["created_by", "category"], "left")
        .select(
            "created_by", "category", (F.lit(model.mean) + F.col("lift") + F.coalesce("_taste", F.lit(0.0))).alias("_base"),
            F.explode(F.sequence(F.lit(1), (F.coalesce("_seen", F.lit(0)) + count).cast("int"))).alias("_place"),
        )
    )
    offers = wanted.join(ranking, ["category", "_place"]).join(seen, ["created_by", *RECORD], "left_anti")
    score = F.col("_base") + F.col("_lift")
    best = Window.partitionBy("created_by").orderBy(F.desc("_score"), *RECORD)
    ranked = offers.withColumn("_score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    predicted = F.greatest(F.lit(1.0), F.least(F.lit(float(len(PRIV_RATE))), F.col("_score")))
    return ranked.select("created_by", "rank", *RECORD, predicted.alias("predicted"))
