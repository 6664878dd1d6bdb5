"""Every state that each assessment was ever in, so that the table can be read as of any request.

Requests take effect one at a time in seq order. Each accepted delete ends the
life of one assessment of its key, so the number of accepted deletes before a
request tells which assessment it meets: first the stored ones by rising id,
then the inserted ones. Within a life, each patch that changes a value ends one
state and begins the next.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ordinal import apart, large_keys, last_before, last_values_before, number_in_order, total_before
from vitrine.plans.assessment_changes import VALUE_FIELDS, AssessmentContext
from vitrine.plans.assessment_replay import KEY, checked_requests
from vitrine.sources.sinks import write_and_read


def _earlier(rows: DataFrame, keys: list[str], order: str, counted: Column, out: str, block: int | None) -> DataFrame:
    """Attach ``out``: how many earlier rows with the same keys are ``counted``."""
    ones = rows.withColumn("_one", F.when(counted, F.lit(1)))
    return total_before(ones, keys, order, "_one", out, F.sum, block).drop("_one").fillna(0, out)


def possible_requests(changes: DataFrame, ctx: AssessmentContext) -> DataFrame:
    """The requests that only the state of their target can still refuse; ``copies`` counts stored assessments of their key."""
    stored = ctx.assessments.groupBy(F.col("category").alias("cat"), "id_number", F.col("created_by").alias("key_user"))
    r = checked_requests(changes, ctx).where("_before IS NULL AND _after IS NULL")
    r = r.join(stored.agg(F.count("*").alias("copies")), KEY, "left").fillna(0, "copies")
    return r.dropDuplicates([*KEY, "seq"]).select(*KEY, "seq", "action", "copies")


def accepted_requests(r: DataFrame, block: int | None = 1 << 16) -> DataFrame:
    """The possible requests that take effect when each meets the state that all earlier ones left.

    Only once all stored copies of a key have been deleted is it free for an insert.
    """
    act = F.col("action")
    r = _earlier(r, KEY, "seq", act == "delete", "_deletes", block)
    left = F.when(act == "insert", F.lit(True)).when(act == "delete", F.col("_deletes") + 1 < F.col("copies"))
    r = last_before(r.withColumn("_left", left), KEY, "seq", "_left", "_exists", block)
    exists = F.coalesce("_exists", F.col("copies") > 0)
    return r.where(exists == (act != "insert")).select(*KEY, "seq", "action")


def history(changes: DataFrame, ctx: AssessmentContext, work_dir: str, block: int = 1 << 16) -> DataFrame:
    """(id, version, from_seq, to_seq, category, id_number, created_by, value fields): one row per state.

    ``from_seq`` is NULL for states as stored, ``to_seq`` for those that still
    hold. Texts stand as requests gave them. New ids follow the highest stored
    one in seq order. ``work_dir`` takes the steps between.
    """
    spark = changes.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        return write_and_read(spark, df, os.path.join(work_dir, name))

    deletes = F.col("action") == "delete"
    old = ctx.assessments.select(
        F.col("category").alias("cat"), "id_number", F.col("created_by").alias("key_user"), "id",
        F.lit(None).cast("bigint").alias("from_seq"), *VALUE_FIELDS,
    )
    possible = kept(possible_requests(changes, ctx), "possible")
    large = large_keys(possible.select(*KEY).union(old.select(*KEY)), KEY, block)

    def each(rows: DataFrame, steps: Callable[[DataFrame, int | None], DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, [steps(part, size) for part, size in apart(rows, KEY, large, block)])

    lived = each(possible, lambda r, size: _earlier(accepted_requests(r, size), KEY, "seq", deletes, "life", size))
    # Values are read only now, for the requests that took effect.
    took = kept(lived.join(changes.select("seq", *VALUE_FIELDS).dropDuplicates(["seq"]), "seq"), "met")
    first_id = F.coalesce(ctx.assessments.select(F.max("id")).scalar(), F.lit(-1)) + F.lit(1)
    new = number_in_order(took.where("action = 'insert'"), "seq", "id", first_id, block)
    new = new.withColumn("from_seq", F.col("seq")).fillna(False, ["finished", "watchlist"])
    lives = each(old, lambda r, size: _earlier(r, KEY, "id", F.lit(True), "life", size)).unionByName(new.select(*old.columns, "life"))
    lives = kept(lives, "lives")

    begun = lives.select(*KEY, "life", "id", *[F.col(f).alias(f"_first_{f}") for f in VALUE_FIELDS])
    was = {f: F.coalesce(f"{f}_before", f"_first_{f}") for f in VALUE_FIELDS}
    changed = deletes
    for f, value in was.items():
        changed = changed | (F.col(f).isNotNull() & ~F.col(f).eqNullSafe(value))
    now = [F.coalesce(f, value).alias(f) for f, value in was.items()]

    def numbered(met: DataFrame, size: int | None) -> DataFrame:
        """The requests that changed their assessment, with its values since and the number of changes before."""
        turns = last_values_before(met, ["id"], "seq", VALUE_FIELDS, size).where(changed).select(*KEY, "id", "seq", "action", *now)
        return _earlier(turns, ["id"], "seq", F.lit(True), "_changes", size)

    # The n-th change of an assessment ends its state n and, unless it is a delete, begins the next.
    turns = kept(each(took.where("action <> 'insert'").join(begun, [*KEY, "life"]), numbered), "turns")

    patched = turns.where(~deletes).withColumn("version", F.col("_changes") + 2).withColumnRenamed("seq", "from_seq")
    states = lives.withColumn("version", F.lit(1).cast("bigint")).drop("life").unionByName(patched.drop("action", "_changes"))
    ends = turns.select("id", (F.col("_changes") + 1).alias("version"), F.col("seq").alias("to_seq"))
    return states.join(ends, ["id", "version"], "left").select(
        "id", "version", "from_seq", "to_seq", F.col("cat").alias("category"), "id_number",
        F.col("key_user").alias("created_by"), *VALUE_FIELDS,
    )


def as_of(states: DataFrame, seq: int) -> DataFrame:
    """The states that held once request ``seq`` had been handled."""
    begun = F.col("from_seq").isNull() | (F.col("from_seq") <= seq)
    return states.where(begun & (F.col("to_seq").isNull() | (F.col("to_seq") > seq)))
