"""Assessments of feed rows that were dropped as duplicates, given back to the record that survived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.assessments import with_current_title


def survivors(dropped: DataFrame, passes: int) -> DataFrame:
    """(line_no, survivor) of rows dropped as duplicates, from their ``kept_id``.

    A row kept by one de-duplication may have lost in the next, so links are
    followed once for each further one of the ``passes``.
    """
    links = dropped.where("reason = 'duplicate'").select("line_no", F.col("kept_id").alias("survivor"))
    found = links
    for _ in range(passes - 1):
        further = links.select(F.col("line_no").alias("survivor"), F.col("survivor").alias("_next"))
        found = found.join(further, "survivor", "left").select("line_no", F.coalesce("_next", "survivor").alias("survivor"))
    return found


def relink(assessments: DataFrame, records: DataFrame, moves: DataFrame) -> DataFrame:
    """All assessments with ``outcome``; moved ones name the survivor and its title.

    ``records`` has (category, id, title) and ``moves`` (category, line_no,
    survivor). A user keeps one assessment of a record: that which names it
    already, else the one with the lowest id that would move there; the others
    are ``blocked``. ``orphan`` is what names a record gone for another reason.
    """
    a = with_current_title(assessments, records.withColumn("title", F.struct("title"))).withColumnRenamed("title", "_record")
    a = a.join(moves.withColumnRenamed("line_no", "id_number"), ["category", "id_number"], "left")
    there = F.col("_record").isNotNull()
    a = a.withColumn("_to", F.when(there, F.col("id_number")).otherwise(F.col("survivor")))
    place = ["category", "_to", "created_by"]
    # One row for each record and user: whether it is taken, and who comes first.
    taken = a.where("_to IS NOT NULL").groupBy(*place).agg(F.max(there).alias("_taken"), F.min(F.when(~there, F.col("id"))).alias("_first"))
    a = a.join(taken, place, "left")
    outcome = (
        F.when(there, "kept").when(F.col("_to").isNull(), "orphan")
        .when(F.col("_taken") | (F.col("id") != F.col("_first")), "blocked").otherwise("moved")
    )
    titles = records.select("category", F.col("id").alias("_to"), F.col("title").alias("_title"))
    a = a.withColumn("outcome", outcome).join(titles, ["category", "_to"], "left")
    moved = F.col("outcome") == "moved"
    changed = {"id_number": F.when(moved, F.col("_to")).otherwise(F.col("id_number")), "db_record": F.when(moved, F.col("_title")).otherwise(F.col("db_record"))}
    return a.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in assessments.columns], "outcome")
