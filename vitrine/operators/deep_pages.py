"""Finding the part of a sorted result that holds a page far from its start.

A few dozen rows picked by hash cut the result into ranges. Counting the rows
of each range tells exactly which one holds the page and how many rows come
before it. That is repeated within the range until little is left to sort, so
no task ever gathers the rows that precede the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that cut a result into ranges, in each round.
MARKS = 63


def sort_key(sort: str | None, descending: bool) -> Column:
    """One value that sorts rows by ``sort`` with NULL as the lowest, then by rising id."""
    if sort is None:
        return F.col("id")
    return F.struct(F.col(sort), -F.col("id") if descending else F.col("id"))


def _literal(value, data_type) -> Column:
    if hasattr(data_type, "fields"):
        return F.struct(*[_literal(value[f.name], f.dataType).alias(f.name) for f in data_type.fields])
    return F.lit(value).cast(data_type)


def around_page(
    matches: DataFrame, sort: str | None, descending: bool, offset: int, size: int, reach: int
) -> tuple[DataFrame, int]:
    """A range of ``matches`` that holds rows offset+1 to offset+size of the order, and the offset within it.

    The new offset plus ``size`` is at most ``reach``, unless more rows than
    that share one id. Runs two counting jobs for each round.
    """
    descending = descending and sort is not None
    key = sort_key(sort, descending).alias("key")
    order = F.col("key").desc() if descending else F.col("key").asc()

    def reached(mark: Column) -> Column:
        return key <= mark if descending else key >= mark

    while offset + size > reach:
        picked = matches.select(key, F.xxhash64("id", F.lit(offset)).alias("pick")).orderBy("pick").limit(MARKS).orderBy(order)
        marks = [_literal(r.key, picked.schema["key"].dataType) for r in picked.collect()]
        if not marks:
            return matches, 0
        place = F.size(F.filter(F.array(*marks), reached))
        counts = dict(matches.groupBy(place.alias("place")).count().collect())
        first, before = 0, 0
        while first < len(marks) and before + counts.get(first, 0) <= offset:
            before += counts.get(first, 0)
            first += 1
        last, covered = first, before + counts.get(first, 0)
        while last < len(marks) and covered < offset + size:
            last += 1
            covered += counts.get(last, 0)
        if covered - before == sum(counts.values()):
            break
        if first > 0:
            matches = matches.where(reached(marks[first - 1]))
        if last < len(marks):
            matches = matches.where(~reached(marks[last]))
        offset -= before
    return matches, offset
