"""Totals over all earlier rows of an order, with windows of bounded size.

Order values are cut into blocks of ``block`` consecutive values, and blocks
into groups. A row's total is that of the earlier rows in its block, plus that
of the earlier blocks in its group, plus that of the earlier groups. So windows
stay small whether the order values are dense or as sparse as timestamps, and
whatever share of the rows one key holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks in a group. Blocks and groups hold one short row each, so a window takes more of them than of rows.
#: With blocks of 2 ** 16 values, groups are few for values that span up to 2 ** 58.
GROUP = 1 << 21

#: Hashes by which keys are counted to find those with many rows.
MARKS = 1 << 16


def large_keys(rows: DataFrame, keys: list[str], block: int) -> list[int]:
    """Hashes of those keys that may hold more than ``block`` rows. Mostly there are none."""
    counts = rows.groupBy(_mark(keys).alias("mark")).count()
    return [r["mark"] for r in counts.where(F.col("count") > block).collect()]


def apart(rows: DataFrame, keys: list[str], large: list[int], block: int) -> list[tuple[DataFrame, int | None]]:
    """``rows`` in parts, each with the ``block`` that its totals per key need.

    Keys with few rows need none: one window per key does, and all steps on the
    same keys share one shuffle. Only the ``large_keys`` are put apart.
    """
    if not large:
        return [(rows, None)]
    return [(rows.where(~_mark(keys).isin(large)), None), (rows.where(_mark(keys).isin(large)), block)]


def _mark(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(MARKS))


def total_before(
    rows: DataFrame, keys: list[str], order: str, value: str, out: str, total: Callable, block: int | None, levels: int = 2
) -> DataFrame:
    """Attach ``out``: ``total`` (``F.sum`` or ``F.max``) of ``value`` over rows with the same keys and a lower order.

    It is NULL where no earlier row has a value. ``order`` holds unique integers.
    Without a ``block``, each key is one window.
    """
    if not levels or block is None:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(out, total(value).over(earlier))
    at, carry, inner = f"_block{levels}", f"_carry{levels}", f"_inner{levels}"
    blocked = rows.withColumn(at, F.expr(f"`{order}` div {block}"))
    blocks = blocked.groupBy(*keys, at).agg(total(value).alias("_total"))
    carried = total_before(blocks, keys, at, "_total", carry, total, GROUP, levels - 1).select(*keys, at, carry)
    inside = Window.partitionBy(*keys, at).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = blocked.withColumn(inner, total(value).over(inside)).join(carried, [*keys, at], "left")
    both = F.greatest(inner, carry) if total is F.max else F.coalesce(F.col(inner) + F.col(carry), inner, carry)
    return joined.withColumn(out, both).drop(at, carry, inner)


def number_in_order(df: DataFrame, order: str, out: str, start: Column | int = 1, block: int = 1 << 16) -> DataFrame:
    """Attach ``out`` = start, start+1, ... following ascending ``order`` (unique integers)."""
    counted = total_before(df.withColumn("_one", F.lit(1)), [], order, "_one", "_before", F.sum, block)
    first = start if isinstance(start, Column) else F.lit(start)
    return counted.withColumn(out, (first + F.coalesce("_before", F.lit(0))).cast("bigint")).drop("_one", "_before")


def running_max_before(df: DataFrame, order: str, value: str, out: str, block: int = 1 << 16) -> DataFrame:
    """Attach ``out``: the greatest ``value`` among rows with a lower ``order`` (NULL for the first)."""
    return total_before(df, [], order, value, out, F.max, block)


def last_before(rows: DataFrame, keys: list[str], order: str, value: str, out: str, block: int | None = 1 << 16) -> DataFrame:
    """Attach ``out``: the last non-NULL ``value`` of an earlier row with the same keys.

    ``value`` is NULL on rows that set nothing. With it, requests can be
    replayed one at a time: each needs what the latest earlier request set.
    """
    given = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("at"), F.col(value).alias("value")))
    latest = total_before(rows.withColumn("_set_at", given), keys, order, "_set_at", "_latest", F.max, block)
    return latest.withColumn(out, F.col("_latest.value")).drop("_set_at", "_latest")


def last_values_before(
    rows: DataFrame, keys: list[str], order: str, values: list[str], block: int | None = 1 << 16, levels: int = 2
) -> DataFrame:
    """Attach ``<value>_before`` for each of ``values``: its last non-NULL value in an earlier row with the same keys."""
    before = {v: f"{v}_before" for v in values}
    if not levels or block is None:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns({out: F.last(v, ignorenulls=True).over(earlier) for v, out in before.items()})
    at = f"_block{levels}"
    blocked = rows.withColumn(at, F.expr(f"`{order}` div {block}"))
    given = [F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(v) for v in values]
    blocks = last_values_before(blocked.groupBy(*keys, at).agg(*given), keys, at, values, GROUP, levels - 1)
    carried = blocks.select(*keys, at, *[F.col(out).alias(f"_carried_{v}") for v, out in before.items()])
    inside = last_values_before(blocked, [*keys, at], order, values, levels=0).join(carried, [*keys, at], "left")
    both = {out: F.coalesce(out, f"_carried_{v}") for v, out in before.items()}
    return inside.withColumns(both).drop(at, *[f"_carried_{v}" for v in values])
