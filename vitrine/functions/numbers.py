"""Numeric conversions of feed text. ANSI mode is on, so every cast is a try_cast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import col_of, strip


def to_double(c: Column | str) -> Column:
    """Number of a text; NULL for other text, also where a cast would allow a type suffix as in ``5d``."""
    text = strip(c)
    return F.when(~text.rlike("[0-9.][dDfF]$"), text.try_cast("double"))


def to_long(c: Column | str) -> Column:
    """Integer of a text; a decimal text such as ``12.0`` is not an integer."""
    return strip(c).try_cast("bigint")


def without_commas(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), ",", "")


def inr_to_eur(c: Column | str, rate: str = "0.011") -> Column:
    """Feed price text in INR to EUR.

    Thousands commas are removed; a number above 0 becomes round(x * rate, 2),
    half up, computed in decimal; any other text gives 0; NULL stays NULL.
    """
    c = col_of(c)
    x = strip(without_commas(c)).try_cast("decimal(38,6)")
    eur = F.round(x * F.lit(rate).cast("decimal(10,6)"), 2).cast("double")
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(x > 0, eur)
        .otherwise(F.lit(0.0))
    )


def percent_to_fraction(c: Column | str) -> Column:
    """``85%`` becomes 0.85; other text gives 0; NULL stays NULL."""
    c = col_of(c)
    x = strip(F.regexp_replace(c, "%", "")).try_cast("double")
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(x / 100, F.lit(0.0)))
