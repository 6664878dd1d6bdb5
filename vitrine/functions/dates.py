"""Date parsing rules for feeds and change payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import col_of, strip

_YMD_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_ymd(c: Column | str) -> Column:
    """Date of a stripped ``yyyy-M-d`` text naming a real day (``2022-1-1`` is valid), else NULL."""
    t = strip(c)
    return F.when(t.rlike(_YMD_SHAPE), F.try_to_date(t, "yyyy-M-d"))


def is_year_or_date(c: Column | str) -> Column:
    """True for four digits, or for a real year-month-day date."""
    t = strip(c)
    return t.rlike(r"^[0-9]{4}$") | parse_ymd(c).isNotNull()


def us_date_by_position(c: Column | str) -> Column:
    """``MM/dd/yyyy`` read by character position; anything after character 10 is ignored.

    Characters 7-10 are the year, 1-2 the month and 4-5 the day. The result
    is NULL unless they form a real date.
    """
    c = col_of(c)
    text = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2))
    return parse_ymd(text)
