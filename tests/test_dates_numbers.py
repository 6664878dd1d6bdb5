import datetime as dt

import pytest

from vitrine.functions.dates import is_year_or_date, parse_ymd, us_date_by_position
from vitrine.functions.numbers import inr_to_eur, percent_to_fraction
from vitrine.operators.ingest import rescale_score


def col_values(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_ymd_dates(spark):
    got = col_values(spark, parse_ymd("v"), ["2022-1-1", "2020-13-01", "2021-02-30", " 2020-02-29 ", "2020-001-01", "20-1-1", None])
    assert got == [dt.date(2022, 1, 1), None, None, dt.date(2020, 2, 29), None, None, None]


@pytest.mark.parametrize("value,ok", [("202", False), ("2020-40-10", False), ("2020, 10, 10", False), ("2020", True), ("2020-1-5", True)])
def test_year_or_date(spark, value, ok):
    assert col_values(spark, is_year_or_date("v"), [value]) == [ok]


def test_us_dates_by_position(spark):
    got = col_values(spark, us_date_by_position("v"), ["03/02/2023 ", "12/31/1999xyz", "13/01/2000", "3/2/2023"])
    assert got == [dt.date(2023, 3, 2), dt.date(1999, 12, 31), None, None]


def test_prices_in_euro(spark):
    got = col_values(spark, inr_to_eur("v"), ["1,299", "0", None, "Free", "455"])
    assert got == [14.29, 0.0, None, 0.0, 5.01]


def test_percent_and_score(spark):
    assert col_values(spark, percent_to_fraction("v"), ["85%", "abc", None]) == [0.85, 0.0, None]
    assert col_values(spark, rescale_score("v"), ["73", "73.0", "0", "x", "7.35"]) == [7.3, 7.3, 0.0, None, 0.74]
