"""Feed numbers and keys that once stopped a job or gave a wrong row."""

import pytest

from vitrine.functions.numbers import inr_to_eur, to_double
from vitrine.operators.dedupe import keep_first
from vitrine.operators.ingest import rescale_score


def test_odd_numbers_do_not_stop_a_feed(spark):
    df = spark.createDataFrame([("73.0",), ("1e30",), ("5d",), ("-5",), ("n/a",), (None,)], "v string")
    assert [r[0] for r in df.select(rescale_score("v")).collect()] == [7.3, pytest.approx(1e29), None, -5.0, None, None]
    assert [r[0] for r in df.select(to_double("v")).collect()] == [73.0, 1e30, None, -5.0, None, None]
    assert [r[0] for r in df.where("v IS NULL OR v IN ('-5', 'n/a')").select(inr_to_eur("v")).collect()] == [0.0, 0.0, None]


def test_first_row_of_each_key_stays(spark):
    df = spark.createDataFrame([(3, "a", "x"), (1, "a", "y"), (2, None, "z"), (5, None, "w")], "n int, k string, v string")
    kept = keep_first(df, [df["k"]], "n")
    assert sorted(map(tuple, kept.collect())) == [(1, "a", "y"), (2, None, "z")]
    assert "WindowGroupLimit" in kept._jdf.queryExecution().executedPlan().toString()
