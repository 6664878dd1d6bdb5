"""Pages far from the start of a sorted result, against sorting all of it."""

import datetime as dt
import random

import pytest

from vitrine.operators.deep_pages import around_page
from vitrine.operators.search import paginate


@pytest.fixture(scope="module")
def records(spark):
    rnd = random.Random(5)
    days = [None, *(dt.date(2000, 1, d) for d in range(1, 9))]
    rows = [(i, rnd.choice([None, "", "a", "B", "é", "zz"]), rnd.choice(days), rnd.choice([None, 0.1, 0.5, -2.0])) for i in rnd.sample(range(9000), 3000)]
    return rows, spark.createDataFrame(rows, "id long, title string, premiere date, price double").cache()


@pytest.mark.parametrize("sort,descending", [(None, False), ("title", False), ("title", True), ("premiere", True), ("price", False)])
def test_deep_pages_equal_a_full_sort(records, sort, descending):
    rows, df = records
    ordered = sorted(rows)
    if sort:
        at = ["id", "title", "premiere", "price"].index(sort)
        ordered.sort(key=lambda r: (r[at] is not None, r[at] if r[at] is not None else 0), reverse=descending)
    for page in (1, 150, 300, 301):
        got = paginate(df, ["id"], page, 10, sort=sort, descending=descending, with_rank=True, reach=40).collect()
        expected = [(r[0], n, 3000) for n, r in enumerate(ordered, 1) if (page - 1) * 10 < n <= page * 10]
        assert sorted((r.id, r["rank"], r.total) for r in got) == sorted(expected)


def test_only_the_range_of_the_page_is_left_to_sort(records):
    _, df = records
    near, offset = around_page(df, "title", False, 2000, 10, 100)
    assert offset + 10 <= 100 and near.count() < 400


def test_empty_results_and_repeated_ids(spark):
    none = spark.createDataFrame([], "id long, title string")
    assert paginate(none, ["id"], 500, reach=20).isEmpty()
    same = spark.range(200).selectExpr("7L AS id", "'x' AS title")
    assert paginate(same, ["id"], 15, sort="title", reach=20).count() == 10
