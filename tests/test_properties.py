"""Properties of the batch jobs on the small copies of the tables, including the odd copy."""

import os

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.functions.text import fold
from vitrine.operators import search
from vitrine.operators.ingest import clean_catalogue
from vitrine.plans import catalogue_changes as catalogue_plan
from vitrine.sources.tables import read_table
from vitrine.sources.workspace import new_run_dir


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_catalogue_batch_conserves_requests_and_keys(spark, base):
    run = new_run_dir(spark, "test_catalogue_props")
    ctx = jobs._catalogue_context(spark, base, run, tuple(catalogue_plan.TABLES))
    changes = read_table(spark, base, "catalogue_changes")
    batch = catalogue_plan.apply_batch(changes, ctx)
    out = batch.outcomes.cache()
    assert out.count() == changes.select("seq").distinct().count() == out.select("seq").distinct().count()
    assert out.where("(status = 'accepted') = (reason is not null)").count() == 0
    for table, snap in batch.snapshots.items():
        snap = snap.cache()
        assert snap.count() == snap.select("id").distinct().count()
        start_ids = ctx.catalogues[table].select("id")
        new_rows = snap.join(start_ids, "id", "left_anti")
        accepted = out.where((F.col("category") == table) & (F.col("action") == "insert") & (F.col("status") == "accepted"))
        assert new_rows.count() == accepted.count()
    ctx.retained.release()


def test_pages_tile_the_matches(spark, base):
    movies = clean_catalogue(spark, base, "movies").cache()
    matches = movies.where(fold("title").contains("a"))
    total = matches.count()
    pages = (total + 9) // 10
    seen = []
    for p in range(1, pages + 2):
        page = search.search_movies(movies, title="a", page=p).collect()
        assert all(r.total == total for r in page)
        seen += [r.id for r in page]
    assert seen == sorted(r.id for r in matches.collect())


def test_results_do_not_depend_on_partitioning(spark, base):
    feed = read_table(spark, base, "movie_feed")
    from vitrine.operators.ingest import clean_movies

    one = clean_movies(feed.repartition(1))
    many = clean_movies(feed.repartition(7, "line_no"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_approximate_users_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    approx = {r.category: r.users for r in jobs.approx_users_per_category(spark, base).collect()}
    exact = {
        r.category: r.n
        for r in read_table(spark, base, "assessments").groupBy("category").agg(F.countDistinct("created_by").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n, (c, approx[c], n)
