"""Change batches that build on the versions an earlier batch has published."""

import pytest
from test_catalogue_changes import change, ctx, make, movie

from vitrine import jobs
from vitrine.sources.schemas import CATALOGUE_CHANGES
from vitrine.sources.sinks import new_version_path


@pytest.fixture
def folders(spark, ctx, tmp_path):
    store = str(tmp_path / "store")
    for table, rows in ctx.catalogues.items():
        rows.write.parquet(new_version_path(f"{store}/{table}"))

    def data(name, log):
        base = str(tmp_path / name)
        for table in ("accounts", "countries", "languages"):
            getattr(ctx, table).write.parquet(f"{base}/{table}.parquet")
        make(spark, CATALOGUE_CHANGES, log).write.parquet(f"{base}/catalogue_changes.parquet")
        return base

    return store, data


def test_a_batch_sees_what_the_last_one_left(spark, folders):
    store, data = folders
    dune = dict(key_title="dune", key_premiere="2021-09-15")
    first = data("first", [
        change(1, 1, "ann", "movies", "insert", movie(title="Nova", premiere="2022-1-1", genres=["Drama"])),
        change(2, 3, "root", "movies", "patch", movie(overview="o"), **dune),
        change(3, 3, "root", "movies", "patch", movie(score=4.0), **dune),
    ])
    reasons = {r.seq: r.reason for r in jobs.apply_catalogue_changes(spark, first, store).collect()}
    assert reasons == {1: None, 2: None, 3: "deferred"}
    second = data("second", [
        change(4, 1, "ann", "movies", "patch", movie(score=7.0), key_title="nova", key_premiere="2022-01-01"),
        change(5, 1, "ann", "movies", "insert", movie(title="NOVA", premiere="2022-1-1", genres=["Drama"])),
    ])
    reasons = {r.seq: r.reason for r in jobs.apply_catalogue_changes(spark, second, store).collect()}
    assert reasons == {3: None, 4: None, 5: "duplicate_key"}
    left = {r.title: (r.score, r.overview) for r in jobs.catalogue(spark, second, "movies", store).collect()}
    assert left == {"Dune": (4.0, "o"), "Nova": (7.0, None), "Emma": (None, None)}


def test_accounts_continue_from_the_last_version(spark, sf001, tmp_path):
    store = str(tmp_path)
    first = jobs.import_accounts(spark, sf001, catalogue_dir=store).where("status = 'accepted'").count()
    known = jobs.read_table(spark, sf001, "accounts").count()
    assert first and jobs.stored_table(spark, sf001, "accounts", store).count() == known + first
    assert jobs.import_accounts(spark, sf001, catalogue_dir=store).where("status = 'accepted'").isEmpty()
