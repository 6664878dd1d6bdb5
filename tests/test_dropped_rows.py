import pytest

from vitrine import jobs
from vitrine.operators.ingest import FEED_OF_TABLE, clean_catalogue, dropped_rows
from vitrine.sources.schemas import TABLE_SCHEMAS


def feed(spark, name, records):
    names = TABLE_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], TABLE_SCHEMAS[name])


def reasons(df):
    return {r.line_no: (r.reason, r.kept_id) for r in df.collect()}


def test_songs_lose_by_names_first_then_by_track(spark):
    # Made-up tracks.
    rows = [(1, "t1", "Ode"), (2, "t2", "ODE"), (3, "t1", "Elegy"), (4, None, None), (5, "t3", None), (6, None, "x"), (7, "t2", "y")]
    songs = feed(spark, "song_feed", [dict(line_no=n, track_id=t, track_name=name) for n, t, name in rows])
    assert reasons(dropped_rows(songs, "songs")) == {2: ("duplicate", 1), 3: ("duplicate", 1), 5: ("duplicate", 4)}


def test_games_name_the_first_reason(spark):
    # Made-up games.
    good = dict(title="Moss", release_date="2020-1-2", developer="A;B", genres="Puzzle", overall_review="Mixed")
    games = feed(spark, "game_feed", [
        dict(good, line_no=1, title="N/A"),
        dict(good, line_no=2, release_date="TBA", overall_review="Free to play"),
        dict(good, line_no=3, overall_review="1 user review"),
        dict(good, line_no=4, overall_review=None),
        dict(good, line_no=5),
        dict(good, line_no=9, title="MOSS", developer="a, b", release_date="2020-01-02"),
    ])
    assert reasons(dropped_rows(games, "games")) == {
        1: ("missing", None), 2: ("missing", None), 3: ("junk", None), 4: ("missing", None), 9: ("duplicate", 5)}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_dropped_rows_and_catalogues_make_up_the_feeds(spark, request, folder):
    base = request.getfixturevalue(folder)
    dropped = jobs.dropped_feed_rows(spark, base)
    for table, name in FEED_OF_TABLE.items():
        kept = clean_catalogue(spark, base, table).select("id")
        lost = dropped.where(dropped.category == jobs.TABLE_LABEL[table])
        ids = [r[0] for r in kept.union(lost.select("line_no")).collect()]
        assert sorted(ids) == sorted(r[0] for r in jobs.read_table(spark, base, name).select("line_no").collect())
        assert lost.where("kept_id IS NOT NULL").join(kept, lost.kept_id == kept.id, "left_anti").where(
            "category != 'Songs'").isEmpty()
