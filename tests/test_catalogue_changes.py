import datetime as dt

import pytest

from vitrine.plans import catalogue_changes as plan
from vitrine.sources.schemas import ACCOUNTS, BOOKS, CATALOGUE_CHANGES, GAMES, MOVIES, SONGS

T0 = dt.datetime(2025, 1, 1)
D = dt.date


def make(spark, schema, records):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


def change(seq, actor_id, actor, category, action, payload=None, **keys):
    r = dict(seq=seq, received_at=T0, actor_id=actor_id, actor=actor, category=category, action=action, **keys)
    if payload is not None:
        r[{"movies": "movie", "games": "game", "songs": "song", "books": "book"}[category]] = payload
    return r


def movie(**kw):
    base = dict(title=None, premiere=None, score=None, genres=None, overview=None, crew=None, orig_title=None,
                orig_lang=None, budget=None, revenue=None, country=None)
    base.update(kw)
    return base


@pytest.fixture(scope="module")
def ctx(spark):
    # Made-up accounts and catalogue rows for the test.
    accounts = make(spark, ACCOUNTS, [
        dict(id=1, username="ann", email="a@x.test", hashed_password="h", role="user", is_active=True),
        dict(id=2, username="bob", email="b@x.test", hashed_password="h", role="user", is_active=None),
        dict(id=3, username="root", email="r@x.test", hashed_password="h", role="admin", is_active=True),
        dict(id=4, username="gone", email="g@x.test", hashed_password="h", role="admin", is_active=False),
    ])
    movies = make(spark, MOVIES, [
        dict(id=5, title="Dune", premiere=D(2021, 9, 15), genres=["Science Fiction", "Drama"], created_by="ann"),
        dict(id=9, title="Emma", premiere=D(2020, 2, 21), genres=["Comedy"], created_by="feed"),
    ])
    songs = make(spark, SONGS, [
        dict(id=1, song_id="s1", title="A", artist="X", album_name="L", playlist_genre="pop", playlist_subgenre="dance pop", created_by="ann"),
        dict(id=2, song_id="s2", title="B", artist="Y", album_name="L", playlist_genre="rap", playlist_subgenre="trap", created_by="ann"),
        dict(id=3, song_id="s3", title="C", artist="Z", album_name="L", playlist_genre="rock", playlist_subgenre="hard rock", created_by="ann"),
    ])
    games = make(spark, GAMES, [dict(id=1, title="G", premiere=D(2000, 1, 1), developer="D", genres=["Action"], game_type=["Co-op"], created_by="feed")])
    books = make(spark, BOOKS, [dict(id=1, title="Book", author="Au", genres=["Fiction"], created_by="feed")])
    # Code lists made up for the test.
    countries = spark.createDataFrame([("PL", "POL", "Poland", None)], "alpha2 string, alpha3 string, name string, official_name string")
    languages = spark.createDataFrame([("pol", "pl", "Polish")], "alpha3 string, alpha2 string, name string")
    return plan.CatalogueContext({"movies": movies, "songs": songs, "games": games, "books": books}, accounts, countries, languages)


def test_movie_batch(spark, ctx):
    ok = movie(title=" New ", premiere="2022-1-1", genres=["drama", None, "DRAMA"], country="poland", orig_lang="PL")
    log = [
        change(1, 1, "ann", "movies", "insert", ok),
        change(2, 2, "bob", "movies", "insert", movie(title="new", premiere="2022-01-01", genres=["Drama"])),
        change(3, 2, "bob", "movies", "insert", movie(title="dune ", premiere="2021-09-15", genres=["Drama"])),
        change(4, 2, "bob", "movies", "insert", movie(title="X", premiere="2022-1-1", genres=["Horror"])),
        change(5, 2, "bob", "movies", "insert", movie(title="Y", premiere="2022-1-1", genres=["Drama"], country="Mars")),
        change(6, 9, "eve", "movies", "insert", movie(title="Z", premiere="2022-1-1", genres=["Drama"])),
        change(7, 4, "gone", "movies", "insert", movie(title="Z", premiere="2022-1-1", genres=["Drama"])),
        change(8, 2, "bob", "movies", "insert", movie(title="W", premiere="2022-2-30", genres=["Drama"])),
        change(9, 2, "bob", "movies", "insert", movie(title="V", premiere="2022-2-3", genres=[None, " "])),
        change(10, 2, "bob", "movies", "patch", movie(score=5.0), key_title="DUNE", key_premiere="2021-09-15"),
        change(11, 1, "ann", "movies", "patch", movie(score=5.0), key_title=" dune", key_premiere="2021-9-15"),
        change(12, 3, "root", "movies", "patch", movie(overview="o"), key_title="dune", key_premiere="2021-09-15"),
        change(13, 1, "ann", "movies", "patch", movie(genres=[None]), key_title="dune", key_premiere="2021-09-15"),
        change(14, 3, "root", "movies", "patch", movie(title="emma", premiere="2020-02-21"), key_title="dune", key_premiere="2021-09-15"),
        change(15, 3, "root", "movies", "patch", movie(score=11.0), key_title="emma", key_premiere="2020-02-21"),
        change(16, 3, "root", "movies", "delete", key_title="emma", key_premiere="2020-02-21"),
        change(17, 3, "root", "movies", "delete", key_title="EMMA", key_premiere="2020-02-21"),
        change(18, 2, "bob", "movies", "delete", key_title="dune", key_premiere="2021-09-15"),
        change(19, 3, "root", "movies", "delete", key_title="nope", key_premiere="2021-09-15"),
    ]
    batch = plan.apply_batch(make(spark, CATALOGUE_CHANGES, log + log[:3]), ctx)
    got = {r.seq: r.reason for r in batch.outcomes.collect()}
    assert got == {1: None, 2: "duplicate_key", 3: "duplicate_key", 4: "invalid_value", 5: "invalid_value",
                   6: "unknown_actor", 7: "unknown_actor", 8: "invalid_field", 9: "invalid_field",
                   10: "forbidden", 11: None, 12: "deferred", 13: "empty_patch", 14: "duplicate_key",
                   15: "invalid_field", 16: None, 17: "not_found", 18: "forbidden", 19: "not_found"}
    snap = {r.id: r for r in batch.snapshots["movies"].collect()}
    assert set(snap) == {5, 10}
    new = snap[10]
    assert (new.title, new.premiere, new.genres, new.country, new.orig_lang, new.created_by) == (
        "New", D(2022, 1, 1), ["DRAMA", "Drama"], "PL", "Polish", "ann")
    assert snap[5].score == 5.0 and snap[5].updated_by == "ann" and snap[5].genres == ["Science Fiction", "Drama"]


def song(**kw):
    base = dict(song_id=None, title=None, artist=None, song_popularity=None, album_id=None, album_name=None,
                album_premiere=None, playlist_name=None, playlist_genre=None, playlist_subgenre=None, duration_ms=None)
    base.update(kw)
    return base


def test_song_batch_hierarchy_and_two_keys(spark, ctx):
    log = [
        change(1, 1, "ann", "songs", "insert", song(title="N1", artist="a", album_name="b", playlist_subgenre=" Trap ")),
        change(2, 1, "ann", "songs", "insert", song(title="N2", artist="a", album_name="b", playlist_genre="pop", playlist_subgenre="trap")),
        change(3, 1, "ann", "songs", "insert", song(title="N3", artist="a", album_name="b", song_id="s1")),
        change(4, 1, "ann", "songs", "insert", song(title="N4", artist="a", album_name="b", song_id="n9", album_premiere="2020")),
        change(5, 1, "ann", "songs", "insert", song(title="n4", artist="A", album_name="B", song_id="n8")),
        change(6, 1, "ann", "songs", "insert", song(title="N6", artist="a", album_name="b", song_id="n9")),
        change(7, 1, "ann", "songs", "insert", song(title="N7", artist="a", album_name="b", album_premiere="202")),
        change(8, 1, "ann", "songs", "patch", song(playlist_genre="rap"), key_title="a", key_artist="x", key_album_name="l"),
        change(9, 1, "ann", "songs", "patch", song(playlist_subgenre="hard rock"), key_title="a", key_artist="x", key_album_name="l"),
        change(10, 1, "ann", "songs", "patch", song(playlist_subgenre="trap", playlist_genre="RAP"), key_title="b", key_artist="y", key_album_name="l"),
    ]
    batch = plan.apply_batch(make(spark, CATALOGUE_CHANGES, log), ctx, tables=("songs",))
    got = {r.seq: r.reason for r in batch.outcomes.collect()}
    assert got == {1: None, 2: "invalid_value", 3: "duplicate_key", 4: None, 5: "duplicate_key", 6: "duplicate_key",
                   7: "invalid_field", 8: "invalid_value", 9: "invalid_value", 10: None}
    snap = {r.title: r for r in batch.snapshots["songs"].collect()}
    assert (snap["N1"].playlist_genre, snap["N1"].playlist_subgenre) == ("rap", "trap")
    assert snap["N4"].id == 5 and snap["N1"].id == 4


def test_inserts_and_renames_compete_for_keys_in_order(spark, ctx):
    dune, emma = dict(key_title="dune", key_premiere="2021-09-15"), dict(key_title="emma", key_premiere="2020-02-21")
    log = [
        change(1, 1, "ann", "movies", "insert", movie(title="Nova", premiere="2022-1-1", genres=["Drama"])),
        change(2, 3, "root", "movies", "patch", movie(title="NOVA", premiere="2022-1-1"), **dune),
        change(3, 3, "root", "movies", "patch", movie(title=" ", overview="o"), **emma),
        change(4, 3, "root", "movies", "patch", movie(title="Vega"), **emma),
        change(5, 1, "ann", "movies", "insert", movie(title="vega", premiere="2020-2-21", genres=["Drama"])),
    ]
    batch = plan.apply_batch(make(spark, CATALOGUE_CHANGES, log), ctx, tables=("movies",))
    assert {r.seq: r.reason for r in batch.outcomes.collect()} == {
        1: None, 2: "duplicate_key", 3: "invalid_field", 4: None, 5: "duplicate_key"}
    assert {(r.id, r.title) for r in batch.snapshots["movies"].collect()} == {(5, "Dune"), (9, "Vega"), (10, "Nova")}
