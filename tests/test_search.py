"""Searches over small made-up catalogues: each case tests one bound or one rule for missing values."""

import datetime as dt

import pytest

from vitrine.operators import search
from vitrine.sources.schemas import ASSESSMENTS, BOOKS, GAMES, MOVIES, SONGS


def table(spark, schema, *records):
    names = schema.fieldNames()
    return spark.createDataFrame([(n, *(r.get(c) for c in names[1:])) for n, r in enumerate(records)], schema)


def hits(df):
    return {r.id for r in df.collect()}


@pytest.fixture(scope="module")
def movies(spark):
    return table(
        spark, MOVIES,
        dict(title="Harbour Lights", premiere=dt.date(1999, 12, 31), score=6.5, genres=["Noir"], country="QX"),
        dict(title="lighthouse", premiere=dt.date(2000, 1, 1), score=6.49, genres=["Noir", "Romance"], country="QX"),
        dict(title="Delight", premiere=dt.date(2000, 1, 2), genres=["Romance"], country="QY"),
        dict(title="Dark", premiere=dt.date(2010, 6, 5), score=10.0, genres=["Documentary"]),
    )


@pytest.mark.parametrize(
    "filters,expected",
    [
        (dict(title="LIGHT"), {0, 1, 2}),
        (dict(title="."), set()),
        (dict(score_ge=6.5), {0, 2, 3}),
        (dict(score_ge=6.5, exclude_empty=True), {0, 3}),
        (dict(premiere_since="2000-1-1"), {1, 2, 3}),
        (dict(premiere_since="1999-12-31", premiere_before="2000-01-01"), {0, 1}),
        (dict(genre_primary="romance"), {1, 2}),
        (dict(genre_primary="romance", genre_secondary="noir"), {1}),
        (dict(country="QX"), {0, 1}),
    ],
)
def test_movie_filters(movies, filters, expected):
    assert hits(search.search_movies(movies, **filters)) == expected


def test_bounds_must_be_real_dates(movies):
    with pytest.raises(ValueError):
        search.search_movies(movies, premiere_before="2001-02-29")


def test_pages_tile_the_result(spark):
    many = table(spark, MOVIES, *(dict(title=f"t{i:02d}", premiere=dt.date(2001, 1, 1), genres=["G"]) for i in range(25)))
    pages = [search.search_movies(many, page=n).collect() for n in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [10, 10, 5, 0]
    assert {r.id for p in pages for r in p} == set(range(25))
    assert {(r.total, r.page_label) for r in pages[2]} == {(25, "3 of 3")}
    with pytest.raises(ValueError):
        search.search_movies(many, page=-1)


@pytest.fixture(scope="module")
def games(spark):
    year = dt.date(2018, 3, 4)
    return table(
        spark, GAMES,
        dict(title="Orbit", premiere=year, developer="Quill & Co", genres=["Puzzle"], game_type=["Solo"], review_detailed="Positive", reviews_number=50, reviews_positive=0.75),
        dict(title="Orbit II", premiere=year, developer="quill", genres=["Puzzle", "Racing"], game_type=["Versus"], review_detailed="Very Positive", reviews_positive=0.74),
        dict(title="Moss", premiere=dt.date(2017, 12, 31), developer="Fern", genres=["Racing"], game_type=["Solo"], review_detailed="Negative", reviews_number=49),
        dict(title="Fog", premiere=dt.date(2019, 1, 1), developer="Fern", genres=["Horror"], game_type=["Solo", "Versus"], reviews_number=7_000, reviews_positive=1.0),
    )


@pytest.mark.parametrize(
    "filters,expected",
    [
        (dict(title="orbit"), {0, 1}),
        (dict(developer="QUILL"), {0, 1}),
        (dict(genres="racing"), {1, 2}),
        (dict(premiere_year=2018), {0, 1}),
        (dict(reviews_number=50), {0, 1, 3}),
        (dict(reviews_number=50, exclude_empty=True), {0, 3}),
        (dict(title="fog", developer="quill"), set()),
    ],
)
def test_game_filters(games, filters, expected):
    assert hits(search.search_games(games, **filters)) == expected


def test_game_order_and_labels(games):
    for direction, expected in (("ascending", [1, 2, 0, 3]), ("descending", [3, 0, 2, 1])):
        found = search.search_games(games, order_by="reviews_number", order_type=direction).orderBy("rank").collect()
        assert [r.id for r in found] == expected
    with pytest.raises(ValueError):
        search.search_games(games, review_detailed="Splendid")


def test_song_filters(spark):
    songs = table(
        spark, SONGS,
        dict(title="Tin Roof", artist="Ada Vale", album_name="Rain", playlist_genre="folk", playlist_subgenre="indie folk"),
        dict(title="Roofless", artist="Vale", album_name="Rainfall", playlist_genre="folk", playlist_subgenre="neofolk"),
        dict(title="Drums", artist="Bo", album_name="Dry", playlist_genre="jazz", playlist_subgenre="bop"),
    )
    cases = {"title": ("roof", {0, 1}), "artist": ("VALE", {0, 1}), "album_name": ("rain", {0, 1}), "playlist_genre": ("jazz", {2}), "playlist_subgenre": ("neofolk", {1})}
    for name, (value, expected) in cases.items():
        assert hits(search.search_songs(songs, **{name: value})) == expected, name
    assert hits(search.search_songs(songs, title="roof", playlist_subgenre="bop")) == set()


def test_book_filters(spark):
    books = table(
        spark, BOOKS,
        dict(title="Salt", author="Ines Moor", genres=["Essays"], avg_rating=4.0, num_ratings=10, first_published=dt.date(1987, 1, 1)),
        dict(title="Salt Roads", author="K. Moor", genres=["Essays", "Travel"], avg_rating=3.99, first_published=dt.date(1987, 12, 31)),
        dict(title="Pepper", author="Lund", genres=["Travel"], num_ratings=9, first_published=dt.date(1988, 1, 1)),
    )
    assert hits(search.search_books(books, min_rating=4)) == {0, 2}
    assert hits(search.search_books(books, min_rating=4, exclude_empty=True)) == {0}
    assert hits(search.search_books(books, min_votes=10)) == {0, 1}
    assert hits(search.search_books(books, published_year=1987, author="moor")) == {0, 1}
    assert hits(search.search_books(books, genre_primary="travel", genre_secondary="essays")) == {1}


def test_assessments_are_the_users_own(spark):
    rows = table(
        spark, ASSESSMENTS,
        dict(category="Songs", id_number=4, db_record="r", finished=True, watchlist=False, created_by="ines"),
        dict(category="Songs", id_number=4, db_record="r", finished=True, watchlist=False, created_by="bo"),
        dict(category="Games", id_number=9, db_record="r", finished=False, watchlist=True, created_by="ines"),
    )
    assert hits(search.search_assessments(rows, "ines")) == {0, 2}
    assert hits(search.search_assessments(rows, "ines", category="Songs")) == {0}
    assert hits(search.search_assessments(rows, "ines", watchlist=True)) == {2}
    assert hits(search.search_assessments(rows, "bo", finished=False)) == set()
    assert "created_by" not in search.search_assessments(rows, "bo").columns


def test_title_search_is_literal(spark):
    union = spark.createDataFrame([("Movies", 1, "50% Off"), ("Books", 2, "500 Offers"), ("Games", 3, "ÜBER_ALL")], "category string, id bigint, title string")
    assert hits(search.search_all_titles(union, "0% o")) == {1}
    assert hits(search.search_all_titles(union, "über_")) == {3}
