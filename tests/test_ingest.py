import datetime as dt

from pyspark.sql import functions as F

from vitrine.operators.ingest import clean_books, clean_catalogues, clean_games, clean_movies, clean_songs
from vitrine.sources.schemas import FEED_COLUMNS, FEED_SCHEMAS

from table_rows import rows


def feed(spark, name, records):
    """A feed built from dicts; absent columns are NULL."""
    cols = ["line_no"] + FEED_COLUMNS[name]
    data = [tuple(r.get(c) for c in cols) for r in records]
    return spark.createDataFrame(data, FEED_SCHEMAS[name])


def game(i, **kw):
    base = dict(line_no=i, title=f"Game {i}", release_date="2020-01-01", developer="Dev", genres="Action",
                overall_review="Mixed", detailed_review="Mixed")
    base.update(kw)
    return base


def test_games_junk_filters(spark):
    g = feed(spark, "game_feed", [
        game(0, overall_review=None, detailed_review=None),
        game(1, overall_review="1 review"),
        game(2, overall_review="Free to play"),
        game(3, overall_review=None),
        game(4, overall_review="2 reviews", detailed_review=None),
        game(5, title="What???"),
        game(6, title="What??"),
        game(7, release_date="TBA"),
        game(8, release_date="2021-2-3"),
        game(9, developer=None),
        game(10, genres="NA"),
    ])
    out = clean_games(g, "src")
    assert [r.id for r in out.orderBy("id").collect()] == [3, 4, 6, 8]
    assert out.where("id = 8").first().premiere == dt.date(2021, 2, 3)


def test_games_conversions_and_keep_first(spark):
    g = feed(spark, "game_feed", [
        game(0, title="Dune", developer="A;B", publisher="P;Q", genres="Action;Indie",
             multiplayer_or_singleplayer="Co-op;MMO", price="1,299", dc_price="Free", percent_positive="85%", reviews="12"),
        game(1, title="DUNE", developer="a;b"),
        game(2, title="Dune ", developer="A;B", price="0", percent_positive="N/A", reviews="x"),
    ])
    out = {r.id: r for r in clean_games(g, "src").collect()}
    assert set(out) == {0, 2}
    r = out[0]
    assert (r.developer, r.publisher, r.genres, r.game_type) == ("A, B", "P, Q", ["Action", "Indie"], ["Co-op", "MMO"])
    assert (r.price_eur, r.price_discounted_eur, r.reviews_positive, r.reviews_number) == (14.29, 0.0, 0.85, 12)
    assert (out[2].price_eur, out[2].reviews_positive, out[2].reviews_number) == (0.0, None, None)
    assert r.created_by == "src" and r.updated_by is None


def test_movies_cleaning(spark):
    m = feed(spark, "movie_feed", [
        dict(line_no=0, names="Up", date_x="03/02/2023 ", score="73", genre="Animation, Family", orig_lang=" English"),
        dict(line_no=1, names="UP", date_x="03/02/2023 ", score="10", genre="Drama"),
        dict(line_no=2, names=None, date_x="01/01/2000 ", score="abc", genre="Drama", crew=None),
        dict(line_no=3, names="X", date_x="01/01/2000 ", score="5", genre=None),
        dict(line_no=4, names="Y", date_x="99/99/2000 ", score="5", genre="Drama"),
    ])
    out = {r.id: r for r in clean_movies(m, "src").collect()}
    assert set(out) == {0, 2}
    assert out[0].premiere == dt.date(2023, 3, 2) and out[0].score == 7.3
    assert out[0].genres == ["Animation", "Family"] and out[0].crew == "---" and out[0].orig_lang == "English"
    assert out[2].title == "---" and out[2].score is None and out[2].crew is None


def test_books_cleaning(spark):
    b = feed(spark, "book_feed", [
        dict(line_no=0, book="Dune", author="A", genres="['Poetry', \"Children's\"]", num_ratings="1,000", avg_rating="4.1"),
        dict(line_no=1, book="DUNE", author="a", genres="['X']"),
        dict(line_no=2, book="Emma", author="B", genres=None, num_ratings="-3"),
        dict(line_no=3, book="Odd", author="C", genres="[]"),
        dict(line_no=4, book=None, author="C", genres="['X']"),
    ])
    out = {r.id: r for r in clean_books(b, "src").collect()}
    assert set(out) == {0, 2}
    assert out[0].genres == ["Poetry", '"Childrens"'] and out[0].num_ratings == 1000 and out[0].avg_rating == 4.1
    assert out[2].genres == ["---"] and out[2].num_ratings == -3 and out[2].first_published is None


def test_songs_dedupe_before_fill(spark):
    s = feed(spark, "song_feed", [
        dict(line_no=0, track_id="t1", track_name="A", track_artist="X", track_album_name="L", track_popularity="5"),
        dict(line_no=1, track_id="t2", track_name="a", track_artist="x", track_album_name="l"),
        dict(line_no=2, track_id="t1", track_name="B", track_artist="X", track_album_name="L"),
        dict(line_no=3, track_id=None, track_name=None, track_artist="X", track_album_name="L"),
        dict(line_no=4, track_id=None, track_name=None, track_artist="X", track_album_name="L"),
        dict(line_no=5, track_id=None, track_name="C", track_artist="Y", track_album_name=None, duration_ms="12.5"),
    ])
    out = {r.id: r for r in clean_songs(s, "src").collect()}
    assert set(out) == {0, 3, 5}
    assert out[3].title == "---" and out[5].album_name == "---" and out[5].duration_ms is None
    assert out[0].song_popularity == 5


def test_catalogues_have_unique_ids_and_raw_keys(spark, sf001, odd_dir):
    for base in (sf001, odd_dir):
        cats = clean_catalogues(spark, base)
        for table, df in cats.items():
            assert df.count() == df.select("id").distinct().count()
        m = cats["movies"]
        assert m.count() == m.select(F.lower("title"), "premiere").distinct().count()
        assert rows(m.where("genres is null"), "id") == []
