"""Ingest: clean the four raw catalogue feeds into catalogue tables.

Each ``clean_*`` function is one lazy plan from the all-text feed to the
catalogue schema: null tokens, junk filters, conversions, provenance, then a
keep-first de-duplication on the catalogue's natural key. Row ids are the
feed's ``line_no``, so rows dropped on the way leave gaps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_ymd, us_date_by_position
from vitrine.functions.domains import PLACEHOLDER, SOURCE_LABELS
from vitrine.functions.numbers import inr_to_eur, percent_to_fraction, to_double, to_long, without_commas
from vitrine.functions.text import null_if_token, split_list, strip
from vitrine.operators.dedupe import keep_first
from vitrine.sources.schemas import CATALOGUE_SCHEMAS
from vitrine.sources.tables import read_table

FEED_OF_TABLE = {"games": "game_feed", "songs": "song_feed", "movies": "movie_feed", "books": "book_feed"}


def nullify_tokens(raw: DataFrame) -> DataFrame:
    """Every text field that is exactly a missing-value token becomes NULL."""
    return raw.select(
        *[F.col(c) if c == "line_no" else null_if_token(c).alias(c) for c in raw.columns]
    )


@dataclass(frozen=True)
class FeedRules:
    """What keeps a feed row out of its catalogue; tests are never NULL.

    ``keys`` are the groupings of which the first row is kept, applied in turn.
    """

    missing: Column
    junk: Column
    keys: list[list[Column]]


def feed_rules(table: str) -> FeedRules:
    """The rules of one catalogue, on its feed after ``nullify_tokens``."""
    never = F.lit(False)
    if table == "games":
        premiere, overall = parse_ymd("release_date"), F.col("overall_review")
        absent = [F.col(c).isNull() for c in ("title", "developer", "genres")]
        return FeedRules(
            absent[0] | absent[1] | absent[2] | premiere.isNull() | (overall.isNull() & F.col("detailed_review").isNull()),
            F.coalesce(overall.startswith("1") | (overall == "Free to play"), never)
            | F.coalesce(F.col("title").contains("???"), never),
            [[F.lower("title"), premiere, F.lower(F.replace(F.col("developer"), F.lit(";"), F.lit(", ")))]],
        )
    if table == "movies":
        premiere = us_date_by_position("date_x")
        title = F.coalesce("names", F.lit(PLACEHOLDER))
        return FeedRules(F.col("genre").isNull() | premiere.isNull(), never, [[F.lower(title), premiere]])
    if table == "books":
        return FeedRules(
            F.col("book").isNull() | F.col("author").isNull(),
            F.coalesce(F.col("genres") == "[]", never),
            [[F.lower("book"), F.lower("author")]],
        )
    # Songs without a track id each form their own group.
    names = [F.lower("track_name"), F.lower("track_artist"), F.lower("track_album_name")]
    return FeedRules(never, never, [names, [F.col("track_id"), F.when(F.col("track_id").isNull(), F.col("line_no"))]])


def usable_rows(raw: DataFrame, table: str, groupings: int | None = None) -> DataFrame:
    """The feed rows that make up a catalogue, still with the feed's columns.

    ``groupings`` limits how many of the catalogue's de-duplications are applied.
    """
    rules = feed_rules(table)
    rows = nullify_tokens(raw).where(~rules.missing & ~rules.junk)
    for keys in rules.keys[:groupings]:
        rows = keep_first(rows, keys, "line_no")
    return rows


def dropped_rows(raw: DataFrame, table: str) -> DataFrame:
    """The feed rows that a catalogue leaves out, with ``reason`` and ``kept_id``.

    ``reason`` is missing, junk or duplicate, the first that holds. Only
    duplicates have a ``kept_id``: the row kept of the group in which they lost.
    """
    rules = feed_rules(table)
    reason = F.when(rules.missing, F.lit("missing")).when(rules.junk, F.lit("junk"))
    rows = nullify_tokens(raw)
    dropped = rows.where(reason.isNotNull()).select("line_no", reason.alias("reason"), F.lit(None).cast("bigint").alias("kept_id"))
    left = rows.where(reason.isNull())
    for keys in rules.keys:
        # NULLs inside a struct are equal, as they are in a grouping.
        keyed = left.withColumn("_key", F.struct(*keys))
        firsts = keyed.groupBy("_key").agg(F.min("line_no").alias("kept_id"))
        placed = keyed.join(firsts, "_key").drop("_key")
        lost = placed.where("line_no > kept_id").select("line_no", F.lit("duplicate").alias("reason"), "kept_id")
        dropped, left = dropped.unionByName(lost), placed.where("line_no = kept_id").drop("kept_id")
    return raw.join(dropped, "line_no")


def _conform(df: DataFrame, table: str) -> DataFrame:
    schema = CATALOGUE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def clean_games(raw: DataFrame, source: str = SOURCE_LABELS["games"]) -> DataFrame:
    """Clean the games feed.

    Drops rows with neither review label, junk overall reviews (starting with
    ``1`` or ``Free to play``), titles holding ``???``, and rows missing title,
    developer, genres or a real release date. A test on NULL never drops.
    Prices go from INR to EUR, ``85%`` becomes 0.85, and the first row per
    (lower title, premiere, lower developer) is kept.
    """
    games = usable_rows(raw, "games").select(
        F.col("line_no").alias("id"),
        F.col("title"),
        parse_ymd("release_date").alias("premiere"),
        F.replace(F.col("developer"), F.lit(";"), F.lit(", ")).alias("developer"),
        F.replace(F.col("publisher"), F.lit(";"), F.lit(", ")).alias("publisher"),
        split_list("genres", ";").alias("genres"),
        split_list("multiplayer_or_singleplayer", ";").alias("game_type"),
        inr_to_eur("price").alias("price_eur"),
        inr_to_eur("dc_price").alias("price_discounted_eur"),
        F.col("overall_review").alias("review_overall"),
        F.col("detailed_review").alias("review_detailed"),
        to_long("reviews").alias("reviews_number"),
        percent_to_fraction("percent_positive").alias("reviews_positive"),
        F.lit(source).alias("created_by"),
        F.lit(None).cast("string").alias("updated_by"),
    )
    return _conform(games, "games")


def clean_songs(raw: DataFrame, source: str = SOURCE_LABELS["songs"]) -> DataFrame:
    """Clean the songs feed.

    De-duplicates first, on the raw (lower name, lower artist, lower album)
    with NULLs grouped together, then keeps the first row per non-null
    track id; only then are missing names filled with the placeholder. No
    row is dropped for NULLs.
    """
    songs = usable_rows(raw, "songs").select(
        F.col("line_no").alias("id"),
        F.col("track_id").alias("song_id"),
        F.coalesce("track_name", F.lit(PLACEHOLDER)).alias("title"),
        F.coalesce("track_artist", F.lit(PLACEHOLDER)).alias("artist"),
        to_long("track_popularity").alias("song_popularity"),
        F.col("track_album_id").alias("album_id"),
        F.coalesce("track_album_name", F.lit(PLACEHOLDER)).alias("album_name"),
        F.col("track_album_release_date").alias("album_premiere"),
        "playlist_name",
        "playlist_genre",
        "playlist_subgenre",
        to_long("duration_ms").alias("duration_ms"),
        F.lit(source).alias("created_by"),
        F.lit(None).cast("string").alias("updated_by"),
    )
    return _conform(songs, "songs")


def rescale_score(c) -> F.Column:
    """Score out of 100 to out of 10: round(x / 10, 2) above 0, else unchanged; non-numeric NULL."""
    x = to_double(c)
    scaled = F.round(x.try_cast("decimal(38,12)") / 10, 2).cast("double")
    return F.when(x > 0, F.coalesce(scaled, x / 10)).otherwise(x)


def clean_movies(raw: DataFrame, source: str = SOURCE_LABELS["movies"]) -> DataFrame:
    """Clean the movies feed.

    Requires a genre and a real ``MM/dd/yyyy`` date (read by position), fills
    a missing crew with the placeholder for animations, rescales the score,
    strips the language, and keeps the first row per (lower title, premiere).
    """
    movies = usable_rows(raw, "movies").select(
        F.col("line_no").alias("id"),
        F.coalesce("names", F.lit(PLACEHOLDER)).alias("title"),
        us_date_by_position("date_x").alias("premiere"),
        rescale_score("score").alias("score"),
        F.transform(F.split("genre", ","), strip).alias("genres"),
        "overview",
        F.when(
            F.col("crew").isNull() & F.lower("genre").contains("animation"), F.lit(PLACEHOLDER)
        ).otherwise(F.col("crew")).alias("crew"),
        "orig_title",
        strip("orig_lang").alias("orig_lang"),
        to_double("budget_x").alias("budget"),
        to_double("revenue").alias("revenue"),
        "country",
        F.lit(source).alias("created_by"),
        F.lit(None).cast("string").alias("updated_by"),
    )
    return _conform(movies, "movies")


def unwrap_list_literal(c) -> F.Column:
    """``['A', "B's"]`` becomes the list A, Bs: brackets removed, every apostrophe deleted, split on ', '."""
    t = F.regexp_replace(F.regexp_replace(c, r"^\[", ""), r"\]$", "")
    t = F.replace(t, F.lit("'"), F.lit(""))
    return split_list(t, ", ")


def clean_books(raw: DataFrame, source: str = SOURCE_LABELS["books"]) -> DataFrame:
    """Clean the books feed.

    Requires title and author, drops genres that are exactly ``[]``, unwraps
    the list literal of genres (NULL becomes the placeholder list), parses
    the counts, and keeps the first row per (lower title, lower author).
    """
    books = usable_rows(raw, "books").select(
        F.col("line_no").alias("id"),
        F.col("book").alias("title"),
        "author",
        "description",
        F.when(F.col("genres").isNull(), F.array(F.lit(PLACEHOLDER)))
        .otherwise(unwrap_list_literal(F.col("genres")))
        .alias("genres"),
        to_double("avg_rating").alias("avg_rating"),
        to_long(without_commas("num_ratings")).alias("num_ratings"),
        F.lit(None).cast("date").alias("first_published"),
        F.lit(source).alias("created_by"),
        F.lit(None).cast("string").alias("updated_by"),
    )
    return _conform(books, "books")


CLEANERS = {"games": clean_games, "songs": clean_songs, "movies": clean_movies, "books": clean_books}


def clean_catalogue(spark: SparkSession, base_dir: str, table: str, source: str | None = None) -> DataFrame:
    """Lazy plan of one catalogue built from its feed in ``base_dir``."""
    raw = read_table(spark, base_dir, FEED_OF_TABLE[table])
    return CLEANERS[table](raw, source or SOURCE_LABELS[table])


def clean_catalogues(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four catalogues built from their feeds, as lazy plans."""
    return {t: clean_catalogue(spark, base_dir, t) for t in CLEANERS}
