"""Explicit schemas of the feeds, catalogues, accounts, assessments and change logs.

Nothing is inferred: every reader passes one of these schemas, so a feed
with odd text never changes a column's type.
"""

from pyspark.sql import types as T

_S = T.StringType()


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S) for n in names]


def feed_schema(columns: list[str]) -> T.StructType:
    """All-text feed schema with the row position ``line_no`` in front."""
    return T.StructType([T.StructField("line_no", T.LongType())] + _text(*columns))


FEED_COLUMNS = {
    "game_feed": [
        "id", "title", "release_date", "developer", "publisher", "genres",
        "multiplayer_or_singleplayer", "price", "dc_price", "overall_review", "detailed_review",
        "reviews", "percent_positive", "win_support", "mac_support", "lin_support",
    ],
    "song_feed": [
        "track_id", "track_name", "track_artist", "track_popularity", "track_album_id",
        "track_album_name", "track_album_release_date", "playlist_name", "playlist_id",
        "playlist_genre", "playlist_subgenre", "danceability", "energy", "key", "loudness",
        "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
        "tempo", "duration_ms",
    ],
    "movie_feed": [
        "names", "date_x", "score", "genre", "overview", "crew", "orig_title", "status",
        "orig_lang", "budget_x", "revenue", "country",
    ],
    "book_feed": [
        "unnamed_0", "book", "author", "description", "genres", "avg_rating", "num_ratings", "url",
    ],
}

FEED_SCHEMAS = {name: feed_schema(cols) for name, cols in FEED_COLUMNS.items()}

_TAGS = T.ArrayType(_S)

MOVIES = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", _S), T.StructField("premiere", T.DateType()),
    T.StructField("score", T.DoubleType()), T.StructField("genres", _TAGS),
    *_text("overview", "crew", "orig_title", "orig_lang"),
    T.StructField("budget", T.DoubleType()), T.StructField("revenue", T.DoubleType()),
    *_text("country", "created_by", "updated_by"),
])

GAMES = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", _S), T.StructField("premiere", T.DateType()),
    *_text("developer", "publisher"), T.StructField("genres", _TAGS), T.StructField("game_type", _TAGS),
    T.StructField("price_eur", T.DoubleType()), T.StructField("price_discounted_eur", T.DoubleType()),
    *_text("review_overall", "review_detailed"), T.StructField("reviews_number", T.LongType()),
    T.StructField("reviews_positive", T.DoubleType()), *_text("created_by", "updated_by"),
])

SONGS = T.StructType([
    T.StructField("id", T.LongType()), *_text("song_id", "title", "artist"),
    T.StructField("song_popularity", T.LongType()),
    *_text("album_id", "album_name", "album_premiere", "playlist_name", "playlist_genre", "playlist_subgenre"),
    T.StructField("duration_ms", T.LongType()), *_text("created_by", "updated_by"),
])

BOOKS = T.StructType([
    T.StructField("id", T.LongType()), *_text("title", "author", "description"), T.StructField("genres", _TAGS),
    T.StructField("avg_rating", T.DoubleType()), T.StructField("num_ratings", T.LongType()),
    T.StructField("first_published", T.DateType()), *_text("created_by", "updated_by"),
])

CATALOGUE_SCHEMAS = {"movies": MOVIES, "games": GAMES, "songs": SONGS, "books": BOOKS}

_TS = T.TimestampNTZType()

ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()), *_text("username", "email", "first_name", "last_name", "hashed_password", "role"),
    T.StructField("is_active", T.BooleanType()), T.StructField("create_timestamp", _TS),
    T.StructField("update_timestamp", _TS),
])

ASSESSMENTS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("category", _S), T.StructField("id_number", T.LongType()),
    T.StructField("db_record", _S), T.StructField("finished", T.BooleanType()), T.StructField("wishlist", _S),
    T.StructField("watchlist", T.BooleanType()), *_text("official_rate", "priv_rate", "publ_comment", "priv_notes"),
    T.StructField("update_timestamp", _TS), T.StructField("created_by", _S),
])

_MOVIE_PAYLOAD = T.StructType([
    *_text("title", "premiere"), T.StructField("score", T.DoubleType()), T.StructField("genres", _TAGS),
    *_text("overview", "crew", "orig_title", "orig_lang"), T.StructField("budget", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()), T.StructField("country", _S),
])
_GAME_PAYLOAD = T.StructType([
    *_text("title", "premiere", "developer", "publisher"), T.StructField("genres", _TAGS),
    T.StructField("game_type", _TAGS), T.StructField("price_eur", T.DoubleType()),
    T.StructField("price_discounted_eur", T.DoubleType()), *_text("review_overall", "review_detailed"),
    T.StructField("reviews_number", T.LongType()), T.StructField("reviews_positive", T.DoubleType()),
])
_SONG_PAYLOAD = T.StructType([
    *_text("song_id", "title", "artist"), T.StructField("song_popularity", T.LongType()),
    *_text("album_id", "album_name", "album_premiere", "playlist_name", "playlist_genre", "playlist_subgenre"),
    T.StructField("duration_ms", T.LongType()),
])
_BOOK_PAYLOAD = T.StructType([
    *_text("title", "author", "description"), T.StructField("genres", _TAGS),
    T.StructField("avg_rating", T.DoubleType()), T.StructField("num_ratings", T.LongType()),
    T.StructField("first_published", _S),
])

PAYLOAD_SCHEMAS = {"movies": _MOVIE_PAYLOAD, "games": _GAME_PAYLOAD, "songs": _SONG_PAYLOAD, "books": _BOOK_PAYLOAD}

CATALOGUE_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("received_at", _TS), T.StructField("actor_id", T.LongType()),
    *_text("actor", "category", "action", "key_title", "key_premiere", "key_developer", "key_artist",
           "key_album_name", "key_author"),
    T.StructField("movie", _MOVIE_PAYLOAD), T.StructField("game", _GAME_PAYLOAD),
    T.StructField("song", _SONG_PAYLOAD), T.StructField("book", _BOOK_PAYLOAD),
])

ASSESSMENT_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("received_at", _TS), T.StructField("actor_id", T.LongType()),
    *_text("actor", "action", "category"), T.StructField("id_number", T.LongType()), T.StructField("owner", _S),
    T.StructField("finished", T.BooleanType()), T.StructField("wishlist", _S), T.StructField("watchlist", T.BooleanType()),
    *_text("official_rate", "priv_rate", "publ_comment", "priv_notes"),
])

ACCOUNT_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("received_at", _TS), T.StructField("action", _S),
    T.StructField("actor_id", T.LongType()), *_text("username", "email", "first_name", "last_name", "password_hash"),
])

COUNTRIES = T.StructType(_text("alpha2", "alpha3", "name", "official_name"))
LANGUAGES = T.StructType(_text("alpha3", "alpha2", "name"))

TABLE_SCHEMAS = {
    **FEED_SCHEMAS,
    "accounts": ACCOUNTS,
    "assessments": ASSESSMENTS,
    "catalogue_changes": CATALOGUE_CHANGES,
    "catalogue_edits": CATALOGUE_CHANGES,
    "assessment_changes": ASSESSMENT_CHANGES,
    "account_changes": ACCOUNT_CHANGES,
    "countries": COUNTRIES,
    "languages": LANGUAGES,
}
