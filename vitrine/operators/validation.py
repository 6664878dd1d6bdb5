"""Validation jobs: each attaches the failing fields or a verdict to change rows.

Rules are Column expressions, evaluated in one projection per table; a rule
never raises on dirty input (every cast is a try_cast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import is_year_or_date, parse_ymd
from vitrine.functions.domains import CATEGORIES, PRIV_RATE, REVIEW_DETAILED, REVIEW_OVERALL, WISHLIST
from vitrine.functions.text import has_tag, is_blank, strip

# Payload struct of each catalogue in a change row.
PAYLOAD_OF = {"movies": "movie", "games": "game", "songs": "song", "books": "book"}

# Required payload fields on insert.
REQUIRED = {
    "movies": ["title", "premiere", "genres"],
    "games": ["title", "premiere", "developer", "genres"],
    "songs": ["title", "artist", "album_name"],
    "books": ["title", "author", "genres"],
}

LIST_FIELDS = {"genres", "game_type"}


def _between(c: Column, lo, hi) -> Column:
    return c.isNotNull() & ~c.between(lo, hi)


def _below(c: Column, lo) -> Column:
    return c.isNotNull() & (c < lo)


def _longer(c: Column, n: int) -> Column:
    return c.isNotNull() & (F.length(c) > n)


def _not_in(c: Column, labels: list[str]) -> Column:
    return c.isNotNull() & ~c.isin(labels)


def range_rules(table: str, p: str) -> list[tuple[str, Column]]:
    """(field, failing test) range and length rules of a payload struct column ``p``."""

    def f(name: str) -> Column:
        return F.col(f"{p}.{name}")

    if table == "movies":
        return [
            ("score", _between(f("score"), 0, 10)),
            ("budget", _below(f("budget"), 0)),
            ("revenue", _below(f("revenue"), 0)),
            ("genres", f("genres").isNotNull() & (F.size(f("genres")) > 500)),
            ("overview", _longer(f("overview"), 500)),
            ("crew", _longer(f("crew"), 500)),
            ("orig_title", _longer(f("orig_title"), 200)),
            ("orig_lang", _longer(f("orig_lang"), 30)),
            ("country", _longer(f("country"), 30)),
        ]
    if table == "games":
        return [
            ("price_eur", _below(f("price_eur"), 0)),
            ("price_discounted_eur", _below(f("price_discounted_eur"), 0)),
            ("reviews_number", _below(f("reviews_number"), 0)),
            ("reviews_positive", _between(f("reviews_positive"), 0, 1)),
            ("review_overall", _not_in(f("review_overall"), REVIEW_OVERALL)),
            ("review_detailed", _not_in(f("review_detailed"), REVIEW_DETAILED)),
        ]
    if table == "songs":
        return [
            ("song_popularity", _between(f("song_popularity"), 0, 100)),
            ("duration_ms", f("duration_ms").isNotNull() & (f("duration_ms") <= 0)),
        ]
    return [("avg_rating", _between(f("avg_rating"), 0, 5))]


def field_errors(table: str, insert: Column) -> Column:
    """Sorted failing field names of a payload; required fields are checked where ``insert``."""
    p = PAYLOAD_OF[table]
    rules = []
    for name in REQUIRED[table]:
        c = F.col(f"{p}.{name}")
        missing = ~has_tag(c) if name in LIST_FIELDS else is_blank(c)
        rules.append((name, insert & missing))
    rules += range_rules(table, p)
    names = sorted({n for n, _ in rules})
    tests = {n: F.lit(False) for n in names}
    for n, t in rules:
        tests[n] = tests[n] | F.coalesce(t, F.lit(False))
    return F.array_compact(F.array(*[F.when(tests[n], F.lit(n)) for n in names]))


def blanks_required_text(table: str) -> Column:
    """True when a payload sets a required text to nothing but white space."""
    test = F.lit(False)
    for name in REQUIRED[table]:
        if name not in LIST_FIELDS:
            c = F.col(f"{PAYLOAD_OF[table]}.{name}")
            test = test | (c.isNotNull() & is_blank(c))
    return test


def payload_errors(changes: DataFrame) -> DataFrame:
    """Attach ``bad`` (sorted failing fields) to insert and patch rows of any category."""
    insert = F.col("action") == "insert"
    bad = F.lit(None).cast("array<string>")
    for table in PAYLOAD_OF:
        bad = F.when(F.col("category") == table, field_errors(table, insert)).otherwise(bad)
    return changes.withColumn("bad", bad)


def has_payload(category: Column | None = None) -> Column:
    """True when the payload struct named after the row's category is present."""
    test = F.lit(False)
    for table, p in PAYLOAD_OF.items():
        test = test | ((F.col("category") == table) & F.col(p).isNotNull())
    return test


# Date fields of payloads that must be real year-month-day dates.
DATE_FIELDS = [("movies", "movie.premiere"), ("games", "game.premiere"), ("books", "book.first_published")]


def date_checks(changes: DataFrame) -> DataFrame:
    """One row per (seq, date field) whose text is not NULL: ``ok`` and the parsed ``value``."""
    parts = [
        changes.where(F.col(field).isNotNull()).select(
            "seq", F.lit(field).alias("field"), parse_ymd(field).isNotNull().alias("ok"), parse_ymd(field).alias("value")
        )
        for _, field in DATE_FIELDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bad_date(table: str) -> Column:
    """True when the catalogue's payload date is given but not a real date."""
    for t, field in DATE_FIELDS:
        if t == table:
            return F.col(field).isNotNull() & parse_ymd(field).isNull()
    if table == "songs":
        return F.col("song.album_premiere").isNotNull() & ~is_year_or_date("song.album_premiere")
    return F.lit(False)


def year_or_date_checks(changes: DataFrame) -> DataFrame:
    """Song album premieres: four digits or a real date."""
    c = "song.album_premiere"
    return changes.where(F.col(c).isNotNull()).select("seq", is_year_or_date(c).alias("ok"))


EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def account_errors(c_username: str = "username", c_email: str = "email", c_hash: str = "password_hash") -> Column:
    """Sorted failing fields of a registration row."""
    uname = strip(c_username)
    email = strip(c_email)
    first = strip("first_name")
    last = strip("last_name")
    rules = [
        ("email", F.col(c_email).isNull() | ~email.rlike(EMAIL_SHAPE)),
        ("first_name", F.col("first_name").isNotNull() & (F.length(first) < 2)),
        ("last_name", F.col("last_name").isNotNull() & (F.length(last) < 2)),
        ("password_hash", F.col(c_hash).isNull()),
        ("username", F.col(c_username).isNull() | (F.length(uname) < 5)),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(t, F.lit(False)), F.lit(n)) for n, t in rules]))


def profile_errors() -> Column:
    """Failing fields of a profile patch: a given e-mail must be well formed, given names 2+ characters."""
    rules = [
        ("email", F.col("email").isNotNull() & ~strip("email").rlike(EMAIL_SHAPE)),
        ("first_name", F.col("first_name").isNotNull() & (F.length(strip("first_name")) < 2)),
        ("last_name", F.col("last_name").isNotNull() & (F.length(strip("last_name")) < 2)),
    ]
    return F.array_compact(F.array(*[F.when(t, F.lit(n)) for n, t in rules]))


def category_label(c: Column | str) -> Column:
    """Category text stripped, first letter upper and rest lower; NULL unless it is a label."""
    t = strip(c)
    cap = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    return F.when(cap.isin(CATEGORIES), cap)


def domain_errors(category: Column) -> Column:
    """Sorted labels that fail their domain: category (after normalising), wishlist, priv_rate."""
    rules = [
        ("category", category.isNull()),
        ("priv_rate", _not_in(F.col("priv_rate"), PRIV_RATE)),
        ("wishlist", _not_in(F.col("wishlist"), WISHLIST)),
    ]
    return F.array_compact(F.array(*[F.when(t, F.lit(n)) for n, t in rules]))


def rate_ok(category: Column, rate: Column) -> Column:
    """Official rate on its category's scale; numeric text counts as an integer; songs take none; 0 fails."""
    n = strip(rate).try_cast("bigint")
    return (
        F.when(category == "Books", F.coalesce(n.between(1, 5), F.lit(False)))
        .when(category == "Movies", F.coalesce(n.between(1, 10), F.lit(False)))
        .when(category == "Games", rate.isin(REVIEW_DETAILED))
        .otherwise(F.lit(False))
    )


def prune_patch_fields(changes: DataFrame) -> DataFrame:
    """Attach ``fields`` (set payload fields, sorted) and ``empty_patch`` to patch rows."""
    from vitrine.sources.schemas import PAYLOAD_SCHEMAS

    fields = F.array().cast("array<string>")
    for table, p in PAYLOAD_OF.items():
        names = sorted(f.name for f in PAYLOAD_SCHEMAS[table].fields)
        tests = []
        for n in names:
            c = F.col(f"{p}.{n}")
            is_set = F.coalesce(F.exists(c, lambda x: x.isNotNull()), F.lit(False)) if n in LIST_FIELDS else c.isNotNull()
            tests.append(F.when(is_set, F.lit(n)))
        per = F.when(F.col(p).isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*tests)))
        fields = F.when(F.col("category") == table, per).otherwise(fields)
    return changes.withColumn("fields", fields).withColumn("empty_patch", F.size("fields") == 0)
