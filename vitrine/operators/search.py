"""Search: case-insensitive, NULL-aware filters with sorting, paging and totals.

Predicates combine with AND and an absent parameter adds none. A page is a
top-k of the ordered matches, or of the range that holds it; its total comes from a scalar subquery over
the same matches (a partial count, no join), so a search never moves the
matches to one task.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.domains import REVIEW_DETAILED
from vitrine.functions.text import contains_text, recase
from vitrine.operators.deep_pages import around_page

DEFAULT_PAGE_SIZE = 10
#: Rows up to which a page is simply cut from the first rows of the order.
REACH = 10_000


def _all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds, F.lit(True))


def _given(text: str | None) -> bool:
    return text is not None and text.strip() != ""


def at_least(c: str, minimum, exclude_empty: bool) -> Column:
    """``c >= minimum``; NULL passes unless ``exclude_empty``."""
    test = F.col(c) >= F.lit(minimum)
    return test if exclude_empty else (test | F.col(c).isNull())


def tags_contain(c: str, term: str) -> Column:
    """The term is a substring of the tags joined by ', ' ("fiction" matches "Science Fiction")."""
    return contains_text(F.array_join(F.col(c), ", "), term)


def year_equals(c: str, year: int) -> Column:
    """Calendar year test written as a date range, so it can be pushed to the scan."""
    return F.col(c).between(F.lit(_dt.date(year, 1, 1)), F.lit(_dt.date(year, 12, 31)))


def check_page(page: int, size: int = DEFAULT_PAGE_SIZE) -> None:
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer of at least 1, got {page!r}")
    if not isinstance(size, int) or not 1 <= size <= 100:
        raise ValueError(f"page size must be an integer from 1 to 100, got {size!r}")


def paginate(
    matches: DataFrame,
    columns: list[str],
    page: int = 1,
    size: int = DEFAULT_PAGE_SIZE,
    sort: str | None = None,
    descending: bool = False,
    with_rank: bool = False,
    reach: int = REACH,
) -> DataFrame:
    """Rows ranked (page-1)*size+1 to page*size by the column ``sort``, then by ascending id.

    NULLs are the lowest values. Pages that end beyond ``reach`` rows are first
    narrowed to the range that holds them, by counting.

    Each row carries ``total`` (all matches) and ``page_label``
    '{page} of {ceil(total/size)}'; with ``with_rank`` also its 1-based
    ``rank``. A page past the end is empty.
    """
    check_page(page, size)
    order = [F.col("id").asc()]
    if sort is not None:
        order.insert(0, F.col(sort).desc_nulls_last() if descending else F.col(sort).asc_nulls_first())
    offset = (page - 1) * size
    near, skipped = around_page(matches, sort, descending, offset, size, reach)
    top = near.orderBy(*order).offset(skipped).limit(size)
    total = matches.select(F.count(F.lit(1))).scalar()
    out = top.select(*columns).withColumn("total", total)
    if with_rank:
        # The page holds at most 100 rows, so numbering it in one task is cheap.
        position = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
        out = top.select(*columns, position.cast("bigint").alias("rank")).withColumn("total", total)
    label = F.format_string("%d of %d", F.lit(page), F.ceil(F.col("total") / F.lit(size)).cast("bigint"))
    return out.withColumn("page_label", label)


def browse(table: DataFrame, page: int = 1, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Unfiltered listing page of a catalogue by ascending id, with totals."""
    return paginate(table, ["id", "title"], page, size)


def search_movies(
    movies: DataFrame,
    title: str = "",
    premiere_since: str = "1900-01-01",
    premiere_before: str = "2050-01-01",
    score_ge: float = 0,
    genre_primary: str | None = None,
    genre_secondary: str | None = None,
    country: str | None = None,
    language: str | None = None,
    crew: str | None = None,
    exclude_empty: bool = False,
    page: int = 1,
) -> DataFrame:
    """Search movies; the date range and the score floor always apply.

    Dates are compared as dates, inclusive at both ends. A NULL score passes
    the floor, and a NULL crew passes a crew search, unless ``exclude_empty``.
    """
    since = _dt.date.fromisoformat(_iso(premiere_since))
    before = _dt.date.fromisoformat(_iso(premiere_before))
    preds = [F.col("premiere").between(F.lit(since), F.lit(before)), at_least("score", score_ge, exclude_empty)]
    if _given(title):
        preds.append(contains_text("title", title))
    if _given(crew):
        test = contains_text("crew", crew)
        preds.append(test if exclude_empty else (test | F.col("crew").isNull()))
    for g in (genre_primary, genre_secondary):
        if _given(g):
            preds.append(tags_contain("genres", g))
    if _given(country):
        preds.append(contains_text("country", country))
    if _given(language):
        preds.append(contains_text("orig_lang", language))
    return paginate(movies.where(_all(preds)), ["id", "title", "premiere", "score"], page)


def _iso(text: str) -> str:
    """Validate a yyyy-M-d parameter and pad it to ISO form."""
    parts = text.strip().split("-")
    if len(parts) != 3 or len(parts[0]) != 4 or not all(p.isdigit() and 1 <= len(p) <= 4 for p in parts):
        raise ValueError(f"invalid date {text!r}; use YYYY-MM-DD")
    y, m, d = (int(p) for p in parts)
    return _dt.date(y, m, d).isoformat()


GAME_ORDER_COLUMNS = ["title", "premiere", "price_eur", "reviews_number", "reviews_positive"]


def detailed_floor(label: str) -> list[str]:
    """Detailed review labels at or above a title-cased floor; an unknown floor is an error."""
    floor = " ".join(w.capitalize() for w in label.split())
    if floor not in REVIEW_DETAILED:
        raise ValueError(f"unknown review label {label!r}; expected one of {REVIEW_DETAILED}")
    return REVIEW_DETAILED[REVIEW_DETAILED.index(floor):]


def search_games(
    games: DataFrame,
    title: str | None = None,
    premiere_year: int | None = None,
    developer: str | None = None,
    publisher: str | None = None,
    genres: str | None = None,
    game_type: str | None = None,
    review_overall: str | None = None,
    review_detailed: str | None = None,
    reviews_number: int | None = None,
    reviews_positive: float | None = None,
    exclude_empty: bool = False,
    order_by: str | None = None,
    order_type: str = "ascending",
    page: int = 1,
) -> DataFrame:
    """Search games by text, year, tags, review labels and thresholds, sorted and paged.

    ``exclude_empty`` affects only the thresholds that were given. The
    detailed review is an ordinal floor. Ascending order puts NULLs first,
    descending last; ties are broken by id.
    """
    preds = []
    for c, v in (("title", title), ("developer", developer), ("publisher", publisher), ("review_overall", review_overall)):
        if _given(v):
            preds.append(contains_text(c, v))
    for c, v in (("genres", genres), ("game_type", game_type)):
        if _given(v):
            preds.append(tags_contain(c, v))
    if reviews_number is not None:
        preds.append(at_least("reviews_number", reviews_number, exclude_empty))
    if reviews_positive is not None:
        preds.append(at_least("reviews_positive", reviews_positive, exclude_empty))
    if premiere_year:
        preds.append(year_equals("premiere", premiere_year))
    if review_detailed:
        preds.append(F.col("review_detailed").isin(detailed_floor(review_detailed)))
    if order_type not in ("ascending", "descending"):
        raise ValueError("order_type must be 'ascending' or 'descending'")
    if order_by is not None and order_by not in GAME_ORDER_COLUMNS:
        raise ValueError(f"order_by must be one of {GAME_ORDER_COLUMNS}")
    return paginate(
        games.where(_all(preds)), ["id", "title", "premiere", "reviews_number"], page,
        sort=order_by, descending=order_type == "descending", with_rank=True,
    )


def search_songs(
    songs: DataFrame,
    title: str | None = None,
    artist: str | None = None,
    album_name: str | None = None,
    popularity: int = 0,
    playlist_genre: str | None = None,
    playlist_subgenre: str | None = None,
    page: int = 1,
) -> DataFrame:
    """Search songs by text fields and a popularity floor that NULL always passes."""
    preds = []
    for c, v in (
        ("title", title), ("artist", artist), ("album_name", album_name),
        ("playlist_genre", playlist_genre), ("playlist_subgenre", playlist_subgenre),
    ):
        if _given(v):
            preds.append(contains_text(c, v))
    if popularity:
        preds.append(at_least("song_popularity", popularity, exclude_empty=False))
    return paginate(songs.where(_all(preds)), ["id", "title", "artist", "song_popularity"], page)


def search_books(
    books: DataFrame,
    title: str = "",
    author: str = "",
    genre_primary: str = "",
    genre_secondary: str = "",
    min_rating: float = 0,
    min_votes: int = 0,
    published_year: int | None = None,
    exclude_empty: bool = False,
    page: int = 1,
) -> DataFrame:
    """Search books; both thresholds always apply, so ``exclude_empty`` alone drops NULL ratings or counts."""
    preds = [at_least("avg_rating", min_rating, exclude_empty), at_least("num_ratings", min_votes, exclude_empty)]
    for c, v in (("title", title), ("author", author)):
        if _given(v):
            preds.append(contains_text(c, v))
    for g in (genre_primary, genre_secondary):
        if _given(g):
            preds.append(tags_contain("genres", g))
    if published_year is not None:
        preds.append(year_equals("first_published", published_year))
    return paginate(
        books.where(_all(preds)), ["id", "title", "author", "avg_rating", "num_ratings"], page
    )


def search_assessments(
    assessments: DataFrame,
    username: str | Column,
    category: str | None = None,
    title: str | None = None,
    wishlist: str | None = None,
    priv_rate: str | None = None,
    watchlist: bool | None = None,
    finished: bool | None = None,
    page: int = 1,
) -> DataFrame:
    """A user's own assessments, filtered and paged; admins see only their own too.

    ``created_by`` and ``update_timestamp`` are not output.
    """
    if username is None or (isinstance(username, str) and not username):
        raise ValueError("username is required")
    preds = [F.col("created_by") == (username if isinstance(username, Column) else F.lit(username))]
    if category is not None:
        preds.append(F.col("category") == F.lit(category))
    for c, v in (("db_record", title), ("wishlist", wishlist), ("priv_rate", priv_rate)):
        if _given(v):
            preds.append(contains_text(c, v))
    for c, v in (("watchlist", watchlist), ("finished", finished)):
        if v is not None:
            preds.append(F.col(c) == F.lit(bool(v)))
    cols = ["id", "category", "id_number", "db_record", "finished", "watchlist", "wishlist", "priv_rate"]
    return paginate(assessments.where(_all(preds)), cols, page)


def search_all_titles(union: DataFrame, text: str) -> DataFrame:
    """Records of every catalogue whose title holds ``text`` as a literal substring, ignoring case."""
    if not _given(text):
        raise ValueError("search text must not be empty")
    return union.where(contains_text("title", text)).select("category", "id", "title")


def recase_column(df: DataFrame, key: str, column: str, mode: str | None) -> DataFrame:
    """Re-case one text column by ``mode`` for every row where it is not NULL."""
    return df.where(F.col(column).isNotNull()).select(F.col(key), recase(column, mode).alias("value"))
