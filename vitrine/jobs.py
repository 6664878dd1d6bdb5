"""Job entry points: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, base_dir, **parameters)``. ``base_dir`` holds the
raw feeds (``game_feed``, ``song_feed``, ``movie_feed``, ``book_feed``), the
stored tables (``accounts``, ``assessments``), the change logs and the code
lists, one Parquet folder each. Jobs that produce a new snapshot write it,
with their outcomes, into a fresh folder under the cluster's shared root
(``spark.checkpoint.dir``) and return the outcomes read back from there.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import assessments as links
from vitrine.operators import search
from vitrine.operators.actors import active_actors, attach_actor, distinct_requests, is_admin
from vitrine.operators.catalogue import NATURAL_KEYS, catalogue_union
from vitrine.operators.hierarchy import check_pairs, infer_genre, song_patch_checks
from vitrine.operators.implied_tags import implied_tags as tag_implications
from vitrine.operators.ingest import FEED_OF_TABLE, clean_catalogue, clean_catalogues, dropped_rows, feed_rules
from vitrine.operators.keys import KEY_COLS, find_targets, key_complete, payload_key, stored_keys
from vitrine.operators.lookups import normalize_countries, normalize_languages
from vitrine.operators.recommend import fit_rates, held_out_error, known_rates, recommend
from vitrine.operators.relink import relink, survivors
from vitrine.operators.similar_names import name_of, similar_names
from vitrine.operators.similar_texts import similar_texts
from vitrine.operators.tags import canonical_payload_tags, check_tags
from vitrine.operators.validation import (
    PAYLOAD_OF,
    account_errors,
    category_label,
    date_checks,
    domain_errors,
    has_payload,
    payload_errors,
    prune_patch_fields,
    rate_ok,
    year_or_date_checks,
)
from vitrine.operators.vocabulary import game_choices as game_choice_values
from vitrine.operators.vocabulary import genre_hierarchy, subgenres_of, tag_vocabulary
from vitrine.plans import account_changes as accounts_plan
from vitrine.plans import assessment_changes as assess_plan
from vitrine.plans import catalogue_changes as catalogue_plan
from vitrine.plans.account_replay import replay as replay_accounts
from vitrine.plans.assessment_history import history
from vitrine.plans.assessment_replay import replay as replay_assessments
from vitrine.plans.catalogue_replay import replay as replay_catalogues
from vitrine.plans.initial_load import read_current
from vitrine.plans.journal import Journal
from vitrine.operators.ordinal import number_in_order
from vitrine.sources.parallel import run_all
from vitrine.sources.retained import Retained
from vitrine.sources.sinks import json_lines, new_version_path, write_and_read, write_parquet
from vitrine.sources.tables import read_table
from vitrine.sources.workspace import new_run_dir
from vitrine.streaming.request_log import append_new, ordered_log, read_log

# ---------------------------------------------------------------- catalogue sources


def catalogue(spark: SparkSession, base_dir: str, table: str, catalogue_dir: str | None = None) -> DataFrame:
    """A catalogue: the newest committed version under ``catalogue_dir`` when given (as written by the
    start-up load or continuous ingest), else a lazy clean of its feed in ``base_dir``.

    Reading a stored version lets filters and column pruning reach the Parquet scan.
    """
    if catalogue_dir:
        current = read_current(spark, catalogue_dir, table)
        if current is None:
            raise FileNotFoundError(f"no committed {table} version under {catalogue_dir}")
        return current
    return clean_catalogue(spark, base_dir, table)


def catalogues(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> dict[str, DataFrame]:
    if catalogue_dir:
        return {t: catalogue(spark, base_dir, t, catalogue_dir) for t in ("games", "songs", "movies", "books")}
    return clean_catalogues(spark, base_dir)


def stored_table(spark: SparkSession, base_dir: str, table: str, catalogue_dir: str | None = None) -> DataFrame:
    """Accounts or assessments as the last change batch left them under ``catalogue_dir``, else those in ``base_dir``."""
    current = read_current(spark, catalogue_dir, table) if catalogue_dir else None
    return read_table(spark, base_dir, table) if current is None else current


def next_path(run_dir: str, table: str, catalogue_dir: str | None) -> str:
    """Where a batch writes the next state of a table: a new version under ``catalogue_dir``, or its own folder."""
    return new_version_path(os.path.join(catalogue_dir, table)) if catalogue_dir else os.path.join(run_dir, "next", table)


# ---------------------------------------------------------------- ingest


def _ingest(spark: SparkSession, base_dir: str, table: str, source: str | None) -> DataFrame:
    out = os.path.join(new_run_dir(spark, f"ingest_{table}"), table)
    return write_and_read(spark, clean_catalogue(spark, base_dir, table, source), out)


def ingest_games(spark: SparkSession, base_dir: str, source: str | None = None) -> DataFrame:
    """Clean the games feed into a new games snapshot."""
    return _ingest(spark, base_dir, "games", source)


def ingest_songs(spark: SparkSession, base_dir: str, source: str | None = None) -> DataFrame:
    """Clean the songs feed into a new songs snapshot."""
    return _ingest(spark, base_dir, "songs", source)


def ingest_movies(spark: SparkSession, base_dir: str, source: str | None = None) -> DataFrame:
    """Clean the movies feed into a new movies snapshot."""
    return _ingest(spark, base_dir, "movies", source)


def ingest_books(spark: SparkSession, base_dir: str, source: str | None = None) -> DataFrame:
    """Clean the books feed into a new books snapshot."""
    return _ingest(spark, base_dir, "books", source)


def dropped_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of all four feeds: every row that ingestion leaves out, and why.

    The rows are written with all their feed columns, one folder per feed.
    """
    run_dir = new_run_dir(spark, "dropped_feed_rows")
    written = run_all({
        t: (lambda t=t, f=f: write_and_read(spark, dropped_rows(read_table(spark, base_dir, f), t), os.path.join(run_dir, t)))
        for t, f in FEED_OF_TABLE.items()
    })
    parts = [df.select(F.lit(TABLE_LABEL[t]).alias("category"), "line_no", "reason", "kept_id") for t, df in written.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def stored_catalogues(
    spark: SparkSession, base_dir: str, run_dir: str, tables: tuple[str, ...] = ("games", "songs", "movies", "books")
) -> dict[str, DataFrame]:
    """Build catalogues from their feeds and store them as the batch's start snapshot."""
    plans = {t: df for t, df in clean_catalogues(spark, base_dir).items() if t in tables}
    return run_all(
        {t: (lambda t=t, df=df: write_and_read(spark, df, os.path.join(run_dir, "start", t))) for t, df in plans.items()}
    )


# ---------------------------------------------------------------- catalogue reads


def catalogue_union_job(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    """(category, id, title) of every catalogue row."""
    return catalogue_union(catalogues(spark, base_dir, catalogue_dir))


def browse_catalogue(
    spark: SparkSession, base_dir: str, table: str = "movies", page: int = 1, size: int = 10,
    catalogue_dir: str | None = None,
) -> DataFrame:
    """One unfiltered page of a catalogue by ascending id, with totals."""
    return search.browse(catalogue(spark, base_dir, table, catalogue_dir), page, size)


def search_movies(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None, **params) -> DataFrame:
    return search.search_movies(catalogue(spark, base_dir, "movies", catalogue_dir), **params)


def search_games(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None, **params) -> DataFrame:
    return search.search_games(catalogue(spark, base_dir, "games", catalogue_dir), **params)


def search_songs(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None, **params) -> DataFrame:
    return search.search_songs(catalogue(spark, base_dir, "songs", catalogue_dir), **params)


def search_books(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None, **params) -> DataFrame:
    return search.search_books(catalogue(spark, base_dir, "books", catalogue_dir), **params)


def search_all_titles(spark: SparkSession, base_dir: str, text: str = "al", catalogue_dir: str | None = None) -> DataFrame:
    """Records of all catalogues whose title contains ``text``, ignoring case."""
    return search.search_all_titles(catalogue_union(catalogues(spark, base_dir, catalogue_dir)), text)


def export_listing_json(
    spark: SparkSession, base_dir: str, table: str = "movies", catalogue_dir: str | None = None
) -> DataFrame:
    """Write a catalogue as JSON lines; NULL fields are left out except for movies."""
    cat = catalogue(spark, base_dir, table, catalogue_dir)
    lines = json_lines(cat, "id", keep_nulls=(table == "movies"))
    out = new_run_dir(spark, f"export_{table}")
    lines.select("json").write.text(os.path.join(out, "json"))
    return write_and_read(spark, lines, os.path.join(out, "index"))


def movie_genre_vocabulary(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    return tag_vocabulary(catalogue(spark, base_dir, "movies", catalogue_dir), "genres")


def book_genre_vocabulary(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    return tag_vocabulary(catalogue(spark, base_dir, "books", catalogue_dir), "genres")


def game_choices(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    return game_choice_values(catalogue(spark, base_dir, "games", catalogue_dir))


def song_genre_hierarchy(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    return genre_hierarchy(catalogue(spark, base_dir, "songs", catalogue_dir))


def subgenres_of_genre(
    spark: SparkSession, base_dir: str, genre: str = "pop", catalogue_dir: str | None = None
) -> DataFrame:
    return subgenres_of(catalogue(spark, base_dir, "songs", catalogue_dir), genre)


def recase_text(spark: SparkSession, base_dir: str, mode: str | None = None) -> DataFrame:
    """Re-case the games feed's developer column by ``mode``."""
    feed = read_table(spark, base_dir, "game_feed")
    return search.recase_column(feed, "line_no", "developer", mode)


def catalogue_key_audit(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    """Groups of catalogue rows sharing a stripped, case-folded natural key (songs also a song_id)."""
    cats = catalogues(spark, base_dir, catalogue_dir)
    parts = []
    for table in ("movies", "games", "songs", "books"):
        n = len(NATURAL_KEYS[table])
        keyed = stored_keys(cats[table], table)
        text = F.concat_ws("|", *[F.col(k) for k in KEY_COLS[:n]])
        parts.append(keyed.select(F.lit(TABLE_LABEL[table]).alias("category"), *KEY_COLS, text.alias("key_text"), "id"))
    songs = cats["songs"].where(F.col("song_id").isNotNull())
    song_key = F.concat(F.lit("song_id:"), "song_id")
    no_parts = [F.lit(None).cast("string").alias(k) for k in KEY_COLS[1:]]
    parts.append(songs.select(F.lit("Songs").alias("category"), song_key.alias("k0"), *no_parts, song_key.alias("key_text"), "id"))
    allk = parts[0]
    for p in parts[1:]:
        allk = allk.unionByName(p)
    # Grouped by the parts: joined texts of different keys can be equal when a part holds the separator.
    groups = allk.groupBy("category", *KEY_COLS, "key_text").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return groups.where(F.size("ids") >= 2).drop(*KEY_COLS)


def probable_duplicates(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    """Pairs of records of one category whose names are at least 80 % alike, for an admin to merge or delete."""
    run_dir = new_run_dir(spark, "probable_duplicates")
    parts = []
    for table, cat in catalogues(spark, base_dir, catalogue_dir).items():
        premiere = F.date_format("premiere", "yyyy-MM-dd") if table in ("movies", "games") else F.lit("")
        parts.append(cat.select(F.concat_ws("|", F.lit(TABLE_LABEL[table]), premiere).alias("block"), "id", name_of(table).alias("name")))
    names = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    found = similar_names(names, run_dir).withColumn("category", F.substring_index("block", "|", 1))
    return write_and_read(spark, found.select("category", "id_a", "id_b", "similarity"), os.path.join(run_dir, "pairs"))


def similar_records(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    """For each movie and book, the ten others described most alike, so that unrated records can be suggested too."""
    run_dir = new_run_dir(spark, "similar_records")
    texts = [
        catalogue(spark, base_dir, t, catalogue_dir).select(F.lit(TABLE_LABEL[t]).alias("category"), "id", F.col(text).alias("text"))
        for t, text in (("movies", "overview"), ("books", "description"))
    ]
    found = similar_texts(texts[0].unionByName(texts[1]), os.path.join(run_dir, "steps"))
    return write_and_read(spark, found, os.path.join(run_dir, "similar"))


def implied_tags(
    spark: SparkSession, base_dir: str, least: int = 3, least_share: float = 0.01, catalogue_dir: str | None = None
) -> DataFrame:
    """Which genre tags of movies, games and books imply others."""
    parts = [
        tag_implications(catalogue(spark, base_dir, t, catalogue_dir), "genres", least, least_share).select(F.lit(TABLE_LABEL[t]).alias("category"), "*")
        for t in ("movies", "games", "books")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


TABLE_LABEL = {"movies": "Movies", "games": "Games", "songs": "Songs", "books": "Books"}


# ---------------------------------------------------------------- change-log checks


def _catalogue_requests(spark: SparkSession, base_dir: str, log: str = "catalogue_changes") -> DataFrame:
    return distinct_requests(read_table(spark, base_dir, log))


def active_actors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_actors(read_table(spark, base_dir, "catalogue_changes"), read_table(spark, base_dir, "accounts"))


def validate_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return date_checks(_catalogue_requests(spark, base_dir))


def validate_year_or_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return year_or_date_checks(_catalogue_requests(spark, base_dir))


def validate_catalogue_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    reqs = _catalogue_requests(spark, base_dir).where(F.col("action").isin("insert", "patch") & has_payload())
    return payload_errors(reqs).select("seq", (F.size("bad") == 0).alias("ok"), "bad")


def prune_patches(spark: SparkSession, base_dir: str) -> DataFrame:
    reqs = _catalogue_requests(spark, base_dir).where(F.col("action") == "patch")
    return prune_patch_fields(reqs).select("seq", "fields", "empty_patch")


def canonical_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return canonical_payload_tags(_catalogue_requests(spark, base_dir))


def check_tags_job(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    return check_tags(_catalogue_requests(spark, base_dir), catalogues(spark, base_dir, catalogue_dir))


def _song_inserts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _catalogue_requests(spark, base_dir).where(
        (F.col("category") == "songs") & (F.col("action") == "insert") & F.col("song").isNotNull()
    )


def infer_song_genre(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    songs = catalogue(spark, base_dir, "songs", catalogue_dir)
    reqs = _song_inserts(spark, base_dir)
    return infer_genre(reqs, songs, F.col("song.playlist_genre"), F.col("song.playlist_subgenre")).select("seq", "genre")


def check_song_hierarchy(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    songs = catalogue(spark, base_dir, "songs", catalogue_dir)
    checked = check_pairs(_song_inserts(spark, base_dir), songs, F.col("song.playlist_genre"), F.col("song.playlist_subgenre"))
    return checked.select("seq", F.col("hier_ok").alias("ok"), F.col("hier_reason").alias("reason"))


def validate_hierarchy_patch(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    """Song patches checked against their target's old genre and subgenre."""
    return song_patch_checks(_catalogue_requests(spark, base_dir), catalogue(spark, base_dir, "songs", catalogue_dir))


def normalize_countries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    reqs = _catalogue_requests(spark, base_dir).where(F.col("movie.country").isNotNull())
    out = normalize_countries(reqs, "movie.country", read_table(spark, base_dir, "countries"), "country")
    return out.select("seq", "country", F.col("country_ok").alias("ok"))


def normalize_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    reqs = _catalogue_requests(spark, base_dir).where(F.col("movie.orig_lang").isNotNull())
    out = normalize_languages(reqs, "movie.orig_lang", read_table(spark, base_dir, "languages"), "language")
    return out.select("seq", "language", F.col("language_ok").alias("ok"))


def key_conflicts(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    """Inserts whose natural key is stored ('table') or held by a lower-seq insert ('batch')."""
    reqs = _catalogue_requests(spark, base_dir).where((F.col("action") == "insert") & has_payload())
    cats = catalogues(spark, base_dir, catalogue_dir)
    parts = []
    for table, p in PAYLOAD_OF.items():
        scoped = reqs.where(F.col("category") == table).select("seq", "category", *payload_key(table, p))
        stored = stored_keys(cats[table], table).select(*KEY_COLS).distinct().withColumn("_stored", F.lit(True))
        parts.append(scoped.join(stored, KEY_COLS, "left"))
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    complete = allr.where(key_complete())
    firsts = complete.groupBy("category", *KEY_COLS).agg(F.min("seq").alias("_first"))
    out = allr.join(firsts, ["category", *KEY_COLS], "left")
    conflict = (
        F.when(~key_complete(), F.lit(None).cast("string"))
        .when(F.col("_stored").isNotNull(), F.lit("table"))
        .when(F.col("seq") > F.col("_first"), F.lit("batch"))
    )
    return out.select("seq", conflict.alias("conflict"))


def authorize_changes(
    spark: SparkSession, base_dir: str, catalogue_dir: str | None = None, log: str = "catalogue_edits"
) -> DataFrame:
    """Patches and deletes that find their target: may the actor change it?"""
    reqs = attach_actor(
        _catalogue_requests(spark, base_dir, log).where(F.col("action").isin("patch", "delete")),
        stored_table(spark, base_dir, "accounts", catalogue_dir),
        active_only=False,
    )
    cats = catalogues(spark, base_dir, catalogue_dir)
    parts = []
    for table in PAYLOAD_OF:
        found = find_targets(reqs.where(F.col("category") == table), cats[table], table).where(
            F.col("target_id").isNotNull()
        )
        allowed = is_admin() | F.coalesce(F.col("actor") == F.col("target_author"), F.lit(False))
        parts.append(found.select("seq", "target_id", allowed.alias("allowed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- catalogue batches


def _catalogue_context(
    spark: SparkSession, base_dir: str, run_dir: str, tables: tuple[str, ...], catalogue_dir: str | None = None
) -> catalogue_plan.CatalogueContext:
    start = (
        {t: catalogue(spark, base_dir, t, catalogue_dir) for t in tables}
        if catalogue_dir
        else stored_catalogues(spark, base_dir, run_dir, tables)
    )
    return catalogue_plan.CatalogueContext(
        start,
        stored_table(spark, base_dir, "accounts", catalogue_dir),
        read_table(spark, base_dir, "countries"),
        read_table(spark, base_dir, "languages"),
    )


def run_catalogue_batch(
    spark: SparkSession, base_dir: str, job: str, actions: tuple[str, ...], tables: tuple[str, ...],
    catalogue_dir: str | None = None, log: str = "catalogue_changes",
) -> DataFrame:
    """Apply a catalogue change log; write next snapshots and outcomes; return the outcomes.

    With ``catalogue_dir`` a batch starts from the newest versions there and
    publishes the next ones, so batches build on each other; patches that one
    batch defers are taken up by the next. Without it the feeds are the start.
    """
    run_dir = new_run_dir(spark, job)
    changes = read_table(spark, base_dir, log)
    waiting = read_current(spark, catalogue_dir, log) if catalogue_dir else None
    if waiting is not None:
        changes = changes.unionByName(waiting)
    ctx = _catalogue_context(spark, base_dir, run_dir, tables, catalogue_dir)
    with ctx.retained:
        batch = catalogue_plan.apply_batch(changes, ctx, actions, tables)
        writes = {t: (lambda t=t: write_parquet(batch.snapshots[t], next_path(run_dir, t, catalogue_dir))) for t in tables}
        writes["outcomes"] = lambda: write_and_read(spark, batch.outcomes, os.path.join(run_dir, "outcomes"))
        outcomes = run_all(writes, max_workers=5)["outcomes"]
    if catalogue_dir:
        deferred = outcomes.where("reason = 'deferred'").select("seq")
        write_parquet(changes.join(deferred, "seq", "left_semi"), next_path(run_dir, log, catalogue_dir))
    return outcomes


def _inserts(spark: SparkSession, base_dir: str, table: str, catalogue_dir: str | None) -> DataFrame:
    out = run_catalogue_batch(spark, base_dir, f"insert_{table}", ("insert",), (table,), catalogue_dir)
    return out.select("seq", "status", "reason")


def insert_movies(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    return _inserts(spark, base_dir, "movies", catalogue_dir)


def insert_games(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    return _inserts(spark, base_dir, "games", catalogue_dir)


def insert_songs(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    return _inserts(spark, base_dir, "songs", catalogue_dir)


def insert_books(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    return _inserts(spark, base_dir, "books", catalogue_dir)


def patch_catalogue_records(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    out = run_catalogue_batch(spark, base_dir, "patch_catalogue", ("patch",), tuple(catalogue_plan.TABLES), catalogue_dir)
    return out.select("seq", "category", "status", "reason", "target_id")


def delete_catalogue_records(
    spark: SparkSession, base_dir: str, catalogue_dir: str | None = None, log: str = "catalogue_edits"
) -> DataFrame:
    """Apply the deletes of a log; its other requests are left alone."""
    out = run_catalogue_batch(spark, base_dir, "delete_catalogue", ("delete",), tuple(catalogue_plan.TABLES), catalogue_dir, log)
    return out.select("seq", "status", "reason", "target_id")


def apply_catalogue_changes(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    return run_catalogue_batch(
        spark, base_dir, "apply_catalogue", ("insert", "patch", "delete"), tuple(catalogue_plan.TABLES), catalogue_dir
    )


def replay_catalogue_changes(
    spark: SparkSession, base_dir: str, catalogue_dir: str | None = None, log: str = "catalogue_changes"
) -> DataFrame:
    """Final catalogues after applying every request of a log one at a time in seq order.

    One row per record: its place, title, author, who changed it last, and the
    last request that inserted or patched it. Whole tables and outcomes are written.
    """
    run_dir = new_run_dir(spark, "replay_catalogues")
    tables = tuple(catalogue_plan.TABLES)
    start = (
        {t: catalogue(spark, base_dir, t, catalogue_dir) for t in tables} if catalogue_dir else stored_catalogues(spark, base_dir, run_dir)
    )
    result = replay_catalogues(
        read_table(spark, base_dir, log), start, stored_table(spark, base_dir, "accounts", catalogue_dir),
        read_table(spark, base_dir, "countries"), read_table(spark, base_dir, "languages"), os.path.join(run_dir, "work"),
    )
    write_parquet(result.outcomes, os.path.join(run_dir, "outcomes"))
    final = run_all({t: (lambda t=t: write_and_read(spark, result.tables[t], os.path.join(run_dir, "final", t))) for t in tables})
    run_all({t: (lambda t=t: write_parquet(final[t].drop("last_seq"), next_path(run_dir, t, catalogue_dir))) for t in tables})
    parts = [final[t].select(F.lit(TABLE_LABEL[t]).alias("category"), "id", "title", "created_by", "updated_by", "last_seq") for t in tables]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


# ---------------------------------------------------------------- assessments


def _assessment_context(
    spark: SparkSession, base_dir: str, run_dir: str, catalogue_dir: str | None = None
) -> assess_plan.AssessmentContext:
    """Stored assessments and accounts, and the records of the four catalogues stored as one union."""
    union = catalogue_union(catalogues(spark, base_dir, catalogue_dir))
    records = write_and_read(spark, union, os.path.join(run_dir, "start", "records"))
    return assess_plan.AssessmentContext(
        stored_table(spark, base_dir, "assessments", catalogue_dir),
        stored_table(spark, base_dir, "accounts", catalogue_dir),
        {"union": records},
    )


def run_assessment_batch(
    spark: SparkSession, base_dir: str, job: str, actions: tuple[str, ...], batch_time: datetime | None = None,
    catalogue_dir: str | None = None,
) -> DataFrame:
    """Apply an assessment change log. Changed rows are stamped with ``batch_time``, by default the latest arrival.

    With ``catalogue_dir`` the batch builds on the newest versions there and publishes the next assessments.
    """
    run_dir = new_run_dir(spark, job)
    ctx = _assessment_context(spark, base_dir, run_dir, catalogue_dir)
    ctx.batch_time = F.lit(batch_time) if batch_time else None
    with ctx.retained:
        batch = assess_plan.apply_batch(read_table(spark, base_dir, "assessment_changes"), ctx, actions)
        outcomes = write_and_read(spark, batch.outcomes, os.path.join(run_dir, "outcomes"))
        write_parquet(batch.snapshot, next_path(run_dir, "assessments", catalogue_dir))
    return outcomes


def insert_assessments(
    spark: SparkSession, base_dir: str, batch_time: datetime | None = None, catalogue_dir: str | None = None
) -> DataFrame:
    return run_assessment_batch(spark, base_dir, "insert_assessments", ("insert",), batch_time, catalogue_dir).select("seq", "status", "reason")


def patch_assessments(
    spark: SparkSession, base_dir: str, batch_time: datetime | None = None, catalogue_dir: str | None = None
) -> DataFrame:
    return run_assessment_batch(spark, base_dir, "patch_assessments", ("patch",), batch_time, catalogue_dir).select("seq", "status", "reason")


def delete_assessments(
    spark: SparkSession, base_dir: str, batch_time: datetime | None = None, catalogue_dir: str | None = None
) -> DataFrame:
    return run_assessment_batch(spark, base_dir, "delete_assessments", ("delete",), batch_time, catalogue_dir).select("seq", "status", "reason")


def apply_assessment_changes(
    spark: SparkSession, base_dir: str, batch_time: datetime | None = None, catalogue_dir: str | None = None
) -> DataFrame:
    return run_assessment_batch(spark, base_dir, "apply_assessments", ("insert", "patch", "delete"), batch_time, catalogue_dir)


def change_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per (action, reason) when inserts, patches and deletes are each decided on the start snapshot."""
    run_dir = new_run_dir(spark, "change_outcome_counts")
    ctx = _assessment_context(spark, base_dir, run_dir)
    with ctx.retained:
        return write_and_read(spark, _outcome_counts(spark, base_dir, ctx), os.path.join(run_dir, "counts"))


def _outcome_counts(spark: SparkSession, base_dir: str, ctx: assess_plan.AssessmentContext) -> DataFrame:
    reqs = ctx.retained.keep(assess_plan.prepare(read_table(spark, base_dir, "assessment_changes"), ctx))
    ins, _ = assess_plan.plan_inserts(reqs, ctx)
    pat, _ = assess_plan.plan_patches(reqs, ctx)
    dele = assess_plan.plan_deletes(reqs, ctx)
    outcomes = ins.unionByName(pat).unionByName(dele)
    # Requests with an action outside the three are counted under their own action.
    other = reqs.where(~F.col("action").isin("insert", "patch", "delete")).select(
        "seq", "action", F.lit("rejected").alias("status"), F.lit("invalid_field").alias("reason"),
        F.lit(None).cast("bigint").alias("id"),
    )
    return assess_plan.outcome_counts(outcomes.unionByName(other))


def recommend_records(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    """Ten records for each user who has rated any: those not yet assessed with the highest expected rate.

    The error on held-out rates is written beside the recommendations.
    """
    run_dir = new_run_dir(spark, "recommend_records")
    assessed = read_table(spark, base_dir, "assessments")
    rates = write_and_read(spark, known_rates(assessed), os.path.join(run_dir, "rates"))
    write_parquet(held_out_error(rates), os.path.join(run_dir, "quality"))
    records = catalogue_union(catalogues(spark, base_dir, catalogue_dir))
    return write_and_read(spark, recommend(assessed, records, fit_rates(rates)), os.path.join(run_dir, "recommendations"))


def replay_assessment_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final assessments table after applying every request one at a time in seq order."""
    run_dir = new_run_dir(spark, "replay_assessments")
    ctx = _assessment_context(spark, base_dir, run_dir)
    with ctx.retained:
        result = replay_assessments(read_table(spark, base_dir, "assessment_changes"), ctx)
        write_parquet(result.outcomes, os.path.join(run_dir, "outcomes"))
        return write_and_read(spark, result.table, os.path.join(run_dir, "next", "assessments"))


def assessment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of each assessment, with the requests that began and ended it."""
    run_dir = new_run_dir(spark, "assessment_history")
    ctx = _assessment_context(spark, base_dir, run_dir)
    states = history(read_table(spark, base_dir, "assessment_changes"), ctx, os.path.join(run_dir, "steps"))
    return write_and_read(spark, states, os.path.join(run_dir, "history"))


def dedupe_change_requests(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """The assessment change log without retried copies, with positions and late-arrival flags.

    New requests are added to the log in ``log_dir``, which remembers the seqs
    of earlier runs; by default a fresh log is begun.
    """
    log_dir = log_dir or os.path.join(new_run_dir(spark, "request_log"), "log")
    changes = read_table(spark, base_dir, "assessment_changes")
    append_new(spark, changes, log_dir)
    return ordered_log(read_log(spark, log_dir, changes.schema))


def validate_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    reqs = distinct_requests(read_table(spark, base_dir, "assessment_changes"))
    cat = category_label("category")
    return reqs.select("seq", cat.alias("category"), domain_errors(cat).alias("bad"))


def validate_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    reqs = distinct_requests(read_table(spark, base_dir, "assessment_changes"))
    cat = category_label("category")
    scoped = reqs.where(F.col("official_rate").isNotNull() & cat.isNotNull())
    return scoped.select("seq", cat.alias("category"), rate_ok(cat, F.col("official_rate")).alias("ok"))


def _assessment_links(
    spark: SparkSession, base_dir: str, catalogue_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "assessments"), catalogue_union(catalogues(spark, base_dir, catalogue_dir))


def resolve_assessment_titles(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    return links.resolve_titles(*_assessment_links(spark, base_dir, catalogue_dir))


def orphan_assessments(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    return links.orphans(*_assessment_links(spark, base_dir, catalogue_dir)).select(
        "id", "category", "id_number", "created_by"
    )


def refresh_assessment_titles(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    """Write assessments with current titles in db_record; return (id, db_record, changed)."""
    run_dir = new_run_dir(spark, "refresh_titles")
    refreshed = links.refreshed(*_assessment_links(spark, base_dir, catalogue_dir))
    fresh = write_and_read(spark, refreshed, os.path.join(run_dir, "stage"))
    write_parquet(fresh.drop("changed"), os.path.join(run_dir, "next", "assessments"))
    return fresh.select("id", "db_record", "changed")


def purge_orphan_assessments(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    """Write assessments without orphans; return kept and removed counts per category."""
    assessments, union = _assessment_links(spark, base_dir, catalogue_dir)
    run_dir = new_run_dir(spark, "purge_orphans")
    marked = assessments.join(
        links.orphans(assessments, union).select("id").withColumn("_orphan", F.lit(True)), "id", "left"
    )
    marked = write_and_read(spark, marked, os.path.join(run_dir, "stage"))
    write_parquet(marked.where(F.col("_orphan").isNull()).drop("_orphan"), os.path.join(run_dir, "next", "assessments"))
    return marked.groupBy("category").agg(
        F.count_if(F.col("_orphan").isNull()).cast("bigint").alias("kept"),
        F.count_if(F.col("_orphan").isNotNull()).cast("bigint").alias("removed"),
    )


def relink_orphan_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give assessments of dropped duplicates to the surviving record; write the next assessments and return each outcome."""
    run_dir = new_run_dir(spark, "relink_orphans")
    moves = [
        survivors(dropped_rows(read_table(spark, base_dir, feed), t), len(feed_rules(t).keys)).select(F.lit(TABLE_LABEL[t]).alias("category"), "*")
        for t, feed in FEED_OF_TABLE.items()
    ]
    assessments, records = _assessment_links(spark, base_dir)
    records = write_and_read(spark, records, os.path.join(run_dir, "records"))
    moved = relink(assessments, records, moves[0].unionByName(moves[1]).unionByName(moves[2]).unionByName(moves[3]))
    done = write_and_read(spark, moved, os.path.join(run_dir, "stage"))
    write_parquet(done.drop("outcome"), os.path.join(run_dir, "next", "assessments"))
    return done.select("id", "category", "id_number", "db_record", "created_by", "outcome")


def hot_record_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.hot_records(read_table(spark, base_dir, "assessments"))


def user_library(spark: SparkSession, base_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    assessments, union = _assessment_links(spark, base_dir, catalogue_dir)
    return links.user_library(assessments, read_table(spark, base_dir, "accounts"), union)


def approx_users_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.approx_users(read_table(spark, base_dir, "assessments"))


def search_assessments(spark: SparkSession, base_dir: str, username: str | None = None, **params) -> DataFrame:
    """A user's own assessments, filtered and paged. Without ``username``, the author of the lowest id."""
    assessments = read_table(spark, base_dir, "assessments")
    if username is None:
        # A scalar subquery: the author of the lowest assessment id.
        username = assessments.orderBy("id").select("created_by").limit(1).scalar()
    return search.search_assessments(assessments, username, **params)


# ---------------------------------------------------------------- accounts


def _run_accounts(
    spark: SparkSession, base_dir: str, job: str, which: str, batch_time: datetime | None, catalogue_dir: str | None
) -> DataFrame:
    """Apply an account change log; ``batch_time`` and ``catalogue_dir`` are those of ``run_assessment_batch``."""
    run_dir = new_run_dir(spark, job)
    changes = read_table(spark, base_dir, "account_changes")
    accounts = stored_table(spark, base_dir, "accounts", catalogue_dir)
    when = F.lit(batch_time) if batch_time else None
    with Retained() as retained:
        if which == "register":
            out, rows = accounts_plan.plan_registrations(changes, accounts, when, retained)
            snap = accounts.unionByName(rows)
        elif which == "patch":
            out, rows = accounts_plan.plan_profile_patches(changes, accounts, when, retained)
            snap = accounts.join(rows.select("id"), "id", "left_anti").unionByName(rows)
        elif which == "delete":
            out = accounts_plan.plan_deletions(changes, accounts, retained)
            snap = accounts.join(out.where(F.col("status") == "accepted").select("id"), "id", "left_anti")
        else:
            batch = accounts_plan.apply_batch(changes, accounts, when, retained)
            out, snap = batch.outcomes, batch.snapshot
        outcomes = write_and_read(spark, out, os.path.join(run_dir, "outcomes"))
        write_parquet(snap, next_path(run_dir, "accounts", catalogue_dir))
    return outcomes


def import_accounts(
    spark: SparkSession, base_dir: str, batch_time: datetime | None = None, catalogue_dir: str | None = None
) -> DataFrame:
    return _run_accounts(spark, base_dir, "import_accounts", "register", batch_time, catalogue_dir).select("seq", "status", "reason")


def patch_accounts(
    spark: SparkSession, base_dir: str, batch_time: datetime | None = None, catalogue_dir: str | None = None
) -> DataFrame:
    return _run_accounts(spark, base_dir, "patch_accounts", "patch", batch_time, catalogue_dir).select("seq", "status", "reason")


def delete_accounts(
    spark: SparkSession, base_dir: str, batch_time: datetime | None = None, catalogue_dir: str | None = None
) -> DataFrame:
    out = _run_accounts(spark, base_dir, "delete_accounts", "delete", batch_time, catalogue_dir)
    return out.select("seq", "status", "reason", F.col("id").alias("removed_id"))


def apply_account_changes(
    spark: SparkSession, base_dir: str, batch_time: datetime | None = None, catalogue_dir: str | None = None
) -> DataFrame:
    return _run_accounts(spark, base_dir, "apply_accounts", "all", batch_time, catalogue_dir)


def replay_account_changes(
    spark: SparkSession, base_dir: str, batch_time: datetime = datetime(2027, 1, 1), catalogue_dir: str | None = None
) -> DataFrame:
    """Final accounts after applying every request one at a time in seq order, without their password hashes."""
    run_dir = new_run_dir(spark, "replay_accounts")
    accounts = stored_table(spark, base_dir, "accounts", catalogue_dir)
    when = F.lit(batch_time.isoformat(sep=" ")).cast("timestamp_ntz")
    result = replay_accounts(read_table(spark, base_dir, "account_changes"), accounts, when, os.path.join(run_dir, "work"))
    write_parquet(result.outcomes, os.path.join(run_dir, "outcomes"))
    final = write_and_read(spark, result.table, os.path.join(run_dir, "final"))
    write_parquet(final.drop("last_seq"), next_path(run_dir, "accounts", catalogue_dir))
    return final.drop("hashed_password", "is_active")


def validate_account_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    reqs = distinct_requests(read_table(spark, base_dir, "account_changes")).where(F.col("action") == "register")
    bad = account_errors()
    return reqs.select("seq", (F.size(bad) == 0).alias("ok"), bad.alias("bad"))


def lookup_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    return accounts_plan.lookup_accounts(requests, accounts)



def initial_load(spark: SparkSession, base_dir: str, catalogue_root: str | None = None) -> DataFrame:
    """Load each catalogue that is missing or empty under ``catalogue_root`` (default: a fresh folder)."""
    from vitrine.plans.initial_load import initial_load as load

    root = catalogue_root or new_run_dir(spark, "catalogues")
    return load(spark, base_dir, root)


# ---------------------------------------------------------------- everything


def apply_all_change_logs(
    spark: SparkSession, base_dir: str, state_dir: str | None = None, batch_time: datetime = datetime(2027, 1, 1)
) -> DataFrame:
    """Bring the service up to date from the feeds and the logs of accounts, catalogues and assessments.

    Each log is replayed one request at a time in seq order, on the tables that
    the stage before committed, so that an account may rate what an earlier
    request put into a catalogue. With ``state_dir`` a stopped run can be started
    again and goes on after its last finished stage. Every stage keeps its
    outcomes, refused requests with their reasons.

    Returns one row per assessment: ``db_record`` is the title stored with it,
    ``title`` the record's present one (NULL if the record is gone) and
    ``last_seq`` the last request that inserted or patched it.
    """
    journal, read = Journal(spark, state_dir or new_run_dir(spark, "all_changes")), lambda table: read_table(spark, base_dir, table)
    loaded = journal.stage("load", lambda work: clean_catalogues(spark, base_dir))

    def accounts_stage(work: str) -> dict[str, DataFrame]:
        when = F.lit(batch_time.isoformat(sep=" ")).cast("timestamp_ntz")
        result = replay_accounts(read("account_changes"), read("accounts"), when, work)
        return {"accounts": result.table.drop("last_seq"), "outcomes": result.outcomes}

    accounts = journal.stage("accounts", accounts_stage)["accounts"]

    def catalogues_stage(work: str) -> dict[str, DataFrame]:
        result = replay_catalogues(read("catalogue_edits"), loaded, accounts, read("countries"), read("languages"), work)
        return {t: table.drop("last_seq") for t, table in result.tables.items()} | {"outcomes": result.outcomes}

    edited = journal.stage("catalogues", catalogues_stage)
    records = catalogue_union({t: edited[t] for t in loaded})

    def assessments_stage(work: str) -> dict[str, DataFrame]:
        stored = read("assessments")
        union = write_and_read(spark, records, os.path.join(work, "records"))
        ctx = assess_plan.AssessmentContext(stored, accounts, {"union": union})
        with ctx.retained:
            result = replay_assessments(read("assessment_changes"), ctx)
            outcomes = write_and_read(spark, result.outcomes, os.path.join(work, "outcomes"))
            final = write_and_read(spark, result.stamped, os.path.join(work, "final"))
        # The replay numbers new rows by their seq; here they follow the highest id without gaps.
        start = F.coalesce(stored.select(F.max("id")).scalar(), F.lit(-1)) + F.lit(1)
        inserts = outcomes.where("action = 'insert' AND status = 'accepted'").select("seq")
        ids = number_in_order(inserts, "seq", "new_id", start).select((start + F.col("seq")).alias("id"), "new_id")
        numbered = final.join(ids, "id", "left").withColumn("id", F.coalesce("new_id", "id")).drop("new_id")
        return {"assessments": numbered, "outcomes": outcomes}

    final = journal.stage("assessments", assessments_stage)["assessments"]
    return links.with_current_title(final, records).select("id", "category", "id_number", "created_by", "db_record", "title", "last_seq")
