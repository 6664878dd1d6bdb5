"""Catalogue change batches: inserts, patches and deletes for the four catalogues.

A change log row carries ``seq`` (a total order), the actor, the category,
the action, the target key (``key_*`` columns) and a payload struct named
after the category. Every distinct request gets one outcome: ``accepted``,
or ``rejected`` with the first failing reason among

    unknown_actor, invalid_field, not_found, forbidden, empty_patch,
    invalid_value, duplicate_key, deferred

Keys and vocabularies are read from the snapshot at the start of the batch.
Inserts and renames compete for keys, and among valid ones the lowest seq
wins; one patch per target is applied (the lowest valid seq, later ones are
``deferred``); several
deletes of one target remove it once and later ones are ``not_found``.
Bad rows never raise. The next snapshot of each catalogue is computed with
joins and written to a new folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_ymd
from vitrine.functions.text import canonical_tags, fold, strip
from vitrine.operators.actors import attach_actor, distinct_requests, is_admin
from vitrine.operators.catalogue import NATURAL_KEYS
from vitrine.operators.hierarchy import check_pairs, check_patch_hierarchy, infer_genre
from vitrine.operators.keys import KEY_COLS, find_targets, first_claims, payload_key, rows_with_keys, stored_keys
from vitrine.operators.lookups import country_aliases, language_aliases, normalize_codes
from vitrine.operators.ordinal import number_in_order
from vitrine.operators.tags import unknown_tags, vocabularies
from vitrine.operators.validation import PAYLOAD_OF, bad_date, blanks_required_text, field_errors, prune_patch_fields
from vitrine.sources.parallel import run_all
from vitrine.sources.retained import Retained
from vitrine.sources.schemas import CATALOGUE_SCHEMAS
from vitrine.sources.workspace import ensure_checkpoint_dir

TABLES = ["movies", "games", "songs", "books"]

TAG_FIELDS = {"movies": ["genres"], "games": ["genres", "game_type"], "songs": [], "books": ["genres"]}

OUTCOME_COLUMNS = ["seq", "category", "action", "status", "reason", "target_id"]


@dataclass
class CatalogueContext:
    """The start-of-batch state every check reads."""

    catalogues: dict[str, DataFrame]
    accounts: DataFrame
    countries: DataFrame
    languages: DataFrame
    vocab: dict = field(default=None)
    retained: Retained = field(default_factory=Retained)

    def __post_init__(self):
        if self.vocab is None:
            # Small tables read by every insert and patch plan: computed once per batch.
            self.vocab = {k: self.retained.keep(v) for k, v in vocabularies(self.catalogues).items()}


@dataclass
class CatalogueBatch:
    outcomes: DataFrame
    snapshots: dict[str, DataFrame]


def prepare(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct requests with the actor's ``role`` and ``known`` flag attached."""
    return attach_actor(distinct_requests(changes), accounts)


def payload_values(table: str, mode: str) -> dict[str, Column]:
    """Normalised values a payload sets, per catalogue column (NULL where not set).

    ``mode`` is 'insert' or 'patch'; they differ only for song genres, which
    come from genre inference on insert and from the hierarchy check on patch.
    """
    p = PAYLOAD_OF[table]

    def c(name: str) -> Column:
        return F.col(f"{p}.{name}")

    def text(name: str) -> Column:
        return strip(c(name))

    if table == "movies":
        return {
            "title": text("title"), "premiere": parse_ymd(c("premiere")), "score": c("score"),
            "genres": canonical_tags(c("genres")), "overview": text("overview"), "crew": text("crew"),
            "orig_title": text("orig_title"), "orig_lang": F.col("_language"), "budget": c("budget"),
            "revenue": c("revenue"), "country": F.col("_country"),
        }
    if table == "games":
        return {
            "title": text("title"), "premiere": parse_ymd(c("premiere")), "developer": text("developer"),
            "publisher": text("publisher"), "genres": canonical_tags(c("genres")),
            "game_type": canonical_tags(c("game_type")), "price_eur": c("price_eur"),
            "price_discounted_eur": c("price_discounted_eur"), "review_overall": c("review_overall"),
            "review_detailed": c("review_detailed"), "reviews_number": c("reviews_number"),
            "reviews_positive": c("reviews_positive"),
        }
    if table == "songs":
        genre = F.col("_genre") if mode == "insert" else F.col("new_genre")
        sub = fold(c("playlist_subgenre")) if mode == "insert" else F.col("new_subgenre")
        return {
            "song_id": text("song_id"), "title": text("title"), "artist": text("artist"),
            "song_popularity": c("song_popularity"), "album_id": text("album_id"),
            "album_name": text("album_name"), "album_premiere": text("album_premiere"),
            "playlist_name": text("playlist_name"), "playlist_genre": genre, "playlist_subgenre": sub,
            "duration_ms": c("duration_ms"),
        }
    return {
        "title": text("title"), "author": text("author"), "description": text("description"),
        "genres": canonical_tags(c("genres")), "avg_rating": c("avg_rating"), "num_ratings": c("num_ratings"),
        "first_published": parse_ymd(c("first_published")),
    }


def _with_value_checks(df: DataFrame, table: str, ctx: CatalogueContext, mode: str) -> DataFrame:
    """Attach ``_invalid_value``: unknown tags, countries, languages or song hierarchy."""
    p = PAYLOAD_OF[table]
    bad = F.lit(False)
    if TAG_FIELDS[table]:
        fields = TAG_FIELDS[table]
        unknown = unknown_tags(df.select("seq", p), p, fields, {f: ctx.vocab[(table, f)] for f in fields})
        df = df.join(unknown, "seq", "left")
        bad = bad | F.col("unknown").isNotNull()
    if table == "movies":
        df = normalize_codes(df, F.col("movie.country"), country_aliases(ctx.countries), "_country")
        df = normalize_codes(df, F.col("movie.orig_lang"), language_aliases(ctx.languages), "_language")
        bad = bad | ~F.col("_country_ok") | ~F.col("_language_ok")
    if table == "songs":
        songs = ctx.catalogues["songs"]
        if mode == "insert":
            df = infer_genre(df, songs, F.col("song.playlist_genre"), F.col("song.playlist_subgenre"), "_genre")
            df = check_pairs(df, songs, F.col("_genre"), F.col("song.playlist_subgenre"))
        else:
            df = check_patch_hierarchy(df, songs)
        bad = bad | ~F.col("hier_ok")
    return df.withColumn("_invalid_value", bad)


def _stored_key_flags(df: DataFrame, table: str, ctx: CatalogueContext) -> DataFrame:
    """Attach ``_stored``: the request's key k0..k2 is held by a stored row."""
    stored = stored_keys(ctx.catalogues[table], table).select(*KEY_COLS)
    held = rows_with_keys(stored, df, KEY_COLS).distinct().withColumn("_stored", F.lit(True))
    return df.join(held, KEY_COLS, "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))


def _stored_song_ids(ctx: CatalogueContext, requests: DataFrame) -> DataFrame:
    """(_sid, _sid_stored) for the requests' song ids that a stored song holds."""
    songs = ctx.catalogues["songs"].where(F.col("song_id").isNotNull()).select(strip("song_id").alias("_sid"))
    return rows_with_keys(songs, requests, ["_sid"]).distinct().withColumn("_sid_stored", F.lit(True))


def _outcome(df: DataFrame, table: str, action: str, reason: Column, target: Column) -> DataFrame:
    return df.select(
        "seq",
        F.lit(table).alias("category"),
        F.lit(action).alias("action"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        target.cast("bigint").alias("target_id"),
    )


def check_inserts(reqs: DataFrame, table: str, ctx: CatalogueContext) -> DataFrame:
    """One catalogue's inserts with ``_pre`` (reason to reject), the keys they claim, and ``_clash`` with stored rows."""
    p = PAYLOAD_OF[table]
    ins = reqs.where((F.col("category") == table) & (F.col("action") == "insert"))
    ins = ins.withColumn("_bad", field_errors(table, F.lit(True)))
    invalid_field = (F.size("_bad") > 0) | bad_date(table)
    ins = _with_value_checks(ins, table, ctx, "insert")
    pre = (
        F.when(~F.col("known"), F.lit("unknown_actor"))
        .when(invalid_field, F.lit("invalid_field"))
        .when(F.col("_invalid_value"), F.lit("invalid_value"))
    )
    ins = ins.withColumn("_pre", pre).select("*", *payload_key(table, p))
    ins = _stored_key_flags(ins, table, ctx)
    clash = F.col("_stored")
    if table == "songs":
        ins = ins.withColumn("_sid", F.when(F.col("song.song_id").isNotNull(), strip("song.song_id")))
        ins = ins.join(_stored_song_ids(ctx, ins), "_sid", "left")
        clash = clash | F.coalesce(F.col("_sid_stored"), F.lit(False))
    return ins.withColumn("_clash", clash).checkpoint()


def claim_keys(checked: list[DataFrame], table: str, ctx: CatalogueContext) -> DataFrame:
    """The seqs that get the keys they claim, with ``_win``; inserts and patches compete in seq order."""
    keys = [KEY_COLS] + ([["_sid"]] if table == "songs" else [])
    if any("target_id" in c.columns for c in checked):
        keys.insert(0, ["target_id"])
    names = [name for key in keys for name in key]
    claims = _union([
        c.where(F.col("_pre").isNull() & ~F.col("_clash")).select(
            "seq", *[F.col(n) if n in c.columns else F.lit(None).cast("bigint").alias(n) for n in names]
        )
        for c in checked
    ])
    return first_claims(claims, "seq", keys, retained=ctx.retained).withColumn("_win", F.lit(True))


def accept_inserts(
    ins: DataFrame, winners: DataFrame, table: str, ctx: CatalogueContext
) -> tuple[DataFrame, DataFrame]:
    """Outcomes of checked inserts and the accepted rows, ids assigned in seq order."""
    ins = ins.join(winners, "seq", "left")
    reason = F.coalesce(F.col("_pre"), F.when(F.col("_win").isNull(), F.lit("duplicate_key")))
    ins = ctx.retained.keep(ins.withColumn("_reason", reason))

    accepted = ins.where(F.col("_reason").isNull())
    values = payload_values(table, "insert")
    rows = accepted.select(
        "seq", *[v.alias(k) for k, v in values.items()], F.col("actor").alias("created_by"),
        F.lit(None).cast("string").alias("updated_by"),
    )
    start = F.coalesce(ctx.catalogues[table].select(F.max("id")).scalar(), F.lit(-1)) + F.lit(1)
    rows = number_in_order(rows, "seq", "id", start)
    schema = CATALOGUE_SCHEMAS[table]
    new_rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    ids = rows.select("seq", F.col("id").alias("_new_id"))
    outcomes = _outcome(ins.join(ids, "seq", "left"), table, "insert", F.col("_reason"), F.col("_new_id"))
    return outcomes, new_rows


def plan_deletes(reqs: DataFrame, table: str, ctx: CatalogueContext) -> DataFrame:
    """Outcomes of one catalogue's deletes; ``target_id`` is the deleted row for accepted ones."""
    d = reqs.where((F.col("category") == table) & (F.col("action") == "delete"))
    d = find_targets(d, ctx.catalogues[table], table)
    allowed = is_admin() | F.coalesce(F.col("actor") == F.col("target_author"), F.lit(False))
    # The first request that may delete a row does; whoever asks for it later finds nothing.
    deleting = F.col("known") & allowed & F.col("target_id").isNotNull()
    firsts = d.where(deleting).groupBy("target_id").agg(F.min("seq").alias("_first"))
    d = d.join(firsts, "target_id", "left")
    reason = (
        F.when(~F.col("known"), F.lit("unknown_actor"))
        .when(F.col("target_id").isNull() | (F.col("seq") > F.col("_first")), F.lit("not_found"))
        .when(~allowed, F.lit("forbidden"))
    )
    target = F.when(reason.isNull() | (reason == "forbidden"), F.col("target_id"))
    return ctx.retained.keep(_outcome(d, table, "delete", reason, target))


def check_patches(reqs: DataFrame, table: str, ctx: CatalogueContext, deletes: DataFrame | None = None) -> DataFrame:
    """One catalogue's patches with target, new values, ``_pre``, the keys they claim, and ``_clash``.

    NULL fields leave values as they are and tag lists are replaced whole.
    Required texts can be changed but not blanked.
    A changed natural key must clash neither with another stored row nor
    with an earlier accepted request. When ``deletes`` (accepted delete
    outcomes of the same batch) is given, a patch after the delete of its
    target is ``not_found``.
    """
    p = PAYLOAD_OF[table]
    cat = ctx.catalogues[table]
    pt = reqs.where((F.col("category") == table) & (F.col("action") == "patch"))
    pt = find_targets(pt, cat, table)
    pt = prune_patch_fields(pt)
    pt = pt.withColumn("_bad", field_errors(table, F.lit(False)))
    invalid_field = (F.size("_bad") > 0) | bad_date(table) | blanks_required_text(table)
    old = rows_with_keys(cat.withColumnRenamed("id", "target_id"), pt, ["target_id"])
    old = old.select("target_id", F.struct(F.col("target_id").alias("id"), *[c for c in cat.columns if c != "id"]).alias("_old"))
    pt = pt.join(old, "target_id", "left")
    if table == "songs":
        pt = pt.withColumn("old_genre", F.col("_old.playlist_genre")).withColumn(
            "old_subgenre", F.col("_old.playlist_subgenre")
        )
    pt = _with_value_checks(pt, table, ctx, "patch")
    gone = F.lit(False)
    if deletes is not None:
        dels = deletes.where(F.col("status") == "accepted").select(
            F.col("target_id"), F.col("seq").alias("_del_seq")
        )
        pt = pt.join(dels, "target_id", "left")
        gone = F.coalesce(F.col("seq") > F.col("_del_seq"), F.lit(False))
    allowed = is_admin() | F.coalesce(F.col("actor") == F.col("target_author"), F.lit(False))
    pre = (
        F.when(~F.col("known"), F.lit("unknown_actor"))
        .when(invalid_field, F.lit("invalid_field"))
        .when(F.col("target_id").isNull() | gone, F.lit("not_found"))
        .when(~allowed, F.lit("forbidden"))
        .when(F.col("empty_patch"), F.lit("empty_patch"))
        .when(F.col("_invalid_value"), F.lit("invalid_value"))
    )
    pt = pt.withColumn("_pre", pre)

    values = payload_values(table, "patch")
    merged = {k: F.coalesce(v, F.col(f"_old.{k}")) for k, v in values.items()}
    pt = pt.select("*", *[v.alias(f"_new_{k}") for k, v in merged.items()])
    # New and old normalised keys; a patch renames when they differ.
    new_parts, old_parts = [], []
    for k in NATURAL_KEYS[table]:
        n, o = F.col(f"_new_{k}"), F.col(f"_old.{k}")
        if k == "premiere":
            new_parts.append(F.date_format(n, "yyyy-MM-dd"))
            old_parts.append(F.date_format(o, "yyyy-MM-dd"))
        else:
            new_parts.append(fold(n))
            old_parts.append(fold(o))
    pad = [F.lit("")] * (len(KEY_COLS) - len(new_parts))
    renamed = F.lit(False)
    for n, o in zip(new_parts, old_parts):
        renamed = renamed | ~n.eqNullSafe(o)
    pt = pt.withColumn("_renamed", renamed)
    pt = pt.select("*", *[F.when(F.col("_renamed"), c).alias(k) for c, k in zip(new_parts + pad, KEY_COLS)])
    pt = _stored_key_flags(pt, table, ctx)
    clash = F.col("_stored")
    if table == "songs":
        sid_changed = F.col("_new_song_id").isNotNull() & ~F.col("_new_song_id").eqNullSafe(strip("_old.song_id"))
        pt = pt.withColumn("_sid", F.when(sid_changed, F.col("_new_song_id")))
        pt = pt.join(_stored_song_ids(ctx, pt), "_sid", "left")
        clash = clash | F.coalesce(F.col("_sid_stored"), F.lit(False))
    return pt.withColumn("_clash", clash).checkpoint()


def accept_patches(
    pt: DataFrame, winners: DataFrame, table: str, ctx: CatalogueContext
) -> tuple[DataFrame, DataFrame]:
    """Outcomes of checked patches and the patched rows."""
    pt = pt.join(winners, "seq", "left")
    # A losing candidate lost its key to an earlier request, or its target to an earlier patch.
    won_targets = pt.where(F.col("_win")).select(F.col("target_id").alias("_wt"), F.col("seq").alias("_wseq"))
    pt = pt.join(won_targets, pt["target_id"] == won_targets["_wt"], "left")
    lost_target = F.coalesce(F.col("_wseq") < F.col("seq"), F.lit(False))
    reason = F.coalesce(
        F.col("_pre"),
        F.when(F.col("_clash"), F.lit("duplicate_key")),
        F.when(F.col("_win").isNull() & lost_target, F.lit("deferred")),
        F.when(F.col("_win").isNull(), F.lit("duplicate_key")),
    )
    pt = ctx.retained.keep(pt.withColumn("_reason", reason))
    outcomes = _outcome(pt, table, "patch", F.col("_reason"), F.col("target_id"))

    schema = CATALOGUE_SCHEMAS[table]
    cols = []
    for f in schema.fields:
        if f.name == "id":
            cols.append(F.col("target_id").alias("id"))
        elif f.name == "created_by":
            cols.append(F.col("_old.created_by").alias("created_by"))
        elif f.name == "updated_by":
            cols.append(F.col("actor").alias("updated_by"))
        else:
            cols.append(F.col(f"_new_{f.name}").cast(f.dataType).alias(f.name))
    patched = pt.where(F.col("_reason").isNull()).select(*cols)
    return outcomes, patched


def next_snapshot(
    catalogue: DataFrame, deleted_ids: DataFrame | None, patched: DataFrame | None, inserted: DataFrame | None
) -> DataFrame:
    """Start snapshot without deleted rows, with patched rows replaced and inserted rows added."""
    out = catalogue
    if deleted_ids is not None:
        out = out.join(deleted_ids.select(F.col("target_id").alias("id")), "id", "left_anti")
    if patched is not None:
        out = out.join(patched.select("id"), "id", "left_anti").unionByName(
            patched.join(deleted_ids.select(F.col("target_id").alias("id")), "id", "left_anti")
            if deleted_ids is not None
            else patched
        )
    if inserted is not None:
        out = out.unionByName(inserted)
    return out


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def apply_batch(
    changes: DataFrame, ctx: CatalogueContext, actions: tuple[str, ...] = ("insert", "patch", "delete"),
    tables: tuple[str, ...] = tuple(TABLES),
) -> CatalogueBatch:
    """Apply the chosen actions of a change log to the catalogues.

    Returns every request's outcome and the next snapshot of each catalogue.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    reqs = prepare(changes, ctx.accounts).checkpoint()

    def plan_table(table: str) -> tuple[list[DataFrame], DataFrame]:
        deletes = plan_deletes(reqs, table, ctx) if "delete" in actions else None
        patches = check_patches(reqs, table, ctx, deletes) if "patch" in actions else None
        inserts = check_inserts(reqs, table, ctx) if "insert" in actions else None
        checked = [c for c in (patches, inserts) if c is not None]
        winners = claim_keys(checked, table, ctx) if checked else None
        patch_out, patched = accept_patches(patches, winners, table, ctx) if patches is not None else (None, None)
        insert_out, inserted = accept_inserts(inserts, winners, table, ctx) if inserts is not None else (None, None)
        deleted_ids = deletes.where(F.col("status") == "accepted") if deletes is not None else None
        snapshot = next_snapshot(ctx.catalogues[table], deleted_ids, patched, inserted)
        return [o for o in (deletes, patch_out, insert_out) if o is not None], snapshot

    planned = run_all({t: (lambda t=t: plan_table(t)) for t in tables})
    outcomes = [o for t in tables for o in planned[t][0]]
    snapshots = {t: planned[t][1] for t in tables}
    return CatalogueBatch(_union(outcomes).select(*OUTCOME_COLUMNS), snapshots)
