"""Replay catalogue requests one at a time in seq order, as a live service would.

A request meets the records that earlier ones inserted, renamed and deleted.
It can only meet those whose natural keys, or song ids, requests tie together,
so the log falls apart into many small groups. Each is walked in seq order by a
stream that keeps no more than the group's records; a busy record costs time in
its own stream, not memory.

Vocabularies join the groups: a tag, or a pair of genre and subgenre, may be
used as long as some record has it. No request can bring in a new one, so each
entry only has a last day: the request that took its last record. The walk
starts as if none had one. From its decisions the last days are counted, and it
is repeated until they no longer change. What a request finds depends on lower
seqs only, so every round settles more of the log, and few are needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import collapse, fold, is_blank, strip
from vitrine.operators.actors import is_admin
from vitrine.operators.keys import KEY_COLS, payload_key, request_key, rows_with_keys, stored_key
from vitrine.operators.linked import group_of_names
from vitrine.operators.lookups import country_aliases, language_aliases, normalize_codes
from vitrine.operators.ordinal import last_before, number_in_order, total_before
from vitrine.operators.validation import LIST_FIELDS, PAYLOAD_OF, bad_date, blanks_required_text, field_errors
from vitrine.plans.catalogue_changes import TABLES, TAG_FIELDS, payload_values, prepare
from vitrine.sources.parallel import run_all
from vitrine.sources.schemas import CATALOGUE_SCHEMAS, PAYLOAD_SCHEMAS
from vitrine.sources.sinks import write_and_read

#: A day that never comes.
NEVER = (1 << 63) - 1
SEP = "\x1f"

#: What the walk reads: requests, and the stored records that they may meet (with ``record``, before all requests).
WALK_INPUT = (
    "group", "at", "seq", "record", "action", "actor", "admin", "empty", "stale", "key", "wanted", "song_id", "genres", "types",
    "genre", "subgenre", "parent", "genre_until", "subgenre_until", "pairs",
)
WALK_OUTPUT = (
    "seq long, reason string, record long, lost array<string>, gained array<string>, new_genre string, new_subgenre string, "
    "had_genre string, had_subgenre string, had_from long"
)


@dataclass
class CatalogueReplay:
    """``outcomes`` has every request; ``tables`` the final catalogues, with ``last_seq``."""

    outcomes: DataFrame
    tables: dict[str, DataFrame]


# ---------------------------------------------------------------- one group of requests


@dataclass
class _Record:
    author: str | None
    key: str | None
    song_id: str | None
    tags: dict[str, frozenset[str]]
    genre: str | None
    subgenre: str | None
    since: int
    touched: bool = False


def _entries(record: _Record) -> set[str]:
    """The vocabulary entries that a record keeps alive."""
    found = {f"{name}{SEP}{tag}" for name, tags in record.tags.items() for tag in tags}
    if record.genre is not None:
        found.add(f"genre{SEP}{record.genre}")
    if record.subgenre is not None:
        found.add(f"subgenre{SEP}{record.subgenre}")
        if record.genre is not None:
            found.add(f"pair{SEP}{record.genre}{SEP}{record.subgenre}")
    return found


@dataclass
class _Shelf:
    """The records of one group, by id, and who holds which key or song id."""

    records: dict[int, _Record] = field(default_factory=dict)
    holders: dict[str, set[int]] = field(default_factory=dict)

    def put(self, number: int, record: _Record) -> None:
        self.records[number] = record
        for name in filter(None, (record.key, record.song_id)):
            self.holders.setdefault(name, set()).add(number)

    def take(self, number: int) -> _Record:
        record = self.records.pop(number)
        for name in filter(None, (record.key, record.song_id)):
            self.holders[name].discard(number)
        return record

    def held(self, name: str | None, other_than: int | None = None) -> bool:
        return bool(name) and bool(self.holders.get(name, set()) - {other_than})


def _song_genres(row: dict, old: _Record | None) -> tuple[bool, str | None, str | None]:
    """Whether a song's genre and subgenre belong together when the request comes, and the values it sets."""
    seq, genre, subgenre = row["seq"], row["genre"] or None, row["subgenre"] or None
    alive = lambda until: until is not None and seq <= until
    if old is None:
        if not genre and row["subgenre"] is not None:
            genre = row["parent"]
            return (genre is not None or not subgenre or alive(row["subgenre_until"])), genre, row["subgenre"]
        right = alive(dict(row["pairs"] or ()).get(subgenre)) if genre and subgenre else not genre or alive(row["genre_until"])
        return right, row["genre"], row["subgenre"]
    if genre:
        beside = subgenre or old.subgenre or None
        right = alive(dict(row["pairs"] or ()).get(beside)) if beside else alive(row["genre_until"])
        return right, genre, subgenre
    if not subgenre:
        return True, None, None
    right = alive(row["subgenre_until"]) and (not old.genre or old.genre == (row["parent"] or "").strip())
    return right, None if old.genre else row["parent"], subgenre


def _decide(row: dict, shelf: _Shelf) -> tuple[str | None, int | None, str | None, str | None]:
    """Reason to refuse a request (None: accepted), its target, and the genre and subgenre it sets."""
    insert, delete = row["action"] == "insert", row["action"] == "delete"
    target = None if insert else min(shelf.holders.get(row["key"] or "", ()), default=None)
    if not insert:
        if target is None:
            return "not_found", None, None, None
        if not row["admin"] and row["actor"] != shelf.records[target].author:
            return "forbidden", target, None, None
        if delete:
            return None, target, None, None
        if row["empty"]:
            return "empty_patch", target, None, None
    right, genre, subgenre = _song_genres(row, None if insert else shelf.records[target])
    if row["stale"] or not right:
        return "invalid_value", target, None, None
    renamed = row["wanted"] if insert or row["wanted"] != row["key"] else None
    if shelf.held(renamed, target) or shelf.held(row["song_id"], target):
        return "duplicate_key", target, None, None
    return None, target, genre, subgenre


def _walk_group(rows: Iterator[dict]) -> Iterator[tuple]:
    """Apply the requests of one group in order: rows of ``WALK_OUTPUT``.

    An accepted request tells which vocabulary entries its record lost and
    gained, and, if it changed a song's genres, what they were and since when.
    At the end come the genres that changed songs are left with (``seq`` NULL).
    """
    shelf = _Shelf()
    for row in rows:
        tags = {name: frozenset(row[name]) for name in ("genres", "types") if row[name]}
        if row["action"] is None:
            shelf.put(row["record"], _Record(row["actor"], row["key"], row["song_id"], tags, row["genre"], row["subgenre"], row["at"]))
            continue
        reason, target, genre, subgenre = _decide(row, shelf)
        if reason:
            yield row["seq"], reason, target, None, None, None, None, None, None, None
            continue
        number = row["record"] if target is None else target
        old = shelf.take(target) if target is not None else None
        new, had = None, (None, None, None)
        if row["action"] == "insert":
            new = _Record(row["actor"], row["wanted"], row["song_id"], tags, genre, subgenre, row["seq"], True)
        elif row["action"] == "patch":
            new = _Record(
                old.author, row["wanted"] or old.key, row["song_id"] or old.song_id, old.tags | tags,
                old.genre if genre is None else genre, old.subgenre if subgenre is None else subgenre, old.since, old.touched,
            )
        if old and (new is None or (old.genre, old.subgenre) != (new.genre, new.subgenre)):
            had = old.genre, old.subgenre, old.since
            if new:
                new.since, new.touched = row["seq"], True
        if new:
            shelf.put(number, new)
        before, after = _entries(old) if old else set(), _entries(new) if new else set()
        yield row["seq"], None, number, sorted(before - after), sorted(after - before), genre, subgenre, *had
    for number, record in shelf.records.items():
        if record.touched and record.subgenre is not None:
            yield None, None, number, None, None, None, None, record.genre, record.subgenre, record.since


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All groups of a partition, which is sorted by group and order; only one group's records are kept at a time."""
    text, number = pa.string(), pa.int64()
    types = (number, text, number, pa.list_(text), pa.list_(text), text, text, text, text, number)
    names = [column.split()[0] for column in WALK_OUTPUT.split(", ")]
    found: list[tuple] = []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda row: row["group"]):
        for out in _walk_group(group):
            found.append(out)
            if len(found) == 10_000:
                yield packed()
                found.clear()
    if found:
        yield packed()


# ---------------------------------------------------------------- requests and records


def _key_text(table: str, parts: list[Column]) -> Column:
    """A natural key as one text; NULL if a part is, since such a key never matches."""
    return F.concat(F.lit(table), *[F.concat(F.lit(SEP), p) for p in parts])


def _tags(column: str, table: str, name: str) -> Column:
    """Vocabulary entries of a tag list, as requests write them."""
    if name not in TAG_FIELDS[table]:
        return F.lit(None).cast("array<string>")
    kept = F.filter(F.col(f"{column}.{name}" if column else name), lambda t: t.isNotNull() & ~is_blank(t))
    write = fold if column else lambda t: F.lower(collapse(t))
    return F.array_distinct(F.transform(kept, lambda t: F.concat(F.lit(table + SEP), write(t))))


def _sets_nothing(table: str) -> Column:
    """True when a payload has no value, nor any tag in its lists."""
    empty = F.lit(True)
    for f in PAYLOAD_SCHEMAS[table].fields:
        value = F.col(f"{PAYLOAD_OF[table]}.{f.name}")
        given = F.exists(value, lambda x: x.isNotNull()) if f.name in LIST_FIELDS else value.isNotNull()
        empty = empty & ~F.coalesce(given, F.lit(False))
    return empty


def decided_alone(reqs: DataFrame, table: str, countries: DataFrame, languages: DataFrame) -> DataFrame:
    """One catalogue's requests with all that can be told without its records."""
    p, action = PAYLOAD_OF[table], F.col("action")
    r = reqs.where((F.col("category") == table) & action.isin("insert", "patch", "delete"))
    broken = (F.size(field_errors(table, action == "insert")) > 0) | bad_date(table) | ((action == "patch") & blanks_required_text(table))
    early = F.when(~F.col("known"), F.lit("unknown_actor")).when((action != "delete") & broken, F.lit("invalid_field"))
    code_ok = F.lit(True)
    if table == "movies":
        r = normalize_codes(r, F.col("movie.country"), country_aliases(countries), "_country")
        r = normalize_codes(r, F.col("movie.orig_lang"), language_aliases(languages), "_language")
        code_ok = F.col("_country_ok") & F.col("_language_ok")
    r = r.select("*", *[c.alias(f"_t{i}") for i, c in enumerate(request_key(table))], *[c.alias(f"_w{i}") for i, c in enumerate(payload_key(table, p))])
    insert, delete = action == "insert", action == "delete"
    # A patch keeps those parts of the key that it does not give; they are the parts that found its target.
    parts = [F.when(insert, F.col(f"_w{i}")).otherwise(F.coalesce(f"_w{i}", f"_t{i}")) for i in range(len(KEY_COLS))]
    song = table == "songs"
    none = F.lit(None).cast("string")
    return r.select(
        *reqs.columns, _sets_nothing(table).alias("empty"), early.alias("early"), (~code_ok).alias("bad_code"),
        *([F.col("_country"), F.col("_language")] if table == "movies" else [none.alias("_country"), none.alias("_language")]),
        F.when(~insert, _key_text(table, [F.col(f"_t{i}") for i in range(len(KEY_COLS))])).alias("key"),
        F.when(~delete, _key_text(table, parts)).alias("wanted"),
        (F.when(~delete, F.concat(F.lit("song_id" + SEP), strip("song.song_id"))) if song else none).alias("song_id"),
        _tags(p, table, "genres").alias("genres"), _tags(p, table, "game_type").alias("types"),
        (fold("song.playlist_genre") if song else none).alias("genre"),
        (fold("song.playlist_subgenre") if song else none).alias("subgenre"),
    )


def walked_records(catalogue: DataFrame, table: str) -> DataFrame:
    """Stored records in the form of the walk."""
    song, none = table == "songs", F.lit(None).cast("string")
    return catalogue.select(
        F.col("id").alias("record"), F.col("created_by").alias("actor"), _key_text(table, stored_key(table)).alias("key"),
        (F.concat(F.lit("song_id" + SEP), strip("song_id")) if song else none).alias("song_id"),
        _tags("", table, "genres").alias("genres"), _tags("", table, "game_type").alias("types"),
        (fold("playlist_genre") if song else none).alias("genre"), (fold("playlist_subgenre") if song else none).alias("subgenre"),
    )


def _entry_counts(records: DataFrame) -> DataFrame:
    """(entry, n): how many stored records keep each vocabulary entry alive."""
    named = lambda name, tags: F.transform(F.coalesce(tags, F.array()), lambda t: F.concat(F.lit(name + SEP), t))
    songs = F.array(
        F.concat(F.lit("genre" + SEP), "genre"), F.concat(F.lit("subgenre" + SEP), "subgenre"),
        F.concat(F.lit("pair" + SEP), "genre", F.lit(SEP), "subgenre"),
    )
    entries = F.concat(named("genres", F.col("genres")), named("types", F.col("types")), F.array_compact(songs))
    return records.select(F.explode(entries).alias("entry")).groupBy("entry").agg(F.count("*").alias("n"))


def _lowest_parents(songs: DataFrame) -> DataFrame:
    """(subgenre, first): the lowest-id song with each subgenre and a genre, as (id, genre)."""
    both = songs.where("playlist_genre IS NOT NULL AND playlist_subgenre IS NOT NULL")
    first = F.min(F.struct(F.col("id"), F.lower("playlist_genre").alias("genre")))
    return both.groupBy(fold("playlist_subgenre").alias("subgenre")).agg(first.alias("first"))


# ---------------------------------------------------------------- vocabularies over time


def _last_days(decided: DataFrame, counts: DataFrame) -> DataFrame:
    """(entry, until) for entries whose last record went: the seq that took it. Only their changes are looked at in order."""
    changes = decided.select("seq", F.explode("lost").alias("entry"), F.lit(-1).alias("change")).union(
        decided.select("seq", F.explode("gained").alias("entry"), F.lit(1).alias("change"))
    )
    losses = changes.where("change < 0").groupBy("entry").agg(F.count("*").alias("lost"))
    at_risk = losses.join(counts, "entry").where("lost >= n").select("entry", "n")
    ordered = total_before(changes.join(at_risk, "entry"), ["entry"], "seq", "change", "before", F.sum, 1 << 16)
    empty = F.col("n") + F.coalesce("before", F.lit(0)) + F.col("change") <= 0
    return ordered.where(empty).groupBy("entry").agg(F.min("seq").alias("until"))


def _lowest_over_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of songs that held a subgenre for a while, sorted by subgenre and time: who was the lowest, from when on."""
    points: list[tuple] = []
    rows = (row for batch in batches for row in batch.to_pylist())
    for subgenre, events in groupby(rows, key=lambda row: row["subgenre"]):
        held: dict[int, str] = {}
        for at, same in groupby(events, key=lambda row: row["at"]):
            for row in same:
                if row["comes"]:
                    held[row["record"]] = row["genre"]
                else:
                    held.pop(row["record"], None)
            lowest = min(held, default=None)
            points.append((subgenre, at, lowest, held.get(lowest)))
    names, types = ["subgenre", "at", "record", "genre"], (pa.string(), pa.int64(), pa.int64(), pa.string())
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*points) if points else [()] * 4, types)], names)


def _parent_points(decided: DataFrame, songs: DataFrame) -> DataFrame:
    """(subgenre, at, parent): the genre that a subgenre stands for after request ``at``, where changed songs matter.

    A song that no request changed bounds the search: only changed ones with lower ids, or those of
    subgenres without any other song, can take its place.
    """
    spells = decided.where("had_subgenre IS NOT NULL AND had_genre IS NOT NULL").select(
        "record", F.col("had_subgenre").alias("subgenre"), F.col("had_genre").alias("genre"), F.col("had_from").alias("from"), "seq"
    )
    changed = decided.where("had_from IS NOT NULL").select(F.col("record").alias("id")).distinct()
    steady = _lowest_parents(songs.join(changed, "id", "left_anti"))
    spells = spells.join(steady, "subgenre", "left").where("first IS NULL OR record < first.id")
    ends = F.array(F.struct(F.col("from").alias("at"), F.lit(True).alias("comes")), F.struct(F.col("seq").alias("at"), F.lit(False).alias("comes")))
    events = spells.select("subgenre", "record", "genre", F.inline(ends)).where("at IS NOT NULL")
    ordered = events.repartition("subgenre").sortWithinPartitions("subgenre", "at", "comes")
    points = ordered.mapInArrow(_lowest_over_time, "subgenre string, at long, record long, genre string")
    return points.join(steady, "subgenre", "left").select("subgenre", "at", F.struct(F.coalesce("genre", "first.genre").alias("genre")).alias("parent"))


def _with_vocabulary(reqs: DataFrame, counts: DataFrame, days: DataFrame | None, parents: DataFrame, points: DataFrame | None) -> DataFrame:
    """Attach what each request finds in the vocabularies: ``stale``, and what the check of song genres needs."""
    until = F.lit(NEVER)
    known = counts
    if days is not None:
        known, until = counts.join(days, "entry", "left"), F.coalesce("until", F.lit(NEVER))
    known = known.select("entry", until.alias("until"))
    tags = reqs.select("seq", F.explode(F.concat(
        F.transform(F.coalesce("genres", F.array()), lambda t: F.concat(F.lit("genres" + SEP), t)),
        F.transform(F.coalesce("types", F.array()), lambda t: F.concat(F.lit("types" + SEP), t)),
    )).alias("entry"))
    unknown = tags.join(known, "entry", "left").where("until IS NULL OR seq > until").select("seq").distinct()
    r = reqs.join(unknown.withColumn("_unknown", F.lit(True)), "seq", "left")
    r = r.withColumn("stale", F.col("bad_code") | F.col("_unknown").isNotNull()).drop("_unknown")
    parts = known.where(F.col("entry").rlike(f"^(genre|subgenre|pair){SEP}")).withColumn("part", F.split("entry", SEP))
    kind = lambda name: parts.where(F.get("part", F.lit(0)) == name)
    genres = kind("genre").select(F.get("part", F.lit(1)).alias("genre"), F.col("until").alias("genre_until"))
    subgenres = kind("subgenre").select(F.get("part", F.lit(1)).alias("subgenre"), F.col("until").alias("subgenre_until"))
    pairs = kind("pair").groupBy(F.get("part", F.lit(1)).alias("genre")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.get("part", F.lit(2)).alias("subgenre"), "until"))).alias("pairs")
    )
    r = r.join(genres, "genre", "left").join(subgenres, "subgenre", "left").join(pairs, "genre", "left")
    r = r.join(parents.select("subgenre", F.col("first.genre").alias("parent")), "subgenre", "left")
    if points is None:
        return r
    # Requests take even places and what follows them odd ones, so that none sees its own effect.
    asked = r.where("subgenre IS NOT NULL").select("seq", "subgenre", (2 * F.col("seq")).alias("place"), F.lit(None).cast("struct<genre:string>").alias("parent"))
    told = points.select(F.lit(None).cast("long").alias("seq"), "subgenre", (2 * F.col("at") + 1).alias("place"), "parent")
    found = last_before(asked.unionByName(told), ["subgenre"], "place", "parent", "now").where("seq IS NOT NULL AND now IS NOT NULL").select("seq", "now")
    return r.join(found, "seq", "left").withColumn("parent", F.when(F.col("now").isNotNull(), F.col("now.genre")).otherwise(F.col("parent"))).drop("now")


# ---------------------------------------------------------------- the replay


def _same(a: DataFrame, b: DataFrame | None) -> bool:
    return a.isEmpty() if b is None else a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def replay(
    changes: DataFrame, catalogues: dict[str, DataFrame], accounts: DataFrame, countries: DataFrame, languages: DataFrame, work_dir: str
) -> CatalogueReplay:
    """Final catalogues and outcomes; intermediate tables go to ``work_dir``, a folder shared by all executors.

    The rules are those of a change batch, but each request meets what all
    lower seqs left, so none is deferred. Where stored records share a key,
    requests for it find the lowest id. New records get ids above the highest
    stored one, in seq order. ``catalogues`` are read in every round and should
    be stored tables.
    """
    spark = changes.sparkSession

    def written(df: DataFrame, *name: str) -> DataFrame:
        return write_and_read(spark, df, os.path.join(work_dir, *name))

    def written_parts(parts: dict[str, DataFrame], name: str) -> DataFrame:
        """One table of several parts, each planned and written by itself at the same time as the others."""
        return _union(list(run_all({t: (lambda t=t: written(parts[t], name, t)) for t in parts}).values()))

    known = written(prepare(changes, accounts).withColumn("admin", is_admin()), "known")
    reqs = written_parts({t: decided_alone(known, t, countries, languages) for t in TABLES}, "requests")
    records = written(_union([walked_records(catalogues[t], t).withColumn("category", F.lit(t)) for t in TABLES]), "records")
    counts = written(_entry_counts(records), "vocabulary")
    parents = written(_lowest_parents(catalogues["songs"]), "parents")
    first = F.coalesce(reqs.select(F.min("seq")).scalar(), F.lit(0))
    # New records are known by numbers above all stored ids until they get theirs.
    offset = F.coalesce(records.select(F.max("record")).scalar(), F.lit(0)) + F.lit(1) - first

    live = reqs.where("early IS NULL")
    names = live.select(F.array_compact(F.array("key", "wanted", "song_id")).alias("names"))
    asked = names.select(F.explode("names").alias("name")).distinct()
    by_key = rows_with_keys(records.withColumn("name", F.col("key")), asked, ["name"]).drop("name")
    by_song_id = rows_with_keys(records.withColumn("name", F.col("song_id")), asked, ["name"]).drop("name")
    met = written(by_key.unionByName(by_song_id).dropDuplicates(["category", "record"]), "met")
    # Hashes do for grouping: two names that share one only put two groups together.
    hashes = lambda names: F.transform(names, lambda n: F.xxhash64(n))
    tied = names.union(met.select(F.array_compact(F.array("key", "song_id")))).select(hashes(F.col("names")).alias("h"))
    links = tied.select(F.get("h", F.lit(0)).alias("a"), F.explode("h").alias("b"))
    groups = group_of_names(links, os.path.join(work_dir, "groups")).select(F.col("name").alias("_name"), F.col("group").alias("_group"))

    def grouped(df: DataFrame) -> DataFrame:
        # What names nothing meets nobody and stands alone.
        name = df.withColumn("_name", F.xxhash64(F.coalesce("key", "wanted", "song_id", F.col("at").cast("string"))))
        return name.join(groups, "_name", "left").withColumn("group", F.coalesce("_group", "_name")).drop("_name", "_group")

    stored_rows = grouped(met.withColumns({"at": first - F.lit(1), "wanted": F.lit(None).cast("string")}))
    requests = written(
        grouped(live.withColumn("at", F.col("seq"))).withColumn("record", F.when(F.col("action") == "insert", offset + F.col("seq"))), "grouped"
    )
    days = points = None
    rounds = 0
    while True:
        rounds += 1
        seen = _with_vocabulary(requests, counts, days, parents, points).select(*WALK_INPUT)
        rows = seen.unionByName(stored_rows.select(*[c for c in WALK_INPUT if c in stored_rows.columns]), allowMissingColumns=True)
        ordered = rows.repartition("group").sortWithinPartitions("group", "at")
        decided = written(ordered.mapInArrow(_walk, WALK_OUTPUT), f"round-{rounds}", "decided")
        new_days = written(_last_days(decided, counts), f"round-{rounds}", "days")
        new_points = written(_parent_points(decided, catalogues["songs"]), f"round-{rounds}", "parents")
        if _same(new_days, days) and _same(new_points, points):
            break
        days, points = new_days, new_points

    outcome = decided.where("seq IS NOT NULL").select("seq", "reason", "record", "new_genre", "new_subgenre")
    done = written(reqs.join(outcome, "seq", "left").withColumn("reason", F.coalesce("early", "reason")), "done")
    new_ids = {t: _new_ids(done.where(F.col("category") == t), catalogues[t]).withColumn("category", F.lit(t)) for t in TABLES}
    ids = written_parts(new_ids, "ids")
    final = {
        t: _final_table(done.where(F.col("category") == t), catalogues[t], t, ids.where(F.col("category") == t).select("record", "id"))
        for t in TABLES
    }
    numbered = done.join(ids, ["category", "record"], "left")
    outcomes = numbered.select(
        "seq", "category", "action", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason", F.coalesce("id", "record").alias("target_id"),
    )
    return CatalogueReplay(outcomes, final)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _new_ids(done: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(record, id) of all accepted inserts: ids above the highest stored one, in seq order."""
    start = F.coalesce(catalogue.select(F.max("id")).scalar(), F.lit(-1)) + F.lit(1)
    return number_in_order(done.where("reason IS NULL AND action = 'insert'").select("seq", "record"), "seq", "id", start).select("record", "id")


def _final_table(done: DataFrame, catalogue: DataFrame, table: str, ids: DataFrame) -> DataFrame:
    """The catalogue after all accepted requests.

    Each column has the value that the last request gave; NULL gives none.
    """
    values, patch = payload_values(table, "patch"), F.col("action") == "patch"
    accepted = done.where("reason IS NULL")
    given = accepted.where("action != 'delete'").select("seq", "action", "actor", "record", *[v.alias(f"_{k}") for k, v in values.items()])
    latest = given.groupBy("record").agg(
        *[F.max_by(f"_{k}", F.when(F.col(f"_{k}").isNotNull(), F.col("seq"))).alias(f"_{k}") for k in values],
        F.max(F.when(~patch, F.col("actor"))).alias("_created_by"), F.max_by("actor", F.when(patch, F.col("seq"))).alias("_updated_by"),
        F.max("seq").alias("last_seq"), F.max(F.when(~patch, F.col("seq"))).alias("_born"),
    )
    gone = accepted.where("action = 'delete'").select("record")
    fields = CATALOGUE_SCHEMAS[table].fields
    left = latest.join(gone, "record", "left_anti")
    old = catalogue.join(gone.withColumnRenamed("record", "id"), "id", "left_anti").join(
        left.where("_born IS NULL").withColumnRenamed("record", "id"), "id", "left"
    )
    kept = ("id", "created_by")
    old = old.select(*[F.col(f.name) if f.name in kept else F.coalesce(F.col(f"_{f.name}").cast(f.dataType), F.col(f.name)).alias(f.name) for f in fields], "last_seq")
    new = left.where("_born IS NOT NULL").join(ids, "record")
    new = new.select(*[F.col("id") if f.name == "id" else F.col(f"_{f.name}").cast(f.dataType).alias(f.name) for f in fields], "last_seq")
    return old.unionByName(new)
