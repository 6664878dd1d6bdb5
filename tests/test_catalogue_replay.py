"""The catalogue replay against a plain walk through the log that keeps all records and recounts vocabularies each time."""

import datetime as dt
import random

from pyspark.sql import functions as F
from test_catalogue_changes import change, ctx, make, movie

from vitrine import jobs
from vitrine.operators.actors import is_admin
from vitrine.plans.catalogue_changes import TABLES, prepare
from vitrine.plans.catalogue_replay import decided_alone, replay, walked_records
from vitrine.sources.schemas import CATALOGUE_CHANGES
from vitrine.sources.tables import read_table


def song(**kw):
    names = "song_id title artist song_popularity album_id album_name album_premiere playlist_name playlist_genre playlist_subgenre duration_ms"
    return dict.fromkeys(names.split()) | kw


def genres_fit(records, row, old):
    """(fits, genre, subgenre) by the rules for songs, looking through all songs there are."""
    songs = sorted((n, r) for n, r in records.items() if r["category"] == "songs")
    pairs = {(r["genre"], r["subgenre"]) for _, r in songs}
    known, sub_known = {g for g, _ in pairs}, {s for _, s in pairs}
    genre, sub = row["genre"] or None, row["subgenre"] or None
    parent = next((r["genre"] for _, r in songs if sub and r["subgenre"] == sub and r["genre"] is not None), None)
    if old is None:
        if genre is None and row["subgenre"] is not None:
            genre, row = parent, row | {"genre": parent}
        fits = (genre, sub) in pairs if genre and sub else (not genre or genre in known) and (not sub or sub in sub_known)
        return fits, row["genre"], row["subgenre"]
    if genre:
        other = sub or old["subgenre"] or None
        return ((genre, other) in pairs if other else genre in known), genre, sub
    if sub:
        return sub in sub_known and (not old["genre"] or old["genre"] == parent), None if old["genre"] else parent, sub
    return True, None, None


def walk(requests, records):
    """Reasons by seq, and the records at the end."""
    reasons, records = {}, {k: dict(r) for k, r in records.items()}
    for row in sorted(requests, key=lambda r: r["seq"]):
        kind, here = row["category"], {k: r for k, r in records.items() if k[0] == row["category"]}

        def holder(column, value, but=None, here=here):
            return min((k for k, r in here.items() if value is not None and r[column] == value and k != but), default=None)

        def decide(row=row, kind=kind, here=here, holder=holder):
            if row["early"]:
                return row["early"]
            insert, target = row["action"] == "insert", holder("key", row["key"])
            if not insert:
                if target is None:
                    return "not_found"
                if not row["admin"] and here[target]["actor"] != row["actor"]:
                    return "forbidden"
                if row["action"] == "delete":
                    del records[target]
                    return None
                if row["empty"]:
                    return "empty_patch"
            fits, genre, sub = genres_fit(records, row, None if insert else here[target]) if kind == "songs" else (True, None, None)
            for tags in ("genres", "types"):
                fits = fits and set(row[tags] or ()) <= {t for r in here.values() for t in r[tags] or ()}
            if row["bad_code"] or not fits:
                return "invalid_value"
            wanted = row["wanted"]
            if holder("key", None if wanted == row["key"] else wanted, target) or holder("song_id", row["song_id"], target):
                return "duplicate_key"
            new = {"key": wanted, "song_id": row["song_id"], "genres": row["genres"] or None, "types": row["types"] or None, "genre": genre, "subgenre": sub}
            if insert:
                records[kind, 10**9 + row["seq"]] = new | {"category": kind, "actor": row["actor"]}
            else:
                records[target] |= {k: v for k, v in new.items() if v is not None}
            return None

        reasons[row["seq"]] = decide()
    return reasons, records


def described(rows):
    return sorted(
        (str(r["key"]), str(r["song_id"]), sorted(r["genres"] or []), sorted(r["types"] or []), str(r["genre"]), str(r["subgenre"]), r["actor"])
        for r in rows
    )


def check(spark, log, catalogues, accounts, countries, languages, work_dir):
    result = replay(log, catalogues, accounts, countries, languages, str(work_dir))
    known = prepare(log, accounts).withColumn("admin", is_admin())
    requests = [r.asDict() for t in TABLES for r in decided_alone(known, t, countries, languages).collect()]
    records = {(t, r["record"]): r.asDict() | {"category": t} for t in TABLES for r in walked_records(catalogues[t], t).collect()}
    reasons, left = walk(requests, records)
    outcomes = result.outcomes.collect()
    assert {r.seq: r.reason for r in outcomes} == reasons and len(outcomes) == len(reasons)
    for t in TABLES:
        found = walked_records(result.tables[t], t).collect()
        assert described(found) == described(r for (kind, _), r in left.items() if kind == t)
    return reasons, result


def random_log(seed, n=140):
    """Requests made up for the test, on few keys, tags and genres, so that they meet often."""
    draw = random.Random(seed)
    pick = lambda *values: draw.choice(values)
    title = lambda: pick("Dune", "Emma ", "nova", "Tide", "A", "B")
    for seq in range(n):
        actor = pick((1, "ann"), (2, "bob"), (3, "root"), (3, "root"), (9, "eve"))
        action = pick("insert", "patch", "patch", "delete")
        if draw.random() < 0.4:
            keys = dict(key_title=title(), key_premiere=pick("2021-9-15", "2020-02-21"))
            tags = pick(None, ["drama"], ["Comedy"], ["Science Fiction", "drama"], ["Horror"])
            payload = movie(title=pick(None, title()), genres=tags, premiere=pick(None, "2021-09-15"), overview=pick(None, "o"))
            if action == "insert":
                payload |= dict(title=title(), premiere=pick("2021-9-15", "2020-02-21"), genres=tags or ["Drama"])
            yield change(seq * 3, *actor, "movies", action, None if action == "delete" else payload, **keys)
        else:
            keys = dict(key_title=pick("A", "B", "C"), key_artist=pick("X", "Y", "Z"), key_album_name="l")
            payload = song(
                playlist_genre=pick(None, None, "pop", "Rap", "rock", " "), playlist_subgenre=pick(None, "trap", "dance pop", "Hard Rock"),
                song_id=pick(None, None, "s1", "s2", "s9"), title=pick(None, "A", "B", "C"),
            )
            if action == "insert":
                payload |= dict(title=pick("A", "B", "C"), artist=pick("X", "Y", "Z"), album_name="L")
            yield change(seq * 3, *actor, "songs", action, None if action == "delete" else payload, **keys)


def test_a_random_log_equals_a_plain_walk(spark, ctx, tmp_path):
    log = list(random_log(seed=1))
    log = make(spark, CATALOGUE_CHANGES, log + log[::9]).repartition(5)  # some requests were retried
    reasons, _ = check(spark, log, ctx.catalogues, ctx.accounts, ctx.countries, ctx.languages, tmp_path / "work")
    assert len(set(reasons.values())) >= 6


def test_the_given_log_equals_a_plain_walk(spark, sf001, tmp_path):
    catalogues = jobs.stored_catalogues(spark, sf001, str(tmp_path / "start"))
    others = [read_table(spark, sf001, t) for t in ("accounts", "countries", "languages")]
    check(spark, read_table(spark, sf001, "catalogue_edits"), catalogues, *others, tmp_path / "work")


def test_values_and_ids_after_a_replay(spark, ctx, tmp_path):
    dune = dict(key_title="dune", key_premiere="2021-09-15")
    log = [
        change(1, 1, "ann", "movies", "patch", movie(title="Dune II", score=4.0), **dune),
        change(2, 2, "bob", "movies", "insert", movie(title="Dune", premiere="2021-9-15", genres=["comedy"])),
        change(3, 3, "root", "movies", "patch", movie(score=7.0), key_title="DUNE II", key_premiere="2021-9-15"),
        change(4, 3, "root", "movies", "delete", key_title="emma", key_premiere="2020-2-21"),
        change(5, 1, "ann", "movies", "insert", movie(title="Emma", premiere="2020-2-21", genres=["Comedy"])),
        change(6, 3, "root", "movies", "delete", **dune),
        change(7, 1, "ann", "movies", "insert", movie(title="Last", premiere="2020-2-21", genres=["Comedy"])),
        change(8, 1, "ann", "movies", "delete", key_title="emma", key_premiere="2020-2-21"),
        change(9, 1, "ann", "movies", "delete", key_title="last", key_premiere="2020-2-21"),
        change(10, 1, "ann", "movies", "insert", movie(title="Late", premiere="2020-2-21", genres=["Comedy"])),
    ]
    reasons, result = check(
        spark, make(spark, CATALOGUE_CHANGES, log), ctx.catalogues, ctx.accounts, ctx.countries, ctx.languages, tmp_path / "work"
    )
    assert reasons == dict.fromkeys(range(1, 10)) | {10: "invalid_value"}  # nothing is a comedy any more
    row = result.tables["movies"].collect()
    assert [(r.id, r.title, r.premiere, r.score, r.created_by, r.updated_by, r.last_seq) for r in row] == [
        (5, "Dune II", dt.date(2021, 9, 15), 7.0, "ann", "root", 3)
    ]
    assert sorted(result.outcomes.where("action = 'insert'").select(F.coalesce("target_id", F.lit(-1))).collect()) == [(-1,), (10,), (11,), (12,)]
