import os
import tempfile

from pyspark.sql import functions as F

from vitrine.operators.ingest import clean_movies
from vitrine.plans.initial_load import initial_load, read_current
from vitrine.sources.csv_feed import read_feed_csv
from vitrine.sources.tables import read_table
from vitrine.sources.workspace import new_run_dir
from vitrine.streaming.feed_ingest import start_feed_stream


def test_windows_1252_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="vitrine-csv-")
    # A made-up feed: padded headers, quoted commas, quotes, a newline, null tokens and cp1252 characters.
    text = (
        ' title , developer ,price\r\n'
        '"Café – €","A, B","1,299"\r\n'
        '"say ""hi""","line\nbreak",NA\r\n'
        ',#N/A,  5 \r\n'
    )
    with open(os.path.join(folder, "games.csv"), "wb") as fh:
        fh.write(text.encode("cp1252"))
    got = [r.asDict() for r in read_feed_csv(spark, folder).orderBy("line_no").collect()]
    assert got == [
        {"line_no": 0, "title": "Café – €", "developer": "A, B", "price": "1,299"},
        {"line_no": 1, "title": 'say "hi"', "developer": "line\nbreak", "price": None},
        {"line_no": 2, "title": None, "developer": None, "price": "  5 "},
    ]


def test_initial_load_guards_each_table(spark, sf001):
    root = new_run_dir(spark, "test_initial_load")
    first = {r.catalogue: (r.action, r.rows) for r in initial_load(spark, sf001, root).collect()}
    assert {a for a, _ in first.values()} == {"loaded"}
    second = {r.catalogue: (r.action, r.rows) for r in initial_load(spark, sf001, root).collect()}
    assert second == {k: ("skipped", n) for k, (_, n) in first.items()}


def test_songs_come_back_when_their_rival_loses(spark):
    from vitrine.operators.ingest import clean_songs
    from vitrine.sources.schemas import FEED_SCHEMAS
    from vitrine.streaming.feed_ingest import merge_batch

    # Made-up tracks: row 3 beats row 5 by track id, until row 1 beats row 3 by name.
    names = FEED_SCHEMAS["song_feed"].fieldNames()
    tracks = [(5, "t1", "Dune Walk"), (3, "t1", "Salt"), (1, "t2", "SALT"), (7, "t2", "Fern"), (8, None, None)]
    rows = [tuple({"line_no": n, "track_id": t, "track_name": title}.get(c) for c in names) for n, t, title in tracks]
    root = new_run_dir(spark, "test_song_merge")
    kept = []
    for part in (rows[:2], rows[2:3], rows[3:], rows[3:]):
        merge_batch(spark, spark.createDataFrame(part, FEED_SCHEMAS["song_feed"]), "songs", root)
        kept.append(sorted(r.id for r in read_current(spark, root, "songs").collect()))
    assert kept == [[3], [1, 5], [1, 5, 8], [1, 5, 8]]
    whole = clean_songs(spark.createDataFrame(rows, FEED_SCHEMAS["song_feed"]))
    assert sorted(map(tuple, read_current(spark, root, "songs").collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_streamed_ingest_equals_batch(spark, sf001):
    run = new_run_dir(spark, "test_stream_ingest")
    landing, root, ckpt = (os.path.join(run, d) for d in ("landing", "catalogues", "checkpoint"))
    feed = read_table(spark, sf001, "movie_feed")
    hi = feed.select(F.max("line_no")).first()[0]
    cuts = [0, hi // 3, 2 * hi // 3, hi + 1]
    for i in (2, 0, 1):
        feed.where((F.col("line_no") >= cuts[i]) & (F.col("line_no") < cuts[i + 1])).write.parquet(
            os.path.join(landing, f"part-{i}")
        )
        start_feed_stream(spark, os.path.join(landing, "*"), "movies", root, ckpt).awaitTermination()
    streamed = read_current(spark, root, "movies")
    batch = clean_movies(feed)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_streamed_request_log_equals_batch_dedupe(spark, sf001):
    from vitrine.sources.schemas import ASSESSMENT_CHANGES
    from vitrine.streaming.request_log import ordered_log, read_log, start_log_stream

    run = new_run_dir(spark, "test_request_log")
    landing, log_dir, ckpt = (os.path.join(run, d) for d in ("landing", "log", "checkpoint"))
    log = read_table(spark, sf001, "assessment_changes")
    hi = log.select(F.max("seq")).first()[0]
    cuts = [0, hi // 4, hi // 2, hi + 1]
    # Files arrive out of order, and the first file arrives twice.
    for n, i in enumerate((1, 0, 2, 1)):
        log.where((F.col("seq") >= cuts[i]) & (F.col("seq") < cuts[i + 1])).write.parquet(os.path.join(landing, f"f{n}-{i}"))
        start_log_stream(spark, os.path.join(landing, "*"), log_dir, ckpt, ASSESSMENT_CHANGES).awaitTermination()
    stored = read_log(spark, log_dir, ASSESSMENT_CHANGES)
    assert stored.count() == stored.select("seq").distinct().count() == log.select("seq").distinct().count()
    streamed, batch = ordered_log(stored).collect(), ordered_log(log).collect()
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, batch))


def test_json_listing_round_trip(spark, sf001):
    import datetime as dt
    import json

    from vitrine.operators.ingest import clean_catalogue
    from vitrine.sources.sinks import json_lines

    for table, keep_nulls in (("movies", True), ("books", False)):
        cat = clean_catalogue(spark, sf001, table)
        rows = {r.id: r.asDict() for r in cat.collect()}
        for r in json_lines(cat, "id", keep_nulls).collect():
            parsed = json.loads(r.json)
            want = {k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in rows[r.id].items()}
            if not keep_nulls:
                assert all(v is not None for v in parsed.values())
                want = {k: v for k, v in want.items() if v is not None}
            assert parsed == want


def test_initial_load_resumes_after_a_stop(spark, sf001):
    from vitrine.operators.ingest import clean_catalogue
    from vitrine.sources.sinks import new_version_path, write_parquet

    root = new_run_dir(spark, "test_initial_resume")
    # A run stopped after movies; books were written but empty.
    write_parquet(clean_catalogue(spark, sf001, "movies"), new_version_path(os.path.join(root, "movies")))
    write_parquet(clean_catalogue(spark, sf001, "books").limit(0), new_version_path(os.path.join(root, "books")))
    got = {r.catalogue: r.action for r in initial_load(spark, sf001, root).collect()}
    assert got == {"movies": "skipped", "books": "loaded", "games": "loaded", "songs": "loaded"}
    assert read_current(spark, root, "books").count() == clean_catalogue(spark, sf001, "books").count()


def test_jobs_read_stored_catalogues_like_feeds(spark, sf001):
    from vitrine import jobs

    root = new_run_dir(spark, "test_catalogue_dir")
    initial_load(spark, sf001, root)
    for job in (jobs.resolve_assessment_titles, jobs.search_movies, jobs.movie_genre_vocabulary):
        stored = sorted(map(tuple, job(spark, sf001, catalogue_dir=root).collect()))
        fresh = sorted(map(tuple, job(spark, sf001).collect()))
        assert stored == fresh, job.__name__
