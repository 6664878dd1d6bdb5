"""Similar names, implied tags and assessments of dropped duplicates, against brute force."""

from itertools import combinations

from vitrine import jobs
from vitrine.operators.relink import relink, survivors
from vitrine.operators.similar_names import part_keys, similar_names


def test_probable_duplicates_equal_comparing_all_pairs(spark, sf001):
    expected = {}
    parts = {"movies": [], "games": ["developer"], "songs": ["artist", "album_name"], "books": ["author"]}
    for table, more in parts.items():
        cut = []
        for r in jobs.catalogue(spark, sf001, table).collect():
            name = "|".join(" ".join(r[c].split()).lower() for c in ["title", *more])
            cut.append((r.id, r["premiere"] if table in ("movies", "games") else None, {name[i : i + 3] for i in range(max(len(name) - 2, 1))}))
        for (a, day_a, x), (b, day_b, y) in combinations(sorted(cut, key=lambda c: c[0]), 2):
            if day_a == day_b and 5 * len(x & y) >= 4 * len(x | y):
                expected[table.capitalize(), a, b] = len(x & y) / len(x | y)
    got = jobs.probable_duplicates(spark, sf001).collect()
    assert {(r.category, r.id_a, r.id_b): r.similarity for r in got} == expected and len(got) == len(expected)


def test_short_and_equal_names(spark, tmp_path):
    rows = [("x", 1, "ab"), ("x", 2, "ab"), ("x", 3, ""), ("x", 4, ""), ("y", 5, "ab"), ("x", 6, "abc"), ("x", 7, None)]
    got = similar_names(spark.createDataFrame(rows, "block string, id long, name string").where("name IS NOT NULL"), str(tmp_path / "w"))
    assert sorted((r.id_a, r.id_b, r.similarity) for r in got.collect()) == [(1, 2, 1.0), (3, 4, 1.0)]


def test_assessments_move_to_the_survivor(spark):
    dropped = spark.createDataFrame(
        [(2, "duplicate", 1), (3, "duplicate", 2), (4, "missing", None)], "line_no long, reason string, kept_id long"
    )
    moves = survivors(dropped, 2).selectExpr("'Songs' AS category", "*")
    assert sorted(map(tuple, moves.collect())) == [("Songs", 2, 1), ("Songs", 3, 1)]
    records = spark.createDataFrame([("Songs", 1, "One"), ("Books", 3, "Other")], "category string, id long, title string")
    rows = [
        (1, "Songs", 2, "two", "ann"), (2, "Songs", 3, "three", "ann"), (3, "Songs", 3, "three", "bob"), (4, "Songs", 1, "old", "bob"),
        (5, "Songs", 4, "gone", "ann"), (6, "Books", 3, "x", "ann"), (7, "Songs", 3, "three", "Bob"),
    ]
    assessed = spark.createDataFrame(rows, "id long, category string, id_number long, db_record string, created_by string")
    done = relink(assessed, records, moves)
    assert {r.id: (r.id_number, r.db_record, r.outcome) for r in done.collect()} == {
        1: (1, "One", "moved"), 2: (3, "three", "blocked"), 3: (3, "three", "blocked"), 4: (1, "old", "kept"),
        5: (4, "gone", "orphan"), 6: (3, "x", "kept"), 7: (1, "One", "moved"),
    }
    again = relink(done.drop("outcome"), records, moves)
    assert again.where("outcome = 'moved'").isEmpty() and again.count() == 7


def test_every_assessment_keeps_its_place_or_moves(spark, sf001):
    got = jobs.relink_orphan_assessments(spark, sf001)
    assert got.count() == jobs.read_table(spark, sf001, "assessments").count()
    assert got.where("outcome IN ('kept', 'moved')").groupBy("category", "id_number", "created_by").count().where("count > 1").isEmpty()


def test_common_words_bring_few_names_together(spark):
    words = ["alder", "birch", "cedar", "maple", "rowan", "hazel", "aspen", "larch", "olive", "beech"]
    # Names made up for the test: all share words with hundreds of others, but no two are similar.
    names = [(n, "x", " ".join(words[int(d)] for d in f"{n * 7919 % 10**6:06d}")) for n in range(2000)]
    keys = part_keys(spark.createDataFrame(names, "number long, block string, name string"), 80)
    wholes = keys.where("whole").selectExpr("key", "number AS other")
    met = keys.join(wholes, "key").where("number <> other").select("number", "other").distinct()
    assert met.count() < 2000 * 1999 / 20
