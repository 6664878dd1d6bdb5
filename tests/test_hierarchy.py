from pyspark.sql import functions as F

from vitrine.operators.hierarchy import check_pairs, check_patch_hierarchy, infer_genre
from vitrine.sources.schemas import PAYLOAD_SCHEMAS


def stored_songs(spark):
    return spark.createDataFrame(
        [(1, "pop", "dance pop"), (2, "rap", "trap"), (3, "rock", "hard rock"), (4, "Rock", "classic rock"),
         (5, "edm", "trap"), (6, None, "lofi")],
        "id bigint, playlist_genre string, playlist_subgenre string",
    )


def song_payload(genre, sub):
    values = {f.name: None for f in PAYLOAD_SCHEMAS["songs"].fields}
    values.update(playlist_genre=genre, playlist_subgenre=sub)
    return tuple(values[f.name] for f in PAYLOAD_SCHEMAS["songs"].fields)


def patches(spark, rows):
    schema = f"seq bigint, song struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in PAYLOAD_SCHEMAS['songs'].fields)}>, old_genre string, old_subgenre string"
    return spark.createDataFrame([(i, song_payload(g, s), og, os) for i, (g, s, og, os) in enumerate(rows)], schema)


def test_patch_hierarchy_cases(spark):
    rows = [
        (None, None, "pop", "dance pop"),        # nothing to check
        ("rap", None, "pop", "dance pop"),       # new genre with the old subgenre: (rap, dance pop) is no pair
        (None, "hard rock", "pop", "dance pop"), # rock's subgenre under a pop song: parent differs
        ("ROCK ", None, None, None),             # genre alone, no old subgenre: genre exists
        ("jazz", None, None, None),              # unknown genre
        ("rap", "Trap", "pop", "dance pop"),     # both given: a stored pair
        ("pop", "trap", "pop", "dance pop"),     # both given: not a pair
        (None, "trap", None, None),              # subgenre alone fills the missing genre from the lowest id
        (None, "nope", "pop", None),             # unknown subgenre
        ("rap", None, "pop", "trap"),            # new genre with the old subgenre: a stored pair
    ]
    got = {r.seq: (r.hier_reason, r.new_genre, r.new_subgenre)
           for r in check_patch_hierarchy(patches(spark, rows), stored_songs(spark)).collect()}
    assert got == {
        0: (None, None, None),
        1: ("unknown_pair", "rap", None),
        2: ("genre_mismatch", None, "hard rock"),
        3: (None, "rock", None),
        4: ("unknown_genre", "jazz", None),
        5: (None, "rap", "trap"),
        6: ("unknown_pair", "pop", "trap"),
        7: (None, "rap", "trap"),
        8: ("unknown_subgenre", None, "nope"),
        9: (None, "rap", None),
    }


def test_inference_and_pair_check(spark):
    reqs = spark.createDataFrame(
        [(1, None, "Trap"), (2, "", "lofi"), (3, " Rock ", None), (4, None, None), (5, "pop", "hard rock")],
        "seq bigint, g string, s string",
    )
    inferred = infer_genre(reqs, stored_songs(spark), F.col("g"), F.col("s"))
    got = {r.seq: r.genre for r in inferred.collect()}
    assert got == {1: "rap", 2: None, 3: "rock", 4: None, 5: "pop"}
    checked = {r.seq: r.hier_reason for r in check_pairs(inferred, stored_songs(spark), F.col("genre"), F.col("s")).collect()}
    assert checked == {1: None, 2: None, 3: None, 4: None, 5: "unknown_pair"}
