import hashlib
import string
from collections import defaultdict

from vitrine.llm import exact_duplicates as x

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(FOLD)].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i is not None and i == keep, digest) for i in ids]
    return sorted(out, key=str)


def test_odd_documents_match_brute_force(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, x.mark_copies(odd_docs).collect()), key=str) == brute_force(rows)


def test_split_buckets_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(x, "BUCKET_BYTES", 40)
    rows = [(i, f"Text {i % 37}" if i % 3 else "hot") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert sorted(map(tuple, x.mark_copies(docs).collect()), key=str) == brute_force(rows)


def test_equal_hashes_are_told_apart_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(x.F, "xxhash64", lambda *_: x.F.lit(5).cast("long"))
    rows = [(i, "abc"[i % 3]) for i in range(30)]
    kept = x.without_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(map(tuple, kept)) == [(27, "a"), (28, "b"), (29, "c")]


def test_kept_rows_are_whole(odd_docs, no_docs):
    kept = x.without_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({(r.text or "").translate(FOLD) for r in odd_docs.collect()})
    assert x.without_copies(no_docs).count() == x.mark_copies(no_docs).count() == 0


def test_directory_doubles_only_where_it_must():
    assert x.directory({0: 5}, 10, 3) == [0]
    # 3-bit prefixes: the lower half holds too much and splits again, the upper half does not.
    assert x.directory({0: 6, 2: 6, 7: 6}, 10, 3) == [0, 1, 2, 2]
    assert len(set(x.directory({0: 99}, 10, 3))) == 4
