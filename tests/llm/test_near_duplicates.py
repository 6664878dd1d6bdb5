import random
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import near_duplicates as n


def multiset(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    union = sum((a | b).values())
    return sum((a & b).values()) / union if union else 1.0


def family(rng, size, words=120):
    """A made-up text and copies of it, each a few words away from an earlier one."""
    texts = [[f"w{rng.randrange(400)}" for _ in range(words)]]
    while len(texts) < size:
        copy = list(rng.choice(texts[-4:]))
        for _ in range(rng.randrange(1, 5)):
            copy[rng.randrange(words)] = f"edit{rng.randrange(10**6)}"
        texts.append(copy)
    return [" ".join(t) for t in texts]


def classes_by_brute_force(rows):
    """Each id with the largest id it reaches over pairs of similarity 0.8 or more."""
    sets, top = [multiset(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if find(i) != find(j) and similarity(sets[i], sets[j]) >= 0.8:
                top[min(find(i), find(j))] = max(find(i), find(j))
    return {rows[i][0]: rows[find(i)][0] for i in range(len(rows))}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [t for size in (1, 2, 3, 40) for t in family(rng, size)] + [" ".join(f"u{rng.random()}" for _ in range(30)) for _ in range(20)]
    texts += [texts[5].upper(), texts[5], "short text", "Short  text", "other text", ""]
    return list(enumerate(texts))


@pytest.mark.parametrize("unit_bytes", [n.UNIT_BYTES, 4_000])
def test_classes_match_brute_force(spark, monkeypatch, rows, unit_bytes):
    """The second run cuts groups into blocks that are compared in pairs."""
    monkeypatch.setattr(n, "UNIT_BYTES", unit_bytes)
    found = n.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: r.class_id for r in found} == classes_by_brute_force(rows)
    sizes = Counter(r.class_id for r in found)
    assert all(r.class_size == sizes[r.class_id] and r.kept == (r.doc_id == r.class_id) for r in found)


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(7)
    errors = []
    for _ in range(60):
        words = [rng.choice("abc") for _ in range(300)]
        a, b = " ".join(words), " ".join(words[:220] + [rng.choice("abcd") for _ in range(80)])
        one, other = n.signatures([a.encode(), b.encode()])
        errors.append((one == other).mean() - similarity(multiset(a), multiset(b)))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07


def test_signature_does_not_depend_on_the_batch():
    texts = [b"a b c d e f g " * 9, b"", b"x", b"one two three"]
    together = n.signatures(texts)
    assert all((n.signatures([t])[0] == s).all() for t, s in zip(texts, together))


def test_odd_and_missing_rows(odd_docs, no_docs):
    found = n.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(r.kept and r.class_id is None for r in found if r.doc_id is None)
    kept = n.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id IS NULL").count() == 2
    assert n.near_duplicates(no_docs).count() == n.without_near_duplicates(no_docs).count() == 0


def test_rows_that_share_an_id_are_told_apart_by_their_texts(spark):
    words = [f"word{i}" for i in range(60)]
    rows = [(5, " ".join(words)), (9, " ".join(words[:-1] + ["other"])), (5, "a text that nobody else has")]
    left = n.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect())) == sorted(rows[1:])
