import bisect
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sequence_checks import check_places
from tokenizers import Tokenizer

from vitrine.llm.jobs import default_ranks
from vitrine.llm.packing import pack, packing_plan, tokenise

CAPACITY = 64


@pytest.fixture(scope="module")
def vocabulary():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_join_to_the_tokens_of_the_whole_text(spark, odd_docs, vocabulary):
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    extra = spark.createDataFrame([(99, "it's <|endoftext|> a  b \n c")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(extra)
    pieces = defaultdict(list)
    for r in tokenise(docs, default_ranks(), CAPACITY).collect():
        pieces[r.doc_id].append(r)
    for doc_id, text in docs.collect():
        ids = vocabulary.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == ids
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert all(p.length == CAPACITY for p in parts[1:]) and 0 < parts[0].length <= CAPACITY


def best_fit_decreasing(lengths, capacity):
    """The number of sequences when each piece, longest first, goes where it fits best."""
    free = []
    for n in sorted(lengths, reverse=True):
        at = bisect.bisect_left(free, n)
        left = free.pop(at) if at < len(free) else capacity
        bisect.insort(free, left - n)
    return len(free)


def test_places_do_not_overlap_and_few_sequences_are_needed(spark):
    rng = random.Random(3)
    lengths = [min(CAPACITY, 1 + int(rng.expovariate(1 / 20))) for _ in range(3_000)] + [40] * 2_000
    rows = [(i, 0, n) for i, n in enumerate(lengths)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), CAPACITY).collect()
    assert len(packed) == len(rows)
    assert check_places(packed, CAPACITY) <= best_fit_decreasing(lengths, CAPACITY)


def test_exact_complements_fill_sequences():
    plan = packing_plan({60: 10, 4: 10, 30: 5, 20: 5, 14: 5}, 64)
    assert len({(s, f) for _, f, _, _, s, _ in plan}) and max(s for *_, s, _ in plan) <= 14
    used = Counter()
    for length, start, end, *_ in plan:
        used[length] += end - start
    assert used == {60: 10, 4: 10, 30: 5, 20: 5, 14: 5}


def test_empty_table(no_docs):
    pieces = tokenise(no_docs, default_ranks(), CAPACITY)
    assert pack(pieces, CAPACITY).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_very_long_runs_of_blanks(spark, vocabulary, blank):
    text = "a" + blank * 2_000_000 + "b"
    pieces = tokenise(spark.createDataFrame([(1, text)], "doc_id long, text string"), default_ranks(), CAPACITY)
    ids = b"".join(r.ids for r in pieces.orderBy("piece").collect())
    assert np.frombuffer(ids, "<u4").tolist() == vocabulary.encode(text, add_special_tokens=False).ids + [0]
