import hashlib
import random
from collections import defaultdict

import pytest

from vitrine.llm.prefix_trie import RESULT, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def expected(conversations):
    """All nodes, by listing every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        ends[turns].append(conv_id)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        childless = [m for m in below if not any(len(o) > len(m) and o[: len(m)] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        children = sum(len(m) == len(node) + 1 for m in below)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), children, len(childless), saved, digest))
    return sorted(rows, key=str)


def trie(spark, conversations):
    rows = [(*row, "clash") for row in conversations]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3).withColumnRenamed("depth", "n_convs"))
    assert tuple(found.columns) == RESULT
    return sorted(map(tuple, found.collect()), key=str)


@pytest.fixture(params=["1", "4", "13"])
def partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)


def test_nodes_equal_listing_every_beginning(spark, partitions):
    """Chat turns made up for the test; few words, so that many conversations begin alike."""
    draw = random.Random(int(partitions))

    def talk():
        return [(draw.choice("ua"), draw.choice(["hi", "yes", "é"])) for _ in range(draw.randint(0, 6))]

    conversations = [(i * 1000, talk()) for i in range(120)]
    conversations += [(i * 7 + 1, [("u", "hi"), ("a", "yes")]) for i in range(60)]  # a common conversation
    assert trie(spark, conversations) == expected(conversations)


def test_odd_conversations(spark):
    """NULL roles, texts and turns, no turns, a very long conversation, and roles that run into texts."""
    conversations = [
        (1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (5, [("ab", "c")]), (6, [("a", "bc")]), (7, [("a", ":bc")]),
        (8, [("u", f"turn {i}") for i in range(300)]), (9, [("u", f"turn {i}") for i in range(299)]), (-5, [("u", "x" * 200_000)]),
    ]
    assert trie(spark, conversations) == expected(conversations)


def test_no_conversations(spark):
    assert trie(spark, []) == []
    assert trie(spark, [(None, [("u", "hi")])]) == []
