from collections import Counter, defaultdict

from vitrine.llm.sharding import ring_owners, ring_segments, shard_documents


def test_every_row_has_one_slot_and_shards_are_even(spark, odd_docs):
    many = spark.range(5_000).selectExpr("id AS doc_id", "'t' AS text")
    for docs, shards in ((many, 24), (odd_docs, 7), (many.limit(3), 24)):
        placed = shard_documents(docs, shards)
        slots = defaultdict(list)
        for row in placed.select("shard", "slot").collect():
            slots[row.shard].append(row.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        sizes = [len(slots[k]) for k in range(shards)]
        assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1


def test_keys_stay_where_the_ring_puts_them_unless_the_shard_is_full():
    counts = {cell: 1 + cell % 3 for cell in range(0, 1 << 14, 5)}
    owners = ring_owners(24)
    own = Counter()
    for cell, n in counts.items():
        own[owners[cell]] += n
    bound = sum(counts.values()) // 24 + 1
    overflow = sum(max(0, n - bound + 1) for n in own.values())
    moved = sum(end - start for cell, start, end, shard, _ in ring_segments(counts, 24) if shard != owners[cell])
    assert moved <= overflow


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'t' AS text")
    before, after = ({r.doc_id: r.shard for r in shard_documents(docs, n).collect()} for n in (20, 21))
    assert sum(before[i] != after[i] for i in before) < 0.3 * len(before)


def test_empty_table(no_docs):
    assert shard_documents(no_docs, 4).count() == 0
