from collections import Counter

from vitrine.llm.mixing import in_mixed_order, mix_sources, one_cycle, stretches, whole_shares


def test_a_source_is_never_a_block_away_from_its_share():
    shares = whole_shares({"a": 0.61, "b": 0.2, "c": 0.1, "d": 0.05, "e": 0.04}, 1000)
    length = sum(shares.values())
    order = {slot: s for s, slots in one_cycle(shares).items() for slot in slots}
    assert length == 1000 and sorted(order) == list(range(length))
    seen = Counter()
    for slot in range(length):
        seen[order[slot]] += 1
        assert all(abs(seen[s] - (slot + 1) * n / length) < 1 for s, n in shares.items())


def test_stretches_place_every_block_once():
    blocks = {"a": 4000, "b": 37, None: 900, "d": 1}
    taken = []
    for source, first, end, share, cycle, start, slots in stretches(blocks, dict.fromkeys(blocks, 1.0), 100):
        for block in range(first, end):
            times, nth = divmod(block - first, share)
            taken.append((source, block, start + times * cycle + slots[nth]))
    assert sorted(t[2] for t in taken) == list(range(sum(blocks.values())))
    assert {(s, b) for s, b, _ in taken} == {(s, b) for s, n in blocks.items() for b in range(n)}


def test_rows_are_interleaved_at_their_weights(spark):
    docs = spark.range(9_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'small', 'large') AS source")
    rows = sorted(mix_sources(docs, {"small": 1, "large": 1}, block_rows=4).collect(), key=lambda r: r.position)
    assert len({r.position for r in rows}) == 9_000
    early = Counter(r.source for r in rows[:4_000])
    assert abs(early["small"] - 2_000) <= 4
    assert all(r.release <= r.position // 4 < r.deadline for r in rows)


def test_odd_rows_pass_through_in_order(odd_docs, no_docs):
    laid = in_mixed_order(odd_docs)
    assert laid.columns == odd_docs.columns
    assert sorted(map(str, laid.collect())) == sorted(map(str, odd_docs.collect()))
    assert in_mixed_order(no_docs).count() == mix_sources(no_docs).count() == 0
