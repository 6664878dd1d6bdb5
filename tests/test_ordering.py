import random

from vitrine.operators.keys import first_claims
from vitrine.operators.ordinal import last_before, number_in_order, running_max_before


def test_number_in_order_matches_sorting(spark):
    rnd = random.Random(7)
    seqs = rnd.sample(range(0, 5000), 300)
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    got = {r.seq: r.n for r in number_in_order(df, "seq", "n", start=10, block=64).collect()}
    assert got == {s: 10 + i for i, s in enumerate(sorted(seqs))}


def test_sparse_orders_of_any_size(spark):
    rnd = random.Random(8)
    seqs = sorted({rnd.randrange(1 << 62) for _ in range(300)} | {0, 1, 2, (1 << 63) - 1})
    df = spark.createDataFrame([("k", s, i) for i, s in enumerate(seqs)], "k string, seq bigint, i bigint")
    got = last_before(number_in_order(df, "seq", "n"), ["k"], "seq", "i", "prev").collect()
    assert {r.i: (r.n, r.prev) for r in got} == {i: (i + 1, i - 1 if i else None) for i in range(len(seqs))}


def test_running_max_before(spark):
    rnd = random.Random(3)
    data = [(s, rnd.randint(0, 1000)) for s in rnd.sample(range(0, 4000), 200)]
    df = spark.createDataFrame(data, "seq bigint, v bigint")
    got = {r.seq: r.m for r in running_max_before(df, "seq", "v", "m", block=32).collect()}
    ordered = sorted(data)
    best, want = None, {}
    for s, v in ordered:
        want[s] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_last_before_matches_a_scan(spark):
    rnd = random.Random(11)
    data = []
    for s in rnd.sample(range(0, 3000), 400):
        # Made-up keys and setter values; most rows set nothing.
        data.append((rnd.choice("abc"), s, rnd.choice([None, None, True, False])))
    df = spark.createDataFrame(data, "k string, seq bigint, v boolean")
    got = {r.seq: r.prev for r in last_before(df, ["k"], "seq", "v", "prev", block=50).collect()}
    want, last = {}, {}
    for k, s, v in sorted(data, key=lambda t: t[1]):
        want[s] = last.get(k)
        if v is not None:
            last[k] = v
    assert got == want


def brute_claims(rows, nkeys):
    taken = [set() for _ in range(nkeys)]
    wins = []
    for r in sorted(rows):
        o, keys = r[0], r[1:]
        if any(k is not None and k in taken[i] for i, k in enumerate(keys)):
            continue
        wins.append(o)
        for i, k in enumerate(keys):
            if k is not None:
                taken[i].add(k)
    return sorted(wins)


def test_first_claims_multi_key_matches_sequential(spark):
    rnd = random.Random(5)
    for trial in range(3):
        rows = [(o, rnd.choice([None, 1, 2, 3, 4]), rnd.choice([None, "x", "y", "z"])) for o in rnd.sample(range(100), 40)]
        df = spark.createDataFrame(rows, "o bigint, a bigint, b string")
        got = sorted(r.o for r in first_claims(df, "o", [["a"], ["b"]]).collect())
        assert got == brute_claims(rows, 2), trial


def test_first_claims_chain(spark):
    # A chain where the second row loses and so the third wins.
    rows = [(1, 10, "x"), (2, 20, "x"), (3, 20, "y"), (4, 30, "y")]
    df = spark.createDataFrame(rows, "o bigint, a bigint, b string")
    assert sorted(r.o for r in first_claims(df, "o", [["a"], ["b"]]).collect()) == [1, 3]
