import random

from vitrine import jobs
from vitrine.functions.domains import PRIV_RATE
from vitrine.operators.recommend import fit_rates, held_out_error, known_rates, recommend


def made_up(spark):
    # Made-up users who like one category better, and records of different quality.
    rnd = random.Random(4)
    rows = []
    for user in range(40):
        for category in ("Books", "Movies"):
            for record in rnd.sample(range(30), rnd.choice([0, 5, 29])):
                rate = 3 + (user % 2 == (category == "Books")) * 2 + record // 12 + rnd.choice([-1, 0, 0])
                label = rnd.choice([None, "no such label", *[PRIV_RATE[min(6, max(0, rate - 1))]] * 6])
                rows.append((len(rows), f"u{user}", category, record, label))
    table = spark.createDataFrame(rows, "id long, created_by string, category string, id_number long, priv_rate string")
    known = spark.createDataFrame([(c, i) for c in ("Books", "Movies") for i in range(28)], "category string, id long")
    return rows, table, known


def test_best_records_match_scoring_every_pair(spark):
    rows, table, known = made_up(spark)
    model = fit_rates(known_rates(table))
    got = {(r.created_by, r["rank"]): r for r in recommend(table, known, model).collect()}
    rated = {(c, i) for _, _, c, i, label in rows if label in PRIV_RATE}
    users = {u for _, u, _, _, label in rows if label in PRIV_RATE}
    seen = {(u, c, i) for _, u, c, i, _ in rows}
    pairs = [(u, c, i) for u in users for c, i in rated if i < 28 and (u, c, i) not in seen]
    frame = spark.createDataFrame(pairs, "created_by string, category string, id_number long")
    best = {}
    for r in model.expected(frame).collect():
        best.setdefault(r.created_by, []).append(r.expected)
    want = {(u, k + 1): min(7, max(1, x)) for u, xs in best.items() for k, x in enumerate(sorted(xs, reverse=True)[:10])}
    assert set(got) == set(want)
    assert all(abs(got[k].predicted - x) < 1e-9 for k, x in want.items())
    assert not {(r.created_by, r.category, r.id_number) for r in got.values()} & seen


def test_held_out_rates_are_predicted_better_than_by_the_mean(spark, sf001):
    error = held_out_error(known_rates(made_up(spark)[1])).first()
    assert error.error < 0.8 * error.mean_error
    error = held_out_error(known_rates(jobs.read_table(spark, sf001, "assessments"))).first()
    assert error.error <= 1.1 * error.mean_error
