import random

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm.quality_classifier import classify_quality, fit_quality, measures, rising_levels, with_statistics

WORDS = "river stone light winter market bridge story garden letter engine of the and to in a".split()


def made_up_documents(n):
    """Texts made up for the test: plain prose, and shouting, tables or one repeated word."""
    draw = random.Random(3)
    for i in range(n):
        words = [draw.choice(WORDS) for _ in range(draw.randint(30, 300))]
        bad = i % 4 == 0
        if bad:
            words = draw.choice([[w.upper() + "!!" for w in words], [w + " |" for w in words], words[:1] * len(words)])
        yield i, " ".join(words) + ".", int(not bad)


def test_held_out_documents_are_told_apart(spark):
    rows = list(made_up_documents(400))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = with_statistics(docs)
    scores = {r["doc_id"]: r["score"] for r in classify_quality(measured, docs.where("doc_id % 3 != 1")).collect()}
    assert len(scores) == 400 and all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[i] >= 0.5) == bool(good) for i, _, good in rows if i % 3 == 1]
    assert np.mean(held_out) > 0.95


def test_odd_documents_have_scores(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, None), (5, 1), (None, 1)], "doc_id long, quality int")
    scored = classify_quality(with_statistics(odd_docs), labels).toPandas()
    assert len(scored) == odd_docs.count() and scored.score.between(0, 1).all()
    assert classify_quality(with_statistics(no_docs), labels).count() == 0
    nothing = classify_quality(with_statistics(odd_docs), labels.where("false"))
    assert [r[0] for r in nothing.select("score").distinct().collect()] == [0.5]


def test_one_kind_of_label_gives_its_level(spark, odd_docs):
    labels = odd_docs.select("doc_id", F.lit(1).alias("quality"))
    assert classify_quality(with_statistics(odd_docs), labels).where("score < 0.9").isEmpty()


def test_order_and_partitions_do_not_matter(spark):
    docs = spark.createDataFrame(list(made_up_documents(80)), "doc_id long, text string, label int")
    rows = with_statistics(docs).join(docs, "doc_id")
    a, b = fit_quality(rows.coalesce(1)), fit_quality(rows.repartition(7))
    assert np.allclose(a.weights, b.weights, atol=1e-6)


def test_measures_of_an_empty_text_are_zero():
    assert not measures("").any() and np.isfinite(measures("x" * 100_000)).all()


def test_rising_levels_equal_pooling_by_hand():
    where, level = rising_levels(np.arange(5.0), np.array([0, 3, 1, 1, 2]), np.array([2, 4, 2, 4, 2]))
    assert level.tolist() == [0, 0.5, 1] and where.tolist() == [0, (4 + 4 + 12) / 10, 4]
