import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import toxicity as t


def labelled(spark, rows, seed):
    """Made-up texts of neutral words; toxic ones hold one to four invented bad words as well."""
    rng = np.random.default_rng(seed)
    docs, labels = [], []
    for i in range(rows):
        words = [f"{'abcdefgh'[rng.integers(8)]}{'xyzuvw'[rng.integers(6)]}{'klmnop'[rng.integers(6)]}" for _ in range(rng.integers(5, 80))]
        toxic = int(rng.random() < 0.15)
        words += [f"grrbad{'abcde'[rng.integers(5)]}" for _ in range(toxic * rng.integers(1, 5))]
        docs.append((i, " ".join(rng.permutation(words)), "clash"))
        labels.append((i, toxic))
    return spark.createDataFrame(docs, "doc_id long, text string, severity string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def rate(docs, model):
    return t.rate_toxicity(docs.select("doc_id", t.word_features("text").alias("words")), model)


def test_held_out_documents_are_told_apart(spark):
    model = t.train(*labelled(spark, 1_500, 1))
    docs, labels = labelled(spark, 1_500, 2)
    rows = rate(docs, model).join(labels.withColumnRenamed("toxic", "label"), "doc_id").collect()
    assert np.mean([r.toxic == bool(r.label) for r in rows]) > 0.99
    assert np.all(np.diff(model.thresholds) >= 0)
    few, many = (rate(spark.createDataFrame([(1, x)], "doc_id long, text string"), model).first().severity for x in ("grrbada", "grrbada grrbadb grrbadc grrbadd"))
    assert 0 < few < many <= 3


def test_odd_rows_and_tables(spark, odd_docs, no_docs):
    docs, labels = labelled(spark, 300, 3)
    model = t.train(docs, labels.union(spark.createDataFrame([(None, 1), (5, None)], labels.schema)))
    rated = rate(odd_docs, model)
    assert rated.count() == odd_docs.count() and rated.where("toxic OR toxic IS NULL").count() == 0
    assert rate(no_docs, model).count() == 0
    assert rate(docs, t.train(docs, labels.limit(0))).where("toxic").count() == 0


def test_a_small_share_of_many_labels_still_trains(spark):
    """Made-up texts; fewer than one label in ten thousand is used."""
    toxic = F.col("id") % 8 == 0
    rows = spark.range(6_000_000).select(F.col("id").alias("doc_id"), F.when(toxic, "grrbada").otherwise("kind").alias("text"), toxic.cast("int").alias("toxic"))
    model = t.train(rows, rows, max_rows=400)
    assert {(r.doc_id % 8 == 0, r.toxic) for r in rate(rows.limit(8), model).collect()} == {(True, True), (False, False)}


def test_labels_without_training_rows_are_an_error(spark, no_docs):
    docs, labels = labelled(spark, 20, 4)
    with pytest.raises(ValueError, match="20 labels"):
        t.train(docs, labels.withColumn("doc_id", F.col("doc_id") + 100))
    assert not t.train(no_docs, labels).weights.any()
