import os

import numpy as np

import corpus_pipeline
from sequence_checks import check_places


def test_stages_hand_on_whole_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[3] == counts[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_sequences_hold_the_sources_as_mixed(spark):
    """The small source is a fifth of all rows; mixing spreads its 250 blocks over the first 917 of 1,250."""
    rng = np.random.default_rng(5)
    rows = [(i, "word " * int(rng.integers(5, 900)), "small" if i % 5 == 0 else "large") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    mixed = corpus_pipeline.mix(spark, docs, "")
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").drop("ids").toPandas()
    assert sorted(packed.doc_id) == list(range(20_000))
    sequences = check_places(packed.itertuples(), corpus_pipeline.CAPACITY)
    assert sorted(packed.sequence_id.unique()) == list(range(sequences))
    share = (packed.doc_id % 5 == 0).groupby(packed.sequence_id * 10 // sequences).mean()
    # The stretch in which the small source runs out reaches from the sixth tenth into the eighth.
    assert np.allclose(share[:6], 250 / 917, atol=0.03) and share[9] == 0
