import random
import re
from collections import Counter

from vitrine.llm.quality_rules import Rule, rate_quality


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_measures_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab c\n# é") for _ in range(rng.randrange(200))) for _ in range(300)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for docs in (made, odd_docs):
        rated = rate_quality(docs).collect()
        assert len(rated) == docs.count()
        for r in rated:
            assert tuple(r[m] for m in MEASURES) == brute_force(r.text)
    assert rate_quality(no_docs).count() == 0


def test_rules_name_what_failed(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog of it"), (2, "### $$$ the")], "doc_id long, text string")
    rules = (Rule("n_words", low=5), Rule("symbol_share", high=0.1))
    failed = {r.doc_id: (r.failed, r.kept) for r in rate_quality(docs, rules=rules).collect()}
    assert failed == {1: ([], True), 2: (["n_words", "symbol_share"], False)}
