import re
import textwrap

from vitrine.llm.licences import KNOWN_TEXTS, find_licenses, whole_texts


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: (r.whole_license, r.licenses, r.lines) for r in find_licenses(docs).collect()}


def test_every_known_text_is_found_whole(spark):
    result = found(spark, [text for _, text in KNOWN_TEXTS])
    assert [result[i][0] for i in range(len(KNOWN_TEXTS))] == [name for name, _ in KNOWN_TEXTS]


def test_spelling_case_punctuation_and_copyright_lines_do_not_matter(spark):
    mit = next(text for name, text in KNOWN_TEXTS if name == "MIT" and len(text) > 500)
    texts = [
        "MIT License\n\nCopyright (c) 2031 Some Body\n\n" + mit.upper().replace(",", " ,"),
        "Some prose.\nLicenced under the Apache Licence -- version 2.0\nMore prose.\nAll rights reserved",
        "We talked about the Apache License, Version 2.0, at length.",
        "Copyright 2031 Some Body",
    ]
    result = found(spark, texts)
    assert result[0] == ("MIT", ["MIT"], [])
    assert result[1] == (None, ["Apache-2.0", "proprietary"], [1, 3])
    assert result[2] == result[3] == (None, [], [])


def test_long_licences_are_found_however_they_are_wrapped_and_spelled(spark):
    texts = whole_texts()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= {n for n, _ in texts}
    changed = []
    for _, text in texts:
        paragraphs = re.split(r"\n\s*\n", text)
        changed += ["\n\n".join(textwrap.fill(p, width, break_on_hyphens=False, break_long_words=False) for p in paragraphs) for width in (33, 61, 10_000)]
        changed.append(text.upper().replace("LICENSE", "LICENCE").replace(",", " ,"))
        changed.append("Copyright Some Body\n\n" + text)
    result = found(spark, changed)
    wrong = {(texts[i // 5][0], i % 5, result[i][0]) for i in range(len(changed)) if result[i][0] != texts[i // 5][0]}
    assert not wrong


def test_odd_rows(odd_docs, no_docs):
    rows = find_licenses(odd_docs).collect()
    assert len(rows) == odd_docs.count() and not any(r.licenses for r in rows)
    assert find_licenses(no_docs).count() == 0
