"""Licence detection by canonical digest: texts that say the same thing get the same digest."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_texts() -> list[tuple[str, str]]:
    """Licence id and text of the long licences in ``license_texts``, also without the advice after their terms."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files(__package__).joinpath("license_texts").iterdir()}
    found, end = list(texts.items()), "END OF TERMS AND CONDITIONS"
    for name, text in texts.items():
        if end in text:
            terms = text[: text.index(end)]
            found += [(name, terms), (name, terms + end)]
    return found + bsd_texts(texts["BSD-3-Clause"])


def bsd_texts(regents: str) -> list[tuple[str, str]]:
    """The BSD licences of two and three clauses in the wordings in use, from the first one."""
    regents = regents[regents.index("Redistribution and use") :]
    found = [("BSD-3-Clause", regents)]
    for liable in ("HOLDER", "OWNER", "HOLDERS"):
        text = regents.replace("the University", "the copyright holder").replace("REGENTS AND", "COPYRIGHT HOLDERS AND")
        text = text.replace("REGENTS OR", f"COPYRIGHT {liable} OR")
        found += [("BSD-3-Clause", text), ("BSD-2-Clause", re.sub(r"3\. Neither.*?permission\.\n", "", text, flags=re.S))]
    found += [(name, re.sub(r"(?m)^[123]\. ", "* ", text)) for name, text in found]
    return found + [(name, f"All rights reserved.\n{text}") for name, text in found]


#: Licence id and the texts by which it is known: short notices and whole licences.
KNOWN_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\")"),
    ("Apache-2.0", "This work is licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This work is licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GPL, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("proprietary", "All rights reserved."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n"
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
        "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
        "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:\nThe above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    *whole_texts(),
)

#: Spellings that count as equal, after lower-casing: the first becomes the second. Two spaces part two words.
SPELLINGS = (("organisation", "organization"), ("noncommercial", "non  commercial"), ("merchantibility", "merchantability"), ("version", "v"), ("https", "http"))

#: Canonical lines that name a copyright holder, and titles such as "The MIT License (MIT)". A wrapped sentence of a
#: licence can begin with "copyright" or "(c)" too; the words that then follow tell it from a notice.
NOTICE_LINE = (
    r"^ (?:copyright|c)  (?!(?:holders?|notices?|owners?|ownership|laws?|line|disclaimer|interest|resulting|permission|license"
    r"|treaty|doctrines|patent|statement|and|or|on|of|if|are|also|like|those|under|you|representations|the  (?:software|library)) )"
    r"|^ (?:the  )?(?:mit|isc|(?:(?:new|modified|simplified|[23]  clause)  )?bsd(?:  [23]  clause)?)  license (?: (?:mit|isc) )?$"
)


def canonical_line(line: Column) -> Column:
    """Lower case, one spelling, no punctuation; every word has a space on either side."""
    line = F.replace(F.replace(F.lower(line), F.lit("©"), F.lit(" copyright ")), F.lit("licenc"), F.lit("licens"))
    line = F.concat(F.lit(" "), F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", "  ")), F.lit(" "))
    for other, usual in SPELLINGS:
        line = F.replace(line, F.lit(f" {other} "), F.lit(f" {usual} "))
    return line


def canonical_lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), canonical_line)


def whole_forms(lines: Column) -> Column:
    """The canonical forms of a whole text, from that of its lines: without copyright notices, and with every word.

    The second one is the same however the text is wrapped, also when a notice shares its line with other words.
    """
    lines = F.filter(lines, lambda line: line != "  ")
    return F.array(F.array_join(F.filter(lines, lambda line: ~line.rlike(NOTICE_LINE)), ""), F.array_join(lines, ""))


def known_digests(docs: DataFrame, known: tuple[tuple[str, str], ...] = KNOWN_TEXTS) -> DataFrame:
    """Licence by digest: one row for each different form of a known text."""
    texts = docs.sparkSession.createDataFrame(list(known), "license string, text string")
    forms = texts.select("license", F.explode(whole_forms(canonical_lines(F.col("text")))).alias("form")).where("form != ''")
    return forms.groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("license").alias("license"))


def find_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", known: tuple[tuple[str, str], ...] = KNOWN_TEXTS
) -> DataFrame:
    """Licences stated in each document, found by joining digests with those of the known texts.

    Looked up are the whole text and each of its lines, since a notice usually
    stands on a line of its own. One row comes back for every document, with

    * whole_license: the licence whose text the document is, or NULL;
    * licenses: the different licences found, sorted;
    * lines: the numbers (from 0) of the lines that are licence notices.

    NULL and empty texts have no licence. Findings belong to the text, so rows
    with equal texts get the same answer, with or without a key. Only ``key``
    and ``text`` are read.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    same = F.sha2(value, 256)
    lines = docs.select(same.alias("_vt_same"), canonical_lines(value).alias("_vt_lines"))
    units = lines.select(
        "_vt_same", F.posexplode(F.concat(whole_forms(F.col("_vt_lines")), "_vt_lines")).alias("unit", "passage")
    )
    digests = units.select("_vt_same", "unit", F.sha2("passage", 256).alias("digest"))
    # The known texts are a constant of this module, or a list the caller holds in memory.
    hits = digests.join(F.broadcast(known_digests(docs, known)), "digest")
    found = hits.groupBy("_vt_same").agg(
        F.min(F.when(F.col("unit") < 2, F.col("license"))).alias("whole_license"),
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.array_sort(F.collect_set(F.when(F.col("unit") > 1, F.col("unit") - 2))).alias("lines"),
    )
    none = F.array().cast("array<string>"), F.array().cast("array<int>")
    return (
        docs.select(F.col(key), same.alias("_vt_same"))
        .join(found, "_vt_same", "left")
        .select(key, "whole_license", F.coalesce("licenses", none[0]).alias("licenses"), F.coalesce("lines", none[1]).alias("lines"))
    )
