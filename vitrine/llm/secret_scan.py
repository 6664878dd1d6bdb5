"""Secrets in texts: known forms, and strings that are new to a primed compressor.

A word costs few extra bytes when the text around it or a dictionary of usual
identifiers already holds its parts. A random key costs nearly as many bytes
as it has characters of information. So each candidate near a sensitive word
is compressed after its surroundings, and the extra bytes decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame

from vitrine.llm.spans import Span, Taken, access_keys, assigned_secrets, hex_strings, scan_texts

#: Identifiers and words that are usual near credentials and so are no secrets.
IDENTIFIERS = (
    "password passwd secret token api_key apikey access_key private_key client_secret authorization bearer "
    "credential username user_name user_id session_id connection string number value default example placeholder "
    "changeme undefined required optional parameter argument return function public static final const import "
    "export package version release configuration environment settings development production localhost "
    "application/json text/html charset=utf-8 Content-Type Accept-Encoding https://www. http:// .com/ .org/ .html "
    "container database server service endpoint request response header timeout callback listener controller"
)

#: Words that make a context sensitive, in any case.
_SENSITIVE = re.compile(r"password|passwd|secret|token|api_?key|credential|bearer|private.?key|client.?id|passphrase", re.I | re.A)
#: A value can follow "=" directly, as in NAME=value; at its end "=" is padding.
_RUN_START = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]")
_RUN = re.compile(r"[A-Za-z0-9+/_-]++(?:={1,2}(?![A-Za-z0-9+/_=-]))?")

#: From the end of a string to one that fills the next line, which may be quoted or written with \\n.
_NEXT_LINE = re.compile(
    r"""["'\x20\t+]{0,64}(?:\r?\n|\\n)["'\x20\t>]{0,64}([A-Za-z0-9+/_-]++={0,2})(?=["'\x20\t+,;]{0,64}(?:[\r\n]|\\n|\Z))"""
)
#: Bytes a character that letters in the case of a word must cost; in a short text a long word costs nearly as much.
WORD_COST = 1.15


@lru_cache(maxsize=1)
def _compressor():
    import zstandard

    primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=primed, write_checksum=False, write_content_size=False)


def novelty(before: str, candidate: str, after: str) -> float:
    """Extra compressed bytes for each character of the candidate, given what stands around it."""
    compress = _compressor().compress
    around = f"{before} {after} ".encode()
    return (len(compress(around + candidate.encode())) - len(compress(around))) / len(candidate)


def novel_strings(text: str, found: list[Span], reach: int = 48, context: int = 512, least: float = 0.7) -> Iterator[Span]:
    """Strings at most ``reach`` characters before or after a sensitive word that cost ``least`` bytes a character.

    They have 12 characters or more, hold a letter and overlap no span found
    before. Letters in the case of a word must cost ``WORD_COST``, since long
    words come near the usual limit. The lines that continue such a string, as in a key file,
    are found as well.
    """
    done, taken = 0, Taken(found)
    for word in _SENSITIVE.finditer(text):
        first = max(done, word.start() - reach)
        while first > done and _RUN.match(text[first - 1]):
            first -= 1
        for run_start in _RUN_START.finditer(text, first, word.end() + reach):
            start, end = _RUN.match(text, run_start.start()).span()
            if start < done:
                continue
            done = end
            if start < word.end() and end > word.start() or not is_novel(text, start, end, start, context, least):
                continue
            if taken.free(start, end):
                yield "novel", start, end
            for start, end in following_lines(text, start, end, context, least):
                done = end
                if taken.free(start, end):
                    yield "novel", start, end


def is_novel(text: str, start: int, end: int, block: int, context: int, least: float) -> bool:
    """Whether start..end is a secret by its cost; ``block`` is where the lines it belongs to begin."""
    run = text[start:end]
    if len(run) < 12 or not re.search("[A-Za-z]", run):
        return False
    like_word = run.isalpha() and (run[1:].islower() or run.isupper())
    # Blanks take the place of other copies, so that each copy is judged as if it stood alone.
    blank = " " * len(run)
    before = text[max(0, block - context - len(run)) : block].replace(run, blank)[-context:]
    after = text[end : end + context + len(run)].replace(run, blank)[:context] if start == block else ""
    return novelty(before, run, after) >= (max(least, WORD_COST) if like_word else least)


def following_lines(text: str, start: int, end: int, context: int, least: float) -> Iterator[tuple[int, int]]:
    """The lines after a secret that hold one novel string each, and a short last one of a wrapped block."""
    block, width = start, end - start
    while line := _NEXT_LINE.match(text, end):
        start, end = line.span(1)
        last = width >= 40 and end - start < 12 and (end - start) % 4 == 0
        if not last and not is_novel(text, start, end, block, context, least):
            return
        yield start, end
        if last:
            return


KINDS = ("assign", "access", "hex", "novel")


def secrets_in(text: str) -> list[Span]:
    """All spans of a text by start, then by kind as in ``KINDS``."""
    low = text.lower()
    sensitive = any(w in low for w in ("passw", "secret", "token", "api", "cred", "bearer", "private", "client", "passphrase"))
    found = [*access_keys(text), *hex_strings(text)] + (list(assigned_secrets(text)) if sensitive else [])
    found += novel_strings(text, found) if sensitive else []
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end in code points; end exclusive) for every row, in the order of ``docs``.

    NULL and empty texts have no spans. Texts are scanned whole.
    """
    return scan_texts(docs, secrets_in, key, text)
