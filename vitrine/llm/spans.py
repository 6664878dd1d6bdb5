"""Exact span patterns for secrets and personal data, safe on texts of any length.

Each finder gives the leftmost, non-overlapping matches of its pattern as
(start, end) in code points. Where a plain search could take quadratic time on
a very long run of characters, the search is anchored so that it stays linear.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

Span = tuple[str, int, int]

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def assigned_secrets(text: str) -> Iterator[Span]:
    for m in _ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= 6:
            yield "assign", m.start(), m.end()


def access_keys(text: str) -> Iterator[Span]:
    return (("access", m.start(), m.end()) for m in _ACCESS.finditer(text))


def hex_strings(text: str) -> Iterator[Span]:
    return (("hex", m.start(), m.end()) for m in _HEX.finditer(text))


def emails(text: str) -> Iterator[Span]:
    """The local part is walked back from each host, so a long run without an @ costs nothing."""
    free = 0
    for m in _HOST.finditer(text):
        start = at = m.start()
        while start > free and not _NOT_LOCAL.match(text[start - 1]):
            start -= 1
        if start < at:
            yield "email", start, m.end()
            free = m.end()


def ip_addresses(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def card_numbers(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37:
            digits = re.sub(r"[\x20-]", "", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card", m.start(), m.end()


def phone_numbers(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
            yield "phone", m.start(), m.end()


class Taken:
    """The places that spans take up, kept in order so that a lookup needs few steps. Spans may overlap."""

    def __init__(self, spans: Iterable[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted((a, b) for _, a, b in spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def free(self, start: int, end: int) -> bool:
        """Whether start..end overlaps no span."""
        before = bisect_left(self.starts, end)
        return not before or self.ends[before - 1] <= start

    def add(self, start: int, end: int) -> None:
        """Take up start..end, which must be free."""
        at = bisect_left(self.starts, end)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def scan_texts(
    docs: DataFrame, find: Callable[[str], Iterable[tuple]], key: str, text: str, numbers: tuple[str, ...] = ("start", "end")
) -> DataFrame:
    """``key`` and the ``spans`` that ``find`` gives for each whole text; no rows are moved.

    A span has its kind and the ``numbers``, in the order of the tuples found.
    """
    rows = docs.select(key, text)
    span = StructType([StructField("kind", StringType()), *(StructField(n, IntegerType()) for n in numbers)])
    schema = StructType([rows.schema[0], StructField("spans", ArrayType(span))])
    names = ["kind", *numbers]
    wanted = pa.list_(pa.struct([("kind", pa.string()), *((n, pa.int32()) for n in numbers)]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, span)) for span in find(value.as_py() or "")] for value in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, wanted)], names=[key, "spans"])

    return rows.mapInArrow(scan, schema)


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
