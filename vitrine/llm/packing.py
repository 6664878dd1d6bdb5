"""Packing tokenised documents into sequences of fixed capacity by exact complements, then best fit.

Only the number of pieces of each length matters for the plan, so the plan is
made on at most ``capacity`` counts, whatever the number of documents, and
Spark then hands the pieces to the planned places.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.ranks import rank_in_groups
from vitrine.llm.storage import in_slices, stored
from vitrine.operators.ordinal import total_before

#: Split pattern and special tokens of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLACES = "_vt_length long, _vt_from long, _vt_to long, _vt_times int, _vt_sequence long, _vt_offset long"


@lru_cache(maxsize=1)
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def _plain_tokenizer(ranks_file: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")


def _token_ids(text: str, ranks_file: str) -> np.ndarray:
    """Ids of a whole text. The fast encoder gives up on runs of about a million blanks; the plain one takes them."""
    try:
        return _encoding(ranks_file).encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
    except ValueError:
        return np.array(_plain_tokenizer(ranks_file).encode(text, add_special_tokens=False).ids, dtype="<u4")


def tokenise(docs: DataFrame, ranks_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens: ``PIECES``.

    A document is the ids of its whole text, then ``end_id``. Of a longer one
    the first piece takes the remainder and all others are full. ``ids`` holds
    little-endian unsigned 32-bit ids. NULL text counts as empty, so every
    document has at least one piece. Rows that share an id give their pieces
    each, and an empty table gives an empty result. The vocabulary must be
    readable on every executor, as ranks at ``ranks_file`` and as JSON beside it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
        )
        for batch in in_slices(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = _token_ids(text.as_py() or "", ranks_file)
                data = ids.tobytes() + end_id.to_bytes(4, "little")
                total = len(ids) + 1
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                rows += [
                    (doc_id, k, a, b - a, data[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))
                ]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


class _Stock:
    """Pieces still to place, by length, with lookups of one to three lengths that fill a gap exactly."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n

    def pair(self, gap: int) -> list[int] | None:
        """The two lengths that add up to ``gap``, the most uneven pair first."""
        short = np.arange(1, gap // 2 + 1)
        both = (self.left[short] > 0) & (self.left[gap - short] > 0)
        if gap % 2 == 0 and len(both):
            both[-1] = self.left[gap // 2] > 1
        found = np.flatnonzero(both)
        return [gap - int(short[found[0]]), int(short[found[0]])] if len(found) else None

    def complement(self, gap: int) -> list[int] | None:
        if self.left[gap]:
            return [gap]
        if two := self.pair(gap):
            return two
        for length in np.flatnonzero(self.left[:gap])[::-1].tolist():
            if 3 * length < gap:
                break
            self.left[length] -= 1
            two = self.pair(gap - length)
            self.left[length] += 1
            if two:
                return [length, *two]
        return None

    def fill(self, longest: int, gap: int) -> Counter:
        """One sequence that starts with ``longest``: exact complements first, else the best fit and again."""
        taken = [longest]
        self.left[longest] -= 1
        while gap:
            if not (more := self.complement(gap)):
                fits = np.flatnonzero(self.left[: gap + 1])
                if not len(fits):
                    break
                more = [int(fits[-1])]
            taken += more
            gap -= sum(more)
            np.subtract.at(self.left, more, 1)
        np.add.at(self.left, taken, 1)
        return Counter(taken)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces, as rows of ``PLACES``.

    Each row says: of the pieces with this length, those ranked from.. to go
    ``times`` to a sequence, beginning at ``sequence`` and ``offset``. A
    filling found once is repeated as often as the counts allow, so the plan
    grows with the number of different lengths, not of pieces.
    """
    stock, used, sequence, places = _Stock(counts, capacity), Counter(), 0, []
    for longest in range(capacity, 0, -1):
        while stock.left[longest]:
            filling = stock.fill(longest, capacity - longest)
            repeat = min(int(stock.left[length]) // times for length, times in filling.items())
            offset = 0
            for length, times in filling.items():
                places.append((length, used[length], used[length] + repeat * times, times, sequence, offset))
                used[length] += repeat * times
                stock.left[length] -= repeat * times
                offset += times * length
            sequence += repeat
    return places


def pack(pieces: DataFrame, capacity: int, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; all columns of ``pieces`` pass through.

    ``length`` must lie between 1 and ``capacity``. ``pieces`` is read three
    times and should be a stored table. Pieces that agree in length and order
    columns are interchangeable. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = pieces.sparkSession.createDataFrame(packing_plan(counts, capacity), PLACES)
    among = F.col("_vt_rank") - F.col("_vt_from")
    cells = min(1024, 64 + max(counts.values(), default=0) // 250_000)  # the most common length sets how finely it is dealt
    return (
        rank_in_groups(pieces, "length", list(order), "_vt_rank", cells)
        .join(
            F.broadcast(places),  # bounded by the number of different lengths
            (F.col("length") == F.col("_vt_length"))
            & (F.col("_vt_rank") >= F.col("_vt_from"))
            & (F.col("_vt_rank") < F.col("_vt_to")),
        )
        .withColumn("sequence_id", F.col("_vt_sequence") + F.floor(among / F.col("_vt_times")))
        .withColumn("offset", F.col("_vt_offset") + among % F.col("_vt_times") * F.col("length"))
        .drop("_vt_rank", "_vt_length", "_vt_from", "_vt_to", "_vt_times", "_vt_sequence", "_vt_offset")
    )


def _places_in_stretch(pieces: pa.Table, capacity: int) -> pa.Table:
    """Places for the pieces of one stretch; its sequences are numbered by the position of their longest piece."""
    position, part, length = (pieces[c].to_numpy() for c in ("position", "piece", "length"))
    in_order = np.lexsort((part, position))
    by_length = in_order[np.argsort(length[in_order], kind="stable")]
    lengths, first, counts = np.unique(length[by_length], return_index=True, return_counts=True)
    first_of = dict(zip(lengths.tolist(), first.tolist()))
    sequence, offset = np.zeros(len(length), dtype=np.int64), np.zeros(len(length), dtype=np.int64)
    for n, start, end, times, number, at in packing_plan(dict(zip(lengths.tolist(), counts.tolist())), capacity):
        rows, among = by_length[first_of[n] + start : first_of[n] + end], np.arange(end - start)
        sequence[rows], offset[rows] = number + among // times, at + among % times * n
    leads = in_order[offset[in_order] == 0]  # a sequence begins with its longest piece
    number = np.empty(len(leads), dtype=np.int64)
    number[sequence[leads]] = np.arange(len(leads))
    return pa.table(
        {"_vt_piece": pieces["_vt_piece"], "_vt_stretch": pieces["_vt_stretch"], "_vt_number": number[sequence], "offset": offset}
    )


def pack_in_order(pieces: DataFrame, positions: DataFrame, capacity: int, stretch: int = 4096) -> DataFrame:
    """Like ``pack``, but the sequences follow the order of the documents.

    ``positions`` has doc_id and position for every document. Each stretch of
    so many positions is packed by itself, and its sequences come before those
    of the next one, so any stretch of ``sequence_id`` holds the documents,
    and the mix of sources, of the same stretch of positions. Documents that
    share an id share the first of their positions.
    """
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn("_vt_piece", F.monotonically_increasing_id()), "pieces")
    first = positions.groupBy(F.col("doc_id").alias("_vt_doc")).agg(F.min("position").cast("long").alias("position"))
    placed = stored(
        pieces.join(first, F.col("doc_id").eqNullSafe(F.col("_vt_doc")))
        .select("_vt_piece", "piece", "length", "position", F.floor(F.col("position") / stretch).alias("_vt_stretch"))
        .groupBy("_vt_stretch")
        .applyInArrow(
            lambda part: _places_in_stretch(part, capacity), "_vt_piece long, _vt_stretch long, _vt_number long, offset long"
        ),
        "places",
    )
    sizes = placed.groupBy("_vt_stretch").agg((F.max("_vt_number") + 1).alias("_vt_n"))
    bases = total_before(sizes, [], "_vt_stretch", "_vt_n", "_vt_base", F.sum, 1 << 16).select("_vt_stretch", "_vt_base")
    numbered = placed.join(bases, "_vt_stretch").select(
        "_vt_piece", (F.coalesce("_vt_base", F.lit(0)) + F.col("_vt_number")).alias("sequence_id"), "offset"
    )
    return pieces.join(numbered, "_vt_piece").drop("_vt_piece")
