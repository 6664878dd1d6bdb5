"""Near-duplicate classes by BagMinHash signatures, banding and exact multiset overlap.

A document is the multiset of its five-word shingles. Its signature comes
from Poisson processes over the shingles' weights, so two signatures agree in
a register with exactly the weighted Jaccard similarity of the documents.
Documents whose signatures agree in a band become candidates, and a class
is what links of real similarity hold together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import in_slices, stored

SHINGLE = 5
#: 26 bands of 5 registers: a pair of similarity 0.8 is missed once in 30,000 times.
BANDS, ROWS = 26, 5
REGISTERS = BANDS * ROWS
#: Five standard errors of a signature's estimate.
DOUBT = 0.18
#: Low bits of a shingle's hash that are not used; up to 2 ** SPARE texts can be hashed together.
SPARE = 24
#: Bytes of candidates that one comparison holds in memory.
UNIT_BYTES = 8 << 20

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, with the number of the text each belongs to.

    Words end at white space. A text of one to four words is one shingle, and
    a text without words has none.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    blank = _SPACE[data]
    inside = np.concatenate([[True], blank]).astype(np.int8)
    edges = np.diff(inside)
    starts, stops = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    # A word's hash is a polynomial of its bytes; prefix sums give all words at once.
    powers, inverse = (np.multiply.accumulate(np.full(len(data), b)) for b in (BASE, INVERSE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * powers)])
    words = mixed((sums[stops] - sums[starts]) * inverse[starts])
    text = np.searchsorted(ends, starts, side="right")
    counts = np.bincount(text, minlength=len(texts))
    last = np.cumsum(counts)[text]
    at = np.arange(len(words))
    first_of_text = at == last - counts[text]
    heads = np.flatnonzero((at + SHINGLE <= last) | first_of_text)
    total = np.zeros(len(heads), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE, dtype=np.uint64)])
    for k in range(SHINGLE):
        total = total * BASE + np.where(heads + k < last[heads], padded[heads + k], np.uint64(0))
    return mixed(total), text[heads]


def weighted(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text with how often they occur."""
    # One number holds the text and the leading bits of the hash, which is the fastest to sort.
    bits = np.uint64(max(1, int(text.max(initial=0)).bit_length()))
    joined = np.sort(text.astype(np.uint64) << (np.uint64(64) - bits) | hashes >> np.uint64(SPARE) << (np.uint64(SPARE) - bits))
    first = np.flatnonzero(np.concatenate([[True], joined[1:] != joined[:-1]])) if len(joined) else np.zeros(0, int)
    owner = (joined[first] >> (np.uint64(64) - bits)).astype(np.int64)
    return joined[first] << bits >> np.uint64(SPARE), owner, np.diff(np.concatenate([first, [len(joined)]]))


def signatures(texts: list[bytes]) -> np.ndarray:
    """BagMinHash signatures: one row of ``REGISTERS`` 16-bit values for each text.

    The weight axis of a shingle is cut into (0, 1], (1, 2], (2, 4], (4, 8]
    and so on. Each interval has its own Poisson process of points, the same
    in every text; a point counts if it lies below the shingle's weight there.
    The earliest point that falls to a register gives its value. Points are
    drawn in order of time and only up to a limit by which nearly all
    registers are filled; texts with open registers are drawn further.
    """
    hashes, text, weight = weighted(*shingles(texts))
    size = np.bincount(text, weights=weight, minlength=len(texts))
    best = np.full(len(texts) * REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    levels = [(hashes, text, weight, 0, 1)]
    high = 2
    while (above := weight > high // 2).any():
        levels.append((mixed(hashes[above] + np.uint64(high)), text[above], weight[above], high // 2, high))
        high *= 2
    seeds, owner, weight = (np.concatenate([x[k] for x in levels]) for k in range(3))
    low = np.concatenate([np.full(len(x[0]), x[3]) for x in levels])
    width = np.concatenate([np.full(len(x[0]), x[4] - x[3], dtype=float) for x in levels])
    until = (np.log(REGISTERS) + 4) / np.maximum(size, 1)
    unfilled = size > 0
    streams, time, drawn = np.arange(len(seeds)), np.zeros(len(seeds)), np.zeros(len(seeds), dtype=np.uint64)
    while len(streams):
        beyond = []
        while len(streams):
            draw = mixed(seeds[streams] + (drawn + np.uint64(1)) * GOLDEN)
            gap = -np.log(((draw >> np.uint64(11)).astype(float) + 1) / 2.0**53)
            point = time + gap / (REGISTERS * width[streams])
            due = point <= until[owner[streams]]
            beyond.append((streams[~due], time[~due], drawn[~due]))
            streams, time, drawn, pick = streams[due], point[due], drawn[due] + np.uint64(1), mixed(draw[due] ^ BASE)
            height = low[streams] + (pick >> np.uint64(40)).astype(float) / 2**24 * width[streams]
            counts = height < weight[streams]
            register = (pick & np.uint64(0xFFFFFF)) % np.uint64(REGISTERS)
            at = owner[streams] * REGISTERS + register.astype(np.int64)
            early = (time * size[owner[streams]] * 2**40).astype(np.uint64) << np.uint64(16)
            np.minimum.at(best, at[counts], (early | mixed(pick) & np.uint64(0xFFFF))[counts])
        unfilled &= (best.reshape(-1, REGISTERS) == np.iinfo(np.uint64).max).any(axis=1)
        until[unfilled] *= 2
        streams, time, drawn = (np.concatenate(column) for column in zip(*beyond))
        again = unfilled[owner[streams]]
        streams, time, drawn = streams[again], time[again], drawn[again]
    return (best & np.uint64(0xFFFF)).astype("<u2").reshape(-1, REGISTERS)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join each component of ``n`` items to its first item.

    ``near(i, rest)`` says which of ``rest`` are similar to item i. Each item
    is asked once, and only about items not yet joined to anything.
    """
    links, rest = [], np.arange(n)
    while len(rest) > 1:
        root, rest = int(rest[0]), rest[1:]
        queue = [root]
        while queue and len(rest):
            hit = near(queue.pop(), rest)
            found, rest = rest[hit].tolist(), rest[~hit]
            links += [(root, i) for i in found]
            queue += found
    return links


def links_by_signature(payloads: list[bytes], least: float) -> list[tuple[int, int]]:
    """Links between signatures that agree in a share of at least ``least`` registers."""
    rows = np.frombuffer(b"".join(payloads), dtype="<u2").reshape(len(payloads), -1)
    return spanning_links(len(rows), lambda i, rest: (rows[rest] == rows[i]).mean(axis=1) >= least)


def links_by_text(payloads: list[bytes], least: float) -> list[tuple[int, int]]:
    """Links between texts whose shingle multisets have a Jaccard similarity of at least ``least``."""
    hashes, text, weight = weighted(*shingles(payloads))
    # The second, third, ... occurrence of a shingle is an element of its own.
    again = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    elements = mixed(np.repeat(hashes, weight) + again.astype(np.uint64) * GOLDEN)
    _, elements = np.unique(elements, return_inverse=True)
    size = np.bincount(text, weights=weight, minlength=len(payloads)).astype(int)
    ends = np.cumsum(size)
    marked = np.zeros(len(elements) + 1, dtype=bool)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        own = elements[ends[i] - size[i] : ends[i]]
        marked[own] = True
        seen = np.concatenate([[0], np.cumsum(marked[elements])])
        marked[own] = False
        both = seen[ends[rest]] - seen[ends[rest] - size[rest]]
        return both >= least * np.maximum(size[i] + size[rest] - both, 1)

    return spanning_links(len(payloads), near)


def link_groups(members: DataFrame, links: Callable[[list[bytes], float], list[tuple[int, int]]], least: float) -> DataFrame:
    """Links (a, b) between the nodes of each group; ``members`` has group, node and payload.

    A group of over ``UNIT_BYTES`` is cut into blocks, and each pair of blocks
    is compared in a task of its own. So no comparison outgrows a task's
    memory, and no pair of nodes is left out. Only links that join components
    come back, never all pairs.
    """
    load = F.octet_length("payload")
    sizes = members.groupBy("group").agg(F.count("*").alias("n"), F.ceil(F.sum(load) * 2 / UNIT_BYTES).alias("blocks"))
    sizes = sizes.where("n > 1").select("group", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: (j != block) | (F.col("blocks") == 1))
    units = (
        members.join(sizes, "group")
        .withColumn("other", F.explode(others))
        .select(F.xxhash64("group", F.least(block, "other"), F.greatest(block, "other")).alias("unit"), "node", "payload")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, nodes, payloads = None, [], []

        def found() -> tuple[list[bytes], list[bytes]]:
            pairs = links(payloads, least) if len(nodes) > 1 else []
            return [nodes[a] for a, _ in pairs], [nodes[b] for _, b in pairs]

        for batch in batches:
            left, right = [], []
            for key, node, payload in zip(*(batch[k].to_pylist() for k in range(3))):
                if key != unit:
                    a, b = found()
                    left, right = left + a if a else left, right + b if b else right
                    unit, nodes, payloads = key, [], []
                nodes.append(node)
                payloads.append(payload)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], names=["a", "b"])
        a, b = found()
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])

    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for all linked nodes; nodes have the same label if links connect them.

    In each round every node goes over to the smallest node next to it, and
    the links follow. Nodes are digests, so their order is random and the
    rounds grow with the logarithm of the longest path.
    """
    ordered = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = stored(links.where("a != b").select(*ordered).distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    while not links.isEmpty():
        beside = links.union(links.select("b", "a")).groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new"))
        moves = stored(beside.select("old", F.least("old", "new").alias("new")), "moves")
        labels = stored(
            labels.join(moves, F.col("label") == F.col("old"), "left").select("node", F.coalesce("new", "label").alias("label")),
            "labels",
        )
        moved = links
        for end in ("a", "b"):
            moved = moved.join(moves, F.col(end) == F.col("old")).withColumn(end, F.col("new")).drop("old", "new")
        links = stored(moved.where("a != b").select(*ordered).distinct(), "links")
    return labels


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, 1 << 20):
        signed = pa.array([row.tobytes() for row in signatures(batch["text"].to_pylist())], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["node"], signed], names=["doc_id", "node", "signature"])


def _texts(text: str = "text") -> Column:
    """Whole texts as they are compared: NULL counts as empty, and A to Z as a to z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.encode(lowered, "UTF-8")


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """For every row: doc_id, class_id (the largest doc_id of its class), class_size and kept.

    Two documents are linked when the Jaccard similarity of their multisets of
    five-word shingles is at least ``similarity``, ignoring the case of A to
    Z; classes are what links connect. Equal texts are one node, however
    many rows hold them, so copies are never compared. NULL and empty texts
    are copies of each other. Rows without a doc_id join no class: their
    class_id is NULL and they are kept.
    """
    return _classes(docs, similarity).drop("node")


def _classes(docs: DataFrame, similarity: float) -> DataFrame:
    """``near_duplicates`` with ``node``, the digest of the text."""
    read = docs.select(F.col("doc_id").cast("long"), _texts().alias("text"))
    read = read.select("doc_id", F.unhex(F.md5("text")).alias("node"), "text")
    signed = stored(read.mapInArrow(_sign, "doc_id long, node binary, signature binary"), "signatures")
    named = signed.where("doc_id IS NOT NULL")
    nodes = stored(
        named.groupBy("node").agg(F.max("doc_id").alias("top"), F.count("*").alias("rows"), F.first("signature").alias("payload")),
        "nodes",
    )
    bands = F.array(*(F.xxhash64(F.lit(k), F.substring("payload", 2 * ROWS * k + 1, 2 * ROWS)) for k in range(BANDS)))
    banded = nodes.select("node", F.explode(bands).alias("group"))
    shared = banded.groupBy("group").count().where("count > 1").select("group")
    buckets = banded.join(shared, "group").join(nodes.select("node", "payload"), "node")
    families = components(link_groups(buckets, links_by_signature, similarity - DOUBT))
    chosen = families.join(nodes, "node").select("node", F.col("top").alias("doc_id"), F.col("label").alias("group"))
    texts = read.join(chosen, ["node", "doc_id"]).select("group", "node", F.col("text").alias("payload"))
    classes = components(link_groups(stored(texts, "candidates"), links_by_text, similarity))
    joined = nodes.select("node", "top", "rows").join(classes, "node", "left").withColumn("label", F.coalesce("label", "node"))
    summary = joined.groupBy("label").agg(F.max("top").alias("class_id"), F.sum("rows").alias("class_size"))
    of_node = joined.select("node", "label").join(summary, "label").select("node", "class_id", "class_size")
    single = F.col("doc_id").isNull()
    return signed.select("doc_id", "node").join(of_node, "node", "left").select(
        "doc_id", "node",
        F.when(~single, F.col("class_id")).alias("class_id"),
        F.when(single, 1).otherwise(F.col("class_size")).alias("class_size"),
        (single | (F.col("doc_id") == F.col("class_id"))).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stay, one document of each class, with the same columns.

    Rows that share an id are told apart by their texts.
    """
    dropped = _classes(docs, similarity).where("NOT kept").select(F.col("doc_id").alias("_vt_doc"), F.col("node").alias("_vt_node"))
    same = (F.col("doc_id") == F.col("_vt_doc")) & (F.unhex(F.md5(_texts())) == F.col("_vt_node"))
    return docs.join(dropped, same, "left_anti").select(*docs.columns)
