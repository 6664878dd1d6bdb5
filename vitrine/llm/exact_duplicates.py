"""Exact de-duplication with an extendible-hash index kept in shared files.

The index is a directory over the leading bits of a text's hash. A bucket that
holds too much splits by one more bit, which doubles the directory where it
must. Each bucket has one owner task, which reads its keys in hash order,
chains the different texts of one hash value and compares their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import in_slices, stored

#: The directory never has more than 2 ** MAX_DEPTH entries.
MAX_DEPTH = 16
#: Bytes of text above which a bucket splits.
BUCKET_BYTES = 8 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: str = "text") -> Column:
    """The text that is compared: A to Z in lower case, all else as it is; NULL is empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def directory(loads: dict[int, int], limit: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The bucket of each directory entry, by splitting overfull buckets.

    ``loads`` gives bytes by the first ``max_depth`` bits. It starts with one
    bucket of depth 0. While a bucket is over ``limit`` and can still split,
    its two halves take its place; when it was as deep as the directory, the
    directory doubles. Buckets are numbered in key order.
    """
    below = [[0] * (1 << d) for d in range(max_depth + 1)]
    for prefix, load in loads.items():
        for d in range(max_depth + 1):
            below[d][prefix >> (max_depth - d)] += load
    entries, depth, todo = [(0, 0)], 0, [(0, 0)]
    while todo:
        d, prefix = todo.pop()
        if below[d][prefix] <= limit or d == max_depth:
            continue
        if d == depth:
            entries = [e for e in entries for _ in (0, 1)]
            depth += 1
        halves = [(d + 1, 2 * prefix), (d + 1, 2 * prefix + 1)]
        width = 1 << (depth - d - 1)
        for k, half in enumerate(halves):
            at = (2 * prefix + k) * width
            entries[at : at + width] = [half] * width
        todo += halves
    numbers = {e: k for k, e in enumerate(dict.fromkeys(entries))}
    return [numbers[e] for e in entries]


def _compared(batch: pa.RecordBatch) -> pa.Array:
    """The folded text of each entry, as bytes."""
    text = pc.fill_null(batch["row"].field("_vt_text"), "")
    return pc.ascii_lower(text).cast(pa.binary())


def _with_copies(batch: pa.RecordBatch, copies: list[int]) -> pa.RecordBatch:
    at = batch.schema.get_field_index("copies")
    return batch.set_column(at, batch.schema.field(at), pa.array(copies, pa.int64()))


def _later(a: int | None, b: int | None) -> bool:
    return a is not None and (b is None or a > b)


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for equal texts of a slice: that of the largest id, with the number of copies."""
    for batch in in_slices(batches):
        best: dict[bytes, int] = {}
        copies: dict[bytes, int] = {}
        ids = batch["id"].to_pylist()
        for row, text in enumerate(_compared(batch).to_pylist()):
            copies[text] = copies.get(text, 0) + 1
            if text not in best or _later(ids[row], ids[best[text]]):
                best[text] = row
        yield _with_copies(batch.take(pa.array(best.values(), pa.int64())), [copies[text] for text in best])


def _chain_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each text. Entries come in hash order, so the chain holds the texts of one hash value only."""
    chain: list[dict] = []
    current = None
    for batch in in_slices(batches):
        done: list[dict] = []
        texts = _compared(batch)
        for row, (key, doc_id, copies) in enumerate(zip(*(batch[c].to_pylist() for c in ("hash", "id", "copies")))):
            if key != current:
                done += chain
                chain, current = [], key
            text = texts[row].as_py()
            link = next((x for x in chain if x["text"] == text), None)
            if link is None:
                chain.append({"text": text, "id": doc_id, "copies": copies, "row": row, "carried": None})
            else:
                link["copies"] += copies
                if _later(doc_id, link["id"]):
                    link.update(id=doc_id, row=row, carried=None)
        for link in (x for x in done if x["carried"]):
            yield _with_copies(link["carried"], [link["copies"]])
        if here := [x for x in done if not x["carried"]]:
            yield _with_copies(batch.take(pa.array([x["row"] for x in here])), [x["copies"] for x in here])
        for link in (x for x in chain if not x["carried"]):
            link["carried"] = batch.take(pa.array([link["row"]]))
    for link in chain:
        yield _with_copies(link["carried"], [link["copies"]])


def distinct_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each different text: the row with the largest key, as ``row``, and ``copies``.

    Copies inside one slice of a batch are merged before the shuffle, so a text that a
    third of all rows share reaches its owner as a few entries. NULL text is
    empty, a NULL key is the smallest, and rows that repeat key and text
    count as copies, of which one stays.
    """
    value = folded(text)
    prefix = F.shiftrightunsigned(F.xxhash64(value), 64 - MAX_DEPTH).cast("int")
    loads = docs.groupBy(prefix.alias("p")).agg(F.sum(F.octet_length(F.coalesce(text, F.lit(""))) + 1).alias("n"))
    buckets = directory({r["p"]: r["n"] for r in loads.collect()}, BUCKET_BYTES)  # at most 2 ** MAX_DEPTH rows
    depth = (len(buckets) - 1).bit_length()
    entries = docs.select(
        F.xxhash64(value).alias("hash"),
        F.col(key).cast("long").alias("id"),
        F.lit(1).cast("long").alias("copies"),
        F.struct(F.col(text).alias("_vt_text"), *[c for c in docs.columns if c != text]).alias("row"),
    )
    dealt = entries.mapInArrow(_merge_copies, entries.schema)
    if depth:
        owners = docs.sparkSession.createDataFrame(list(enumerate(buckets)), "entry int, bucket int")
        dealt = dealt.withColumn("entry", F.shiftrightunsigned("hash", 64 - depth).cast("int"))
        dealt = dealt.join(F.broadcast(owners), "entry").repartition("bucket")
    else:
        dealt = dealt.repartition(1)
    owned = dealt.sortWithinPartitions("hash").select(*entries.columns)
    fields = [F.col("row._vt_text" if c == text else f"row.`{c}`").alias(c) for c in docs.columns]
    return owned.mapInArrow(_chain_buckets, entries.schema).select(F.struct(*fields).alias("row"), "copies")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with the same columns."""
    return distinct_texts(docs).select("row.*")


def mark_copies(docs: DataFrame) -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept and text_sha256.

    The index is written to shared files without its texts, and each row looks
    its own text up by digest. If all rows of a text lack an id, keep_id is
    NULL and none is marked as kept.
    """
    digest = F.sha2(folded(), 256)
    index = stored(
        distinct_texts(docs.select("doc_id", "text")).select(
            F.sha2(folded("row.text"), 256).alias("text_sha256"), F.col("row.doc_id").alias("keep_id"), F.col("copies").alias("group_size")
        ),
        "text_index",
    )
    return docs.select("doc_id", digest.alias("text_sha256")).join(index, "text_sha256", "left").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256"
    )
