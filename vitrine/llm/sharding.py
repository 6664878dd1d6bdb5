"""Even shards from a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import zlib
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the ring. Keys are counted per cell, so what the driver sees never exceeds this many rows.
RING_CELLS = 1 << 14
VIRTUAL_NODES = 128

SEGMENTS = "_vt_at int, _vt_from long, _vt_to long, shard int, _vt_slot long"


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> list[int]:
    """For each cell, the shard of the first virtual node at or after it, clockwise."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for v in range(virtual_nodes):
            nodes.setdefault(zlib.crc32(f"shard {shard}, node {v}".encode()) % cells, shard)
    owners, owner = [0] * cells, nodes[min(nodes)]
    for cell in range(cells - 1, -1, -1):
        owner = nodes.get(cell, owner)
        owners[cell] = owner
    return owners


def ring_segments(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Who takes which keys: (cell, first rank, end rank, shard, first slot in the shard).

    The load bound is the tightest there is: a shard takes floor(n / shards)
    or one more. Each shard first takes keys of its own arcs, in ring order;
    the keys beyond its bound walk on clockwise and stop at the first shard
    with room. So only the overflow moves, and counts differ by one at most.
    """
    owners = ring_owners(shards)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    segments: list[tuple[int, int, int, int, int]] = []

    def give(cell: int, start: int, end: int, shard: int) -> int:
        taken = min(end - start, room[shard])
        if taken:
            segments.append((cell, start, start + taken, shard, used[shard]))
            room[shard] -= taken
            used[shard] += taken
        return start + taken

    left = {}
    for cell in sorted(counts):
        if (start := give(cell, 0, counts[cell], owners[cell])) < counts[cell]:
            left[cell] = start
    walking: deque[tuple[int, int, int]] = deque()
    for step in range(2 * len(owners) if left else 0):
        cell = step % len(owners)
        if step < len(owners) and cell in left:
            walking.append((cell, left[cell], counts[cell]))
        while walking and room[owners[cell]]:
            home, start, end = walking.popleft()
            if (start := give(home, start, end, owners[cell])) < end:
                walking.appendleft((home, start, end))
    return segments


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in the shard) to every row.

    A row's place on the ring is the hash of its key. Rows that share a key,
    and rows without one (placed by their text), lie in one cell and may be
    split between shards when the bound asks for it. Other columns pass
    through, and columns of ``docs`` named shard or slot are replaced. An
    empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    place = F.coalesce(F.xxhash64(F.lit(1), F.when(F.col(key).isNotNull(), F.col(key)), F.when(F.col(key).isNull(), F.col(text))))
    placed = docs.withColumn("_vt_hash", place).withColumn("_vt_cell", F.pmod("_vt_hash", F.lit(RING_CELLS)).cast("int"))
    counts = {r[0]: r[1] for r in placed.groupBy("_vt_cell").count().collect()}
    segments = docs.sparkSession.createDataFrame(ring_segments(counts, shards), SEGMENTS)
    rank = F.row_number().over(Window.partitionBy("_vt_cell").orderBy("_vt_hash", key)).cast("long") - 1
    return (
        placed.withColumn("_vt_rank", rank)
        .join(
            F.broadcast(segments),  # at most one row per ring cell and one more per filled shard
            (F.col("_vt_cell") == F.col("_vt_at"))
            & (F.col("_vt_rank") >= F.col("_vt_from"))
            & (F.col("_vt_rank") < F.col("_vt_to")),
        )
        .withColumn("slot", F.col("_vt_slot") + F.col("_vt_rank") - F.col("_vt_from"))
        .drop("_vt_hash", "_vt_cell", "_vt_rank", "_vt_at", "_vt_from", "_vt_to", "_vt_slot")
    )
