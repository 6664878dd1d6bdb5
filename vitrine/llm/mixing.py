"""Interleaving sources at target weights by earliest deadline first.

Each source's rows are cut into blocks. Block j of a source with weight w may
start at slot floor(j / w) and must start before slot ceil((j + 1) / w). Among
the blocks that may start, the one with the earliest deadline goes next, so at
every slot a source is less than one block away from its exact share.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.ranks import rank_in_groups

#: Slots after which a schedule repeats; weights are rounded to multiples of 1 / CYCLE.
CYCLE = 1000

STRETCH = "_vt_of string, _vt_first long, _vt_end long, _vt_share int, _vt_cycle int, _vt_start long, _vt_slots array<int>"


def whole_shares(weights: dict, cycle: int) -> dict:
    """Weights as whole numbers of slots per cycle: at least one each, largest remainders first."""
    cycle = max(cycle, 10 * len(weights))
    total = math.fsum(weights.values())
    exact = {s: w / total * (cycle - len(weights)) for s, w in weights.items()}
    shares = {s: 1 + int(x) for s, x in exact.items()}
    by_remainder = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], str(s)))
    for s in by_remainder[: cycle - sum(shares.values())]:
        shares[s] += 1
    return shares


def one_cycle(shares: dict) -> dict:
    """The slots of each source in one cycle, by earliest deadline among released blocks."""
    length = sum(shares.values())
    waiting = [(0, str(s), s, 0) for s, n in shares.items() if n]
    heapq.heapify(waiting)
    ready: list = []
    slots: dict = {s: [] for s in shares}
    for slot in range(length):
        while waiting and waiting[0][0] <= slot:
            _, name, s, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * length // shares[s]), name, s, j))
        _, name, s, j = heapq.heappop(ready)
        slots[s].append(slot)
        if j + 1 < shares[s]:
            heapq.heappush(waiting, ((j + 1) * length // shares[s], name, s, j + 1))
    return slots


def stretches(blocks: dict, weights: dict, cycle: int = CYCLE) -> list[tuple]:
    """Split the schedule where sources run out: rows of ``STRETCH``.

    While every source has blocks for a whole cycle, the same cycle repeats.
    The cycle in which a source runs out spreads what it still has; then the
    others share its weight in proportion. So there are at most two
    stretches per source, whatever the number of rows.
    """
    left, done = {s: n for s, n in blocks.items() if n}, {s: 0 for s in blocks}
    start, out = 0, []
    while left:
        shares = whole_shares({s: weights[s] for s in left}, cycle)
        times = min(n // shares[s] for s, n in left.items())
        for repeat, now in ((times, shares), (1, {s: min(shares[s], n - times * shares[s]) for s, n in left.items()})):
            now = {s: n for s, n in now.items() if n}
            if not repeat or not now:
                continue
            length = sum(now.values())
            for s, slots in one_cycle(now).items():
                end = done[s] + repeat * now[s]
                out.append((s, done[s], end, now[s], length, start, slots))
                done[s] = end
            start += repeat * length
        left = {s: blocks[s] - done[s] for s in left if blocks[s] > done[s]}
    return out


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    smoothing: float = 0.5,
    block_rows: int = 16,
    source: str = "source",
    order: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Add the mixed order to every row: ``block``, ``release``, ``deadline`` (slots) and ``position``.

    ``weights`` gives the target share of each source; without it, a source's
    weight is its number of rows to the power ``smoothing``, which lifts small
    sources. Sources missing in ``weights`` get its mean. No row is dropped or
    repeated: once a source has run out, the others share its weight.
    ``position`` rises in mixed order and is unique; a source's last block may
    be short and then leaves a gap. Within a source the order is by hash.

    NULL is a source of its own. The driver sees one count per source. Rows
    that agree in ``order`` keep separate positions in any order. Columns of
    ``docs`` with the names of the added ones are replaced.
    """
    docs = docs.drop("block", "release", "deadline", "position")
    rows = {r[0]: r[1] for r in docs.groupBy(source).count().collect()}
    usual = sum(weights.values()) / len(weights) if weights else None
    aims = {s: weights.get(s, usual) if weights else n**smoothing for s, n in rows.items()}
    plan = docs.sparkSession.createDataFrame(
        stretches({s: -(-n // block_rows) for s, n in rows.items()}, aims), STRETCH
    )
    nth = (F.col("block") - F.col("_vt_first")) % F.col("_vt_share")
    began = F.col("_vt_start") + F.floor((F.col("block") - F.col("_vt_first")) / F.col("_vt_share")) * F.col("_vt_cycle")
    return (
        rank_in_groups(docs, source, list(order), "_vt_rank", cells=256)
        .withColumn("block", F.floor(F.col("_vt_rank") / block_rows))
        .join(
            F.broadcast(plan),  # at most two rows for each pair of sources
            F.col(source).eqNullSafe(F.col("_vt_of"))
            & (F.col("block") >= F.col("_vt_first"))
            & (F.col("block") < F.col("_vt_end")),
        )
        .withColumn("release", began + F.floor(nth * F.col("_vt_cycle") / F.col("_vt_share")))
        .withColumn("deadline", began + F.ceil((nth + 1) * F.col("_vt_cycle") / F.col("_vt_share")))
        .withColumn(
            "position",
            (began + F.element_at("_vt_slots", (nth + 1).cast("int"))) * block_rows + F.col("_vt_rank") % block_rows,
        )
        .drop("_vt_rank", "_vt_of", "_vt_first", "_vt_end", "_vt_share", "_vt_cycle", "_vt_start", "_vt_slots")
    )


def in_mixed_order(
    docs: DataFrame, source: str = "source", order: tuple[str, ...] = ("doc_id",), block_rows: int = 16, **options
) -> DataFrame:
    """The rows and columns of ``docs``, laid out in mixed order: by partition, and sorted inside each.

    A row's position names its partition directly, so nothing is sampled and no global sort is planned.
    """
    whole = docs.select(source, *order, F.struct(*docs.columns).alias("_vt_row"))
    mixed = mix_sources(whole, source=source, order=order, block_rows=block_rows, **options)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, sources = docs.agg(F.count("*"), F.count_distinct(F.coalesce(source, F.lit("")))).first()
    end = rows + (sources + 1) * block_rows
    part = F.floor(F.col("position") * partitions / end).cast("int")
    return mixed.repartitionById(partitions, part).sortWithinPartitions("position").select("_vt_row.*")
