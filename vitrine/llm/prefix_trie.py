"""The trie of shared conversation beginnings, found by peeling off last turns.

Conversations are sorted by the digests of their turns, so all that begin alike
lie side by side. Each task then peels its stretch from the deepest turn up: at
every depth the conversations that end there join the nodes that survived from
below, and those alike in their remaining turns become one node, whose totals
are known at once. Nodes that may go on in a neighbouring stretch lie on the
path to its first or last conversation. They are few (twice the depth for each
task) and one more task peels them in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import stored

#: Bytes of a turn's digest.
DIGEST = 16
#: Ids of one sequence that are gathered before the sort, so that a very common conversation is few rows.
BLOCK = 4096

NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary, cost long"
)
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
NOBODY = hashlib.sha256(b"").hexdigest()


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[int], int, int, str]]:
    """Path, turn sizes, smallest conversation, number and digest of conversations, for each distinct sequence in order."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("path", "sizes", "ids"))))
    for path, same in groupby(rows, key=lambda row: row[0]):
        digest, count, first, sizes = hashlib.sha256(), 0, None, []
        for _, sizes, ids in same:
            digest.update((("," if count else "") + ",".join(map(str, ids))).encode())
            first, count = ids[0] if first is None else first, count + len(ids)
        yield path, sizes, first, count, digest.hexdigest()


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two sequences begin with in common."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST : middle * DIGEST] == b[low * DIGEST : middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def _prefix_digests(path: bytes) -> list[bytes]:
    """A name for every beginning of a sequence, the empty one first."""
    digest = hashlib.md5(usedforsecurity=False)
    names = [digest.digest()]
    for at in range(0, len(path), DIGEST):
        digest.update(path[at : at + DIGEST])
        names.append(digest.digest())
    return names


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one stretch of sorted sequences; those on its edges have ``node``, and totals without each other."""
    if not (sequences := list(_sequences(batches))):
        return
    paths, sizes, firsts, counts, ends = zip(*sequences)
    depths = np.array([len(p) // DIGEST for p in paths])
    shared = np.array([-1] + [_shared_turns(a, b) for a, b in zip(paths, paths[1:])])
    by_depth = np.argsort(-depths, kind="stable")
    ended_until = np.searchsorted(-depths[by_depth], -np.arange(depths.max() + 2), side="right")
    left, right = _prefix_digests(paths[0]), _prefix_digests(paths[-1])
    smallest, number, last = np.array(firsts), np.array(counts), len(paths) - 1

    def edge_names(edges: np.ndarray, depth: int) -> list[bytes | None]:
        """The names of those nodes that lie on the path to the first (1) or last (2) sequence."""
        return [(left if edge & 1 else right)[depth] if edge else None for edge in edges.tolist()]

    # Surviving nodes of the depth below, by the place of their first sequence.
    alive = {name: np.zeros(0, dtype=np.int64) for name in ("at", "id", "n", "children", "leaves", "saved", "cost", "edge")}
    own = np.zeros(0, dtype=object)
    for depth in range(int(depths.max()), -2, -1):
        ended = np.sort(by_depth[ended_until[depth + 1] : ended_until[depth]]) if depth >= 0 else np.zeros(0, dtype=np.int64)
        at = np.concatenate([alive["at"], ended])
        order = np.argsort(at, kind="stable")
        at, below = at[order], (np.arange(len(at)) < len(alive["at"]))[order]
        starts = np.flatnonzero(shared[at] < depth) if depth >= 0 else np.zeros(1, dtype=np.int64)

        def joined(name: str, fresh: np.ndarray) -> np.ndarray:
            return np.concatenate([alive[name], fresh])[order]

        none = np.zeros(len(ended), dtype=np.int64)
        inner = below & (joined("edge", none) == 0)  # finished children; those on an edge are added up later
        if depth >= 0:
            group = {
                "at": at[starts],
                "id": np.minimum.reduceat(joined("id", smallest[ended]), starts),
                "n": np.add.reduceat(joined("n", number[ended]), starts),
                "children": np.add.reduceat(inner.astype(np.int64), starts),
                "leaves": np.add.reduceat(np.where(inner, joined("leaves", none), 0), starts),
                "saved": np.add.reduceat(np.where(inner, joined("saved", none), 0), starts),
            }
            first = group["at"]
            group["cost"] = np.array([sizes[i][depth - 1] if depth else 0 for i in first.tolist()], dtype=np.int64)
            edge = np.zeros(len(starts), dtype=np.int64)
            edge[-1] |= 2 * (depths[last] >= depth)
            edge[0] |= depths[0] >= depth
            group["edge"] = edge
            whole = edge == 0
            group["leaves"][whole & (group["children"] == 0)] = 1
            group["saved"][whole] += ((group["n"] - 1) * group["cost"])[whole]
            # At most one sequence ends at a node: equal ones were merged before.
            digests = np.full(len(starts), NOBODY, dtype=object)
            digests[np.searchsorted(starts, np.flatnonzero(~below), side="right") - 1] = [ends[i] for i in ended.tolist()]
        if len(alive["at"]):  # their parents are known now
            parent = np.searchsorted(starts, np.flatnonzero(below), side="right") - 1
            on_edge = group["edge"][parent] if depth >= 0 else np.zeros(len(parent), dtype=np.int64)
            above = [None if e or depth < 0 else i for e, i in zip(on_edge.tolist(), group["id"][parent].tolist())]
            columns = [
                alive["id"], np.full(len(parent), depth + 1), above, alive["n"], alive["children"], alive["leaves"], alive["saved"],
                own, edge_names(alive["edge"], depth + 1), edge_names(on_edge, depth), alive["cost"],
            ]
            yield _nodes(columns)
        if depth >= 0:
            alive, own = group, digests


def _nodes(columns: list) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in NODES.split(", ")]
    arrays = [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _peel_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The final nodes on all edges, from what each stretch found of them."""
    nodes: dict[bytes, dict] = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        if not (node := nodes.get(row["node"])):
            nodes[row["node"]] = row
            continue
        node["conv_id"] = min(node["conv_id"], row["conv_id"])
        for total in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            node[total] += row[total]
        if row["ends_sha256"] != NOBODY:
            node["ends_sha256"] = row["ends_sha256"]
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["cost"]
        if parent := nodes.get(node["parent"]):
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    if nodes:
        yield pa.RecordBatch.from_pylist(list(nodes.values()), schema=_nodes([[]] * 11).schema)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of ``conversations`` (conv_id, turns: an array of role and text).

    The root has depth 0; a node of depth d stands for the first d turns of all
    conversations that begin with them, its members. Columns, see ``RESULT``:
    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the node
    with one turn less; ``n_convs`` counts members and ``n_children`` the nodes
    with one turn more; ``n_leaves`` counts nodes without children at or below
    the node; ``saved_tokens`` is what sharing saves there: each node's UTF-8
    bytes of its last text, once for every member but one. ``ends_sha256``
    hashes the ids of members with no further turn, ascending, joined by commas.

    NULL roles and texts count as empty, and NULL ``turns`` as none. ``conv_id``
    must be unique; rows with a NULL id are left out. An empty table gives an
    empty result, and other columns are not read. A task holds the digests of
    its stretch, 16 bytes a turn, and one conversation's texts at a time.
    """
    turn = F.coalesce("turns", F.array())
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    paths = conversations.where("conv_id IS NOT NULL").select(
        "conv_id",
        # The length of the role keeps ('ab', 'c') and ('a', 'bc') apart.
        F.unhex(F.array_join(F.transform(turn, lambda t: F.md5(F.concat_ws(":", F.length(role(t)), role(t), text(t)))), "")).alias("path"),
        F.transform(turn, lambda t: F.octet_length(text(t)).cast("long")).alias("sizes"),
    )
    alike = paths.groupBy("path", F.expr(f"conv_id div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("sizes").alias("sizes")
    )
    # Written once: sorting into ranges reads the table twice.
    ordered = stored(alike, "sequences").repartitionByRange("path").sortWithinPartitions("path", F.get("ids", F.lit(0)))
    nodes = stored(ordered.mapInArrow(_peel, NODES), "trie")
    edges = stored(nodes.where("node IS NOT NULL").coalesce(1).mapInArrow(_peel_edges, NODES), "edges")
    inner = nodes.where("node IS NULL")
    parents = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("_vt_parent"))
    under_edges = inner.where("parent IS NOT NULL").join(parents, "parent").withColumn("parent_conv_id", F.col("_vt_parent"))
    parts = (inner.where("parent IS NULL"), under_edges, edges)
    return parts[0].select(*RESULT).unionByName(parts[1].select(*RESULT)).unionByName(parts[2].select(*RESULT))
