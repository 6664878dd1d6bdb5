"""Natural keys: lookups of change targets, clashes with stored rows and first-come claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_ymd
from vitrine.functions.text import fold
from vitrine.operators.catalogue import NATURAL_KEYS

# Request columns holding the target key of a patch or delete, per catalogue.
REQUEST_KEY_COLUMNS = {
    "movies": {"title": "key_title", "premiere": "key_premiere"},
    "games": {"title": "key_title", "premiere": "key_premiere", "developer": "key_developer"},
    "songs": {"title": "key_title", "artist": "key_artist", "album_name": "key_album_name"},
    "books": {"title": "key_title", "author": "key_author"},
}

KEY_WIDTH = 3


def _padded(parts: list[Column]) -> list[Column]:
    return parts + [F.lit("")] * (KEY_WIDTH - len(parts))


def _text_part(name: str, c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd") if name == "premiere" else c


def stored_key(table: str) -> list[Column]:
    """Normalised key of stored catalogue rows as KEY_WIDTH text parts (dates as yyyy-MM-dd)."""
    parts = [
        _text_part(k, F.col(k)) if k == "premiere" else fold(k) for k in NATURAL_KEYS[table]
    ]
    return [p.alias(f"k{i}") for i, p in enumerate(_padded(parts))]


def _request_parts(table: str, source: dict[str, Column]) -> list[Column]:
    out = []
    for k in NATURAL_KEYS[table]:
        c = source[k]
        out.append(F.date_format(parse_ymd(c), "yyyy-MM-dd") if k == "premiere" else fold(c))
    return out


def request_key(table: str) -> list[Column]:
    """Normalised target key of a patch or delete, from its key_* columns."""
    cols = {k: F.col(c) for k, c in REQUEST_KEY_COLUMNS[table].items()}
    return [p.alias(f"k{i}") for i, p in enumerate(_padded(_request_parts(table, cols)))]


def payload_key(table: str, payload: str) -> list[Column]:
    """Normalised natural key of an insert or patch payload struct."""
    cols = {k: F.col(f"{payload}.{k}") for k in NATURAL_KEYS[table]}
    return [p.alias(f"k{i}") for i, p in enumerate(_padded(_request_parts(table, cols)))]


KEY_COLS = [f"k{i}" for i in range(KEY_WIDTH)]


def key_complete() -> Column:
    """A key with a NULL part never matches or conflicts."""
    test = F.lit(True)
    for k in KEY_COLS:
        test = test & F.col(k).isNotNull()
    return test


def stored_keys(catalogue: DataFrame, table: str) -> DataFrame:
    """(k0, k1, k2, id, created_by) of every stored row."""
    return catalogue.select(*stored_key(table), "id", "created_by")


def rows_with_keys(big: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``big`` whose ``keys`` occur in ``small``.

    The distinct keys of the (usually small) request side are joined to the
    catalogue as the build side, so the catalogue is scanned once and, when
    the keys are few, never shuffled: adaptive execution turns the join into
    a broadcast join after measuring the key side.
    """
    wanted = small.select(*keys).where(_all_not_null([F.col(k) for k in keys])).distinct()
    return big.join(wanted, keys)


def find_targets(requests: DataFrame, catalogue: DataFrame, table: str) -> DataFrame:
    """Attach ``target_id`` and ``target_author`` to requests whose key finds a stored row.

    Stored keys may clash once stripped and case-folded; the lowest id wins,
    so a request always names one row.
    """
    keyed = requests.select("*", *request_key(table))
    found = (
        rows_with_keys(stored_keys(catalogue, table), keyed, KEY_COLS)
        .groupBy(*KEY_COLS)
        .agg(F.min(F.struct("id", "created_by")).alias("_t"))
        .select(*KEY_COLS, F.col("_t.id").alias("target_id"), F.col("_t.created_by").alias("target_author"))
    )
    return keyed.join(found, KEY_COLS, "left").drop(*KEY_COLS)


def first_claims(
    candidates: DataFrame, order: str, keys: list[list[str]], retained=None
) -> DataFrame:
    """Decide which candidates claim their keys first; returns the ``order`` values that win.

    A candidate wins when no earlier winner shares any of its keys (NULL key
    parts never clash). With one key this is the lowest ``order`` per key,
    found by a partially aggregated ``min``. With several keys the winners
    are found in rounds: a candidate that is the earliest undecided one in
    every key it holds wins, and candidates sharing a key with a winner lose.
    The first round is lazy; later rounds run only when a chain of claims is
    left undecided, with their state checkpointed. Each round decides at least
    the earliest undecided candidate, so chains of any length settle. It is a
    set of aggregations and joins, so no key group is gathered into one task.
    """
    key_names = [f"_key{i}" for i in range(len(keys))]
    cands = candidates.select(
        F.col(order).alias("_o"),
        *[
            F.when(_all_not_null([F.col(c) for c in ks]), F.struct(*[F.col(c) for c in ks])).alias(n)
            for n, ks in zip(key_names, keys)
        ],
    )
    if len(keys) == 1:
        n = key_names[0]
        firsts = cands.where(F.col(n).isNotNull()).groupBy(n).agg(F.min("_o").alias("_o"))
        return firsts.select(F.col("_o").alias(order)).unionByName(
            cands.where(F.col(n).isNull()).select(F.col("_o").alias(order))
        )
    undecided = retained.keep(cands) if retained is not None else cands
    winners = None
    while True:
        round_winners, rest = _claim_round(undecided, key_names)
        winners = round_winners if winners is None else winners.unionByName(round_winners)
        if rest.isEmpty():
            return winners.select(F.col("_o").alias(order))
        from vitrine.sources.workspace import ensure_checkpoint_dir

        ensure_checkpoint_dir(candidates.sparkSession)
        winners = winners.checkpoint()
        undecided = rest.checkpoint()


def _claim_round(undecided: DataFrame, key_names: list[str]) -> tuple[DataFrame, DataFrame]:
    """One round: (winners, still undecided)."""
    ok = F.lit(True)
    u = undecided
    for n in key_names:
        firsts = undecided.where(F.col(n).isNotNull()).groupBy(n).agg(F.min("_o").alias(f"_first{n}"))
        u = u.join(firsts, n, "left")
        ok = ok & (F.col(n).isNull() | (F.col(f"_first{n}") == F.col("_o")))
    round_winners = u.where(ok).select(*undecided.columns)
    rest = undecided.join(round_winners.select("_o"), "_o", "left_anti")
    for n in key_names:
        taken = round_winners.where(F.col(n).isNotNull()).select(n).distinct()
        rest = rest.join(taken, n, "left_anti")
    return round_winners, rest


def _all_not_null(cols: list[Column]) -> Column:
    test = F.lit(True)
    for c in cols:
        test = test & c.isNotNull()
    return test
