"""Tag checks of change payloads against the catalogue's vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import canonical_tags, strip
from vitrine.operators.vocabulary import game_choices, tag_vocabulary


def vocabularies(catalogues: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """(table, list field) → one-column DataFrame ``v`` of lower-cased vocabulary tags."""
    out = {}
    for t in ("movies", "books"):
        if t in catalogues:
            out[(t, "genres")] = tag_vocabulary(catalogues[t], "genres").select(F.lower("genre").alias("v"))
    if "games" in catalogues:
        choices = game_choices(catalogues["games"])
        for f in ("genres", "game_type"):
            out[("games", f)] = choices.where(F.col("field") == f).select(F.lower("value").alias("v")).distinct()
    return out


def unknown_tags(requests: DataFrame, payload: str, fields: list[str], vocab: dict[str, DataFrame]) -> DataFrame:
    """(seq, unknown) for requests holding tags missing from the vocabulary.

    Tags are compared stripped and ignoring case; NULL and blank tags are
    ignored. ``unknown`` holds the distinct unknown tags, stripped, sorted.
    The vocabulary join is a plain equi-join, so the engine broadcasts the
    vocabulary only when its measured size allows.
    """
    parts = []
    for f in fields:
        t = requests.select("seq", F.explode(F.col(f"{payload}.{f}")).alias("tag")).where(
            F.col("tag").isNotNull() & (strip("tag") != "")
        ).select("seq", strip("tag").alias("tag"))
        v = vocab[f]
        miss = t.join(v, F.lower(t["tag"]) == v["v"], "left_anti")
        parts.append(miss)
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    return allm.groupBy("seq").agg(F.array_sort(F.collect_set("tag")).alias("unknown"))


def check_tags(requests: DataFrame, catalogues: dict[str, DataFrame]) -> DataFrame:
    """(seq, ok, unknown) for inserts and patches whose payload has a tag list to check."""
    vocab = vocabularies(catalogues)
    spec = {"movies": ("movie", ["genres"]), "books": ("book", ["genres"]), "games": ("game", ["genres", "game_type"])}
    parts = []
    for table, (p, fields) in spec.items():
        scoped = requests.where(
            (F.col("category") == table) & F.col("action").isin("insert", "patch")
        )
        has_list = F.lit(False)
        for f in fields:
            has_list = has_list | F.col(f"{p}.{f}").isNotNull()
        scoped = scoped.where(has_list).select("seq", p)
        bad = unknown_tags(scoped, p, fields, {f: vocab[(table, f)] for f in fields})
        parts.append(
            scoped.select("seq").join(bad, "seq", "left").select(
                "seq",
                F.coalesce("unknown", F.array().cast("array<string>")).alias("unknown"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("seq", (F.size("unknown") == 0).alias("ok"), "unknown")


def canonical_payload_tags(requests: DataFrame) -> DataFrame:
    """(seq, tags) for movie, game or book payloads with a non-NULL genres list."""
    tags = F.lit(None).cast("array<string>")
    present = F.lit(False)
    for table, p in (("movies", "movie"), ("games", "game"), ("books", "book")):
        here = F.col("category") == table
        tags = F.when(here, canonical_tags(F.col(f"{p}.genres"))).otherwise(tags)
        present = present | (here & F.col(f"{p}.genres").isNotNull())
    return requests.where(present).select("seq", tags.alias("tags"))
