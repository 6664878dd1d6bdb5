"""The catalogue model: natural keys per catalogue and the tagged union of all four."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.domains import CATEGORY_OF_TABLE
from vitrine.functions.text import fold

# Natural key columns of each catalogue; text parts are compared stripped and case-folded.
NATURAL_KEYS = {
    "movies": ["title", "premiere"],
    "games": ["title", "premiere", "developer"],
    "songs": ["title", "artist", "album_name"],
    "books": ["title", "author"],
}

# Key columns that are dates rather than text.
DATE_KEYS = {"premiere"}


def key_parts(table: str, prefix: str = "") -> list[Column]:
    """Normalised natural key parts of a catalogue row (text folded, dates as they are)."""
    return [
        F.col(prefix + k) if k in DATE_KEYS else fold(prefix + k)
        for k in NATURAL_KEYS[table]
    ]


def catalogue_union(catalogues: dict[str, DataFrame]) -> DataFrame:
    """One (category, id, title) relation over the catalogues, tagged with their category label."""
    parts = [
        df.select(F.lit(CATEGORY_OF_TABLE[t]).alias("category"), F.col("id"), F.col("title"))
        for t, df in sorted(catalogues.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
