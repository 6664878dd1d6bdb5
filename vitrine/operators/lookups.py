"""Code-list lookups: countries to alpha-2 codes, languages to names.

The country and language code lists are bounded by their ISO standards
(a few hundred countries, some thousands of languages), so the alias tables
built from them are broadcast to the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import strip


def _aliases(codes: DataFrame, columns: list[tuple[str, int]], value: str) -> DataFrame:
    """One row per lower-cased alias: the value of the best-ranked code-list row that has it."""
    parts = [
        codes.select(F.lower(strip(c)).alias("alias"), F.lit(rank).alias("rank"), F.col(value).alias("value"))
        for c, rank in columns
    ]
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    allv = allv.where(F.col("alias").isNotNull() & (F.col("alias") != ""))
    best = allv.groupBy("alias").agg(F.min(F.struct("rank", "value")).alias("b"))
    return best.select("alias", F.col("b.value").alias("value"))


def country_aliases(countries: DataFrame) -> DataFrame:
    """alias → alpha-2 over alpha2, alpha3, name and official_name, codes ranked first."""
    return _aliases(countries, [("alpha2", 0), ("alpha3", 1), ("name", 2), ("official_name", 3)], "alpha2")


def language_aliases(languages: DataFrame) -> DataFrame:
    """alias → language name over alpha2, alpha3 and name; a code outranks a name."""
    return _aliases(languages, [("alpha2", 0), ("alpha3", 0), ("name", 1)], "name")


def normalize_codes(df: DataFrame, column: Column, aliases: DataFrame, out: str) -> DataFrame:
    """Attach ``out`` (the matched value) and ``{out}_ok`` for a text column.

    The text is stripped and compared ignoring case. Empty text gives NULL
    and ok; an unknown text gives NULL and not ok; NULL gives NULL and ok.
    """
    keyed = df.withColumn("_alias", F.lower(strip(column)))
    codes = aliases.select(F.col("alias").alias("_alias"), F.col("value").alias(out))
    joined = keyed.join(F.broadcast(codes), "_alias", "left")
    ok = F.col("_alias").isNull() | (F.col("_alias") == "") | F.col(out).isNotNull()
    return joined.withColumn(f"{out}_ok", ok).drop("_alias")


def normalize_countries(df: DataFrame, column: str, countries: DataFrame, out: str = "country") -> DataFrame:
    return normalize_codes(df, F.col(column), country_aliases(countries), out)


def normalize_languages(df: DataFrame, column: str, languages: DataFrame, out: str = "language") -> DataFrame:
    return normalize_codes(df, F.col(column), language_aliases(languages), out)


