"""Catalogue records with nearly the same name: a similarity join on parts of names that hardly differ."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import collapse
from vitrine.sources.sinks import write_and_read

#: What a record's name is made of, besides its title; movies and games must also share their premiere.
NAME_PARTS = {"movies": (), "games": ("developer",), "songs": ("artist", "album_name"), "books": ("author",)}


def name_of(table: str) -> Column:
    return F.concat_ws("|", *[F.lower(collapse(c)) for c in ("title", *NAME_PARTS[table])])


def pieces(name: Column) -> Column:
    """Distinct runs of three characters; a shorter name is its only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(name, i, F.lit(3))))


def _parity(codes: Column) -> Column:
    """Which remainders of 64 an odd number of codes has, as bits."""
    bits = F.transform(codes, lambda c: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(c, F.lit(64)).cast("int")))
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda total, b: total.bitwiseXOR(b))


def _keys_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part of a row's ``codes`` as a whole, and with any one code left out, as one number."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = batch.slice(start, 1000)
            codes, parts = rows["codes"], rows["parts"].to_numpy()
            n, flat = np.diff(codes.offsets.to_numpy()), codes.flatten().to_numpy()
            row = np.repeat(np.arange(len(n)), n)
            first = np.cumsum(parts) - parts
            part = first[row] + flat % parts[row]
            owner = np.repeat(np.arange(len(n)), parts)
            # The place of a part tells equal contents of different parts apart.
            totals = rows["seed"].to_numpy()[owner] + (np.arange(len(owner)) - first[owner])
            np.bitwise_xor.at(totals, part, flat)
            at = np.concatenate([owner, row])
            keys = {"key": np.concatenate([totals, totals[part] ^ flat]), "whole": np.arange(len(at)) < len(owner)}
            yield pa.RecordBatch.from_pydict({c: rows[c].take(pa.array(at)) for c in ("number", "n", "bits")} | keys)


def part_keys(names: DataFrame, percent: int) -> DataFrame:
    """(number, n, bits, key, whole): keys of which two similar names share one that is ``whole`` for either.

    Two names of at most m pieces each that overlap by ``percent`` differ in at
    most d = 2 m (100 - percent) / (100 + percent) pieces. Dealt by their hash
    over d / 2 + 1 parts, at least one part differs in one piece or none. So a
    name gives each of its parts as a whole, and with any one piece left out.
    m is the end of a range of sizes; a name also gives the parts for the range
    of the largest names that can be similar to it. Each differing piece
    changes one of the ``bits``.
    """
    codes = F.transform(pieces(F.col("name")), lambda p: F.xxhash64(p))
    sized = names.select("block", "number", codes.alias("codes")).withColumns({"n": F.size("codes"), "bits": _parity(F.col("codes"))})

    def size_range(n: Column) -> Column:
        return F.floor(F.log(1.25, n))

    ranges = F.sequence(size_range(F.col("n")), size_range(F.floor(F.col("n") * 100 / percent)))
    ranged = sized.withColumn("range", F.explode(ranges))
    differing = F.floor(2 * F.ceil(F.pow(F.lit(1.25), F.col("range") + 1)) * (100 - percent) / (100 + percent))
    ranged = ranged.select("number", "n", "bits", "codes", (F.floor(differing / 2) + 1).alias("parts"), F.xxhash64("block", "range").alias("seed"))
    return ranged.mapInArrow(_keys_of_parts, "number long, n int, bits long, key long, whole boolean")


def similar_names(names: DataFrame, work_dir: str, percent: int = 80) -> DataFrame:
    """(block, id_a, id_b, similarity) of all pairs within a ``block`` whose pieces overlap by ``percent`` or more.

    ``names`` has block, id and name. Only names with a part in common, but for
    one piece, are compared (see ``part_keys``), so common words bring few
    together. ``work_dir`` takes the names.
    """
    spark = names.sparkSession
    numbered = names.select("block", "id", "name", F.monotonically_increasing_id().alias("number"))
    numbered = write_and_read(spark, numbered, os.path.join(work_dir, "names"))
    keys = part_keys(numbered, percent)
    wholes = keys.where("whole").select("key", *[F.col(c).alias(f"{c}_b") for c in ("number", "n", "bits")])
    near_size = 100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b")
    differing = F.bit_count(F.col("bits").bitwiseXOR(F.col("bits_b")))
    near = near_size & (differing * (100 + percent) <= (F.col("n") + F.col("n_b")) * (100 - percent))
    # Keys are many times the names that they come from, so no side is small enough to be sent to every task.
    met = keys.drop("whole").join(wholes.hint("merge"), "key").where(near & (F.col("number") != F.col("number_b")))
    pairs = met.select(F.least("number", "number_b").alias("number_a"), F.greatest("number", "number_b").alias("number_b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(numbered.select(*[F.col(c).alias(f"{c}_{end}") for c in numbered.columns]), f"number_{end}")
    # Equal hashes of different parts bring a few others together; the pieces themselves decide.
    cut = pairs.where("block_a = block_b AND id_a <> id_b").withColumns({f"pieces_{end}": pieces(F.col(f"name_{end}")) for end in ("a", "b")})
    both = cut.withColumn("shared", F.size(F.array_intersect("pieces_a", "pieces_b")))
    both = both.withColumn("together", F.size("pieces_a") + F.size("pieces_b") - F.col("shared"))
    return both.where(100 * F.col("shared") >= percent * F.col("together")).select(
        F.col("block_a").alias("block"), F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"),
        (F.col("shared") / F.col("together")).alias("similarity"),
    )
