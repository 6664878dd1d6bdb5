"""Reading headed CSV feeds into all-text rows with their positions.

Feeds may be Windows-1252. The CSV reader refuses that charset unless a
legacy session setting is on, so the text is read as ISO-8859-1 (which maps
every byte to one character) and the code points where Windows-1252 differs
are translated with a column expression. Header names are stripped, every
column is read as text, and whole-field missing-value tokens become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.domains import CSV_NULL_TOKENS
from vitrine.functions.text import null_if_token


def _cp1252_pairs() -> tuple[str, str]:
    """(latin-1 characters, Windows-1252 characters) for the bytes where the two differ."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_LATIN1, _CP1252 = _cp1252_pairs()


def from_cp1252(c: Column) -> Column:
    """Re-decode text that was read as ISO-8859-1 but written as Windows-1252."""
    return F.translate(c, _LATIN1, _CP1252)


def _reader(spark: SparkSession, encoding: str, multiline: bool):
    return (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_feed_csv(
    spark: SparkSession, path: str, encoding: str = "windows-1252", multiline: bool = True
) -> DataFrame:
    """All-text rows of a headed CSV feed with ``line_no``, the 0-based row position.

    Quoted fields may hold commas, quotes and newlines (``multiLine`` files are
    read whole by one task each, so parallelism comes from many files). Rows
    are numbered in file-name order, then file-block order, then row order:
    per-block row counts (one row per block) are summed into offsets, so no
    step gathers the rows themselves.
    """
    cp1252 = encoding.lower().replace("_", "-") in ("windows-1252", "cp1252")
    read_as = "ISO-8859-1" if cp1252 else encoding
    header = _reader(spark, read_as, multiline).csv(path).columns
    names = [from_cp1252_name(h) if cp1252 else h for h in header]
    names = [n.strip() for n in names]
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    raw = _reader(spark, read_as, multiline).option("enforceSchema", True).schema(schema).csv(path)
    raw = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    blocks = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = F.sum("_n").over(
        Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = blocks.select("_file", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    numbered = raw.join(F.broadcast(offsets), ["_file", "_block"])
    line_no = (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")

    def text(i: int) -> Column:
        c = F.col(f"_c{i}")
        c = from_cp1252(c) if cp1252 else c
        return null_if_token(c, CSV_NULL_TOKENS)

    return numbered.select(line_no.alias("line_no"), *[text(i).alias(n) for i, n in enumerate(names)])


def from_cp1252_name(name: str) -> str:
    return name.translate(str.maketrans(_LATIN1, _CP1252))
