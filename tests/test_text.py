import pytest
from pyspark.sql import functions as F

from vitrine.functions.text import canonical_tags, collapse, null_if_token, recase, strip


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [("noir", "Noir"), ("UHF radio", "UHF Radio"), ("sea-tales", "Sea-tales"), ("Part IV", "Part IV"),
     ("  amber \t glow ", "Amber Glow"), ("x1 2B", "X1 2B")],
)
def test_default_recasing_keeps_capital_words(spark, text, expected):
    assert one(spark, recase(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "mode,text,expected",
    [("upper", "a b", "A B"), ("lower", "A  B", "a b"), ("capitalize", "hello WORLD-wide", "Hello World-wide"),
     ("title", "they're multi-player", "They'Re Multi-Player"), ("other", "UHF radio", "UHF Radio")],
)
def test_recasing_modes(spark, mode, text, expected):
    assert one(spark, recase(F.col("v"), mode), text) == expected


def test_strip_removes_unicode_white_space(spark):
    assert one(spark, strip(F.col("v")), " \t x y  ") == "x y"
    assert one(spark, collapse(F.col("v")), " x \t  y ") == "x y"


def test_canonical_tags_example_and_idempotence(spark):
    tags = ["item1", "new_item", "Item7", "item1", "new item"]
    once = one(spark, canonical_tags(F.col("v")), tags, "v array<string>")
    assert once == ["Item1", "Item7", "New Item", "New_item"]
    assert one(spark, canonical_tags(F.col("v")), once, "v array<string>") == once


def test_canonical_tags_drops_blank_and_null(spark):
    assert one(spark, canonical_tags(F.col("v")), [None, " ", ""], "v array<string>") is None
    assert one(spark, canonical_tags(F.col("v")), ["MOSS", "moss", "Moss"], "v array<string>") == ["MOSS", "Moss"]


def test_null_tokens_only_whole_fields(spark):
    df = spark.createDataFrame([("NA",), ("N/A",), ("<NA>",), ("NAB",), (" NA",)], "v string")
    out = [r[0] for r in df.select(null_if_token("v")).collect()]
    assert out == [None, None, None, "NAB", " NA"]
