import pytest

#: Texts made up for the tests: empty, odd, very long, and equal but for case.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One",
    "one two three four",
    "Über die Straße, İstanbul und ſo weiter",
    "a b c " * 30_000,
    "x" * 300_000,
    "1" * 20_000 + "." + "2" * 20_000,
    "emoji 😀 before a name@mail.example.org after",
    "line\nline\nline\n\nother line",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, each twice, with NULLs in every column, a repeated row and columns of clashing names."""
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", "clash", i) for i, t in enumerate(ODD_TEXTS * 2)]
    rows += [rows[5], (None, "one", "s1", None, None), (None, None, None, None, None)]
    schema = "doc_id long, text string, source string, shard string, position long"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, shard string, position long")
