"""Vocabularies and code lookups over made-up tags and invented countries and languages."""

from vitrine.operators.lookups import normalize_countries, normalize_languages


def texts(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "seq bigint, c string")


def test_countries_by_code_or_name(spark):
    columns = "alpha2 string, alpha3 string, name string, official_name string"
    known = spark.createDataFrame([("QX", "QXA", "Quexland", "Free State of Quexland"), ("VO", "VOR", "Vorn", None)], columns)
    asked = texts(spark, "qx", "Vor", " VORN ", "free state of quexland", "Quex", None)
    found = [(r.country, r.country_ok) for r in normalize_countries(asked, "c", known).orderBy("seq").collect()]
    assert found == [("QX", True), ("VO", True), ("VO", True), ("QX", True), (None, False), (None, True)]


def test_languages_by_code_or_name(spark):
    # "Ve" is the name of one language and the short code of another; the code comes first.
    known = spark.createDataFrame([("vex", "ve", "Vexian"), ("oru", None, "Ve")], "alpha3 string, alpha2 string, name string")
    asked = texts(spark, "VEX", "vexian", "oru", "ve", "vexi")
    found = [(r.language, r.language_ok) for r in normalize_languages(asked, "c", known).orderBy("seq").collect()]
    assert found == [("Vexian", True), ("Vexian", True), ("Ve", True), ("Vexian", True), (None, False)]
