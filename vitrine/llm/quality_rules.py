"""Document quality rules: a table of thresholds compiled into one Spark projection.

Everything is built-in SQL functions on the document's own row: no user
function, no shuffle and no second look at the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was on are with as be at by this from or "
    "der die das und ist in den von zu mit auf für ein eine nicht sich im dem "
    "le la les de des et est un une du en que qui dans pour sur pas au "
    "el los las y del que en un una por con para es no se su al"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low`` <= ``measure`` <= ``high``; a measure of NULL passes."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


#: The threshold table. Measures are the columns that ``measures`` adds.
RULES = (
    Rule("n_words", low=50),
    Rule("repeat_share", high=0.5),
    Rule("mean_word_chars", low=2, high=12),
    Rule("symbol_share", high=0.1),
    Rule("dup_line_share", high=0.5),
    Rule("stop_share", low=0.02),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Windows are compared by 64-bit hash. Sorting them puts equal ones side by
    side; each repeated window then covers three words, less what the next
    repeated one covers too.
    """
    n = F.size(words)
    triples = F.transform(
        F.arrays_zip(words.alias("a"), F.slice(words, 2, n).alias("b"), F.slice(words, 3, n).alias("c")),
        lambda t, i: F.struct(F.xxhash64(t["a"], t["b"], t["c"]).alias("h"), i.alias("i")),
    )
    return F.when(n >= 4, F.sort_array(F.slice(triples, 1, F.greatest(n - 2, F.lit(1)))))


def measures(text: str = "text") -> list[dict[str, Column]]:
    """The measures, in steps: each step's columns use those of the steps before it."""
    value = F.coalesce(F.col(text), F.lit(""))
    words, runs, at = F.col("_vt_words"), F.col("_vt_windows"), F.col("_vt_repeats")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    neighbours = F.arrays_zip(runs.alias("this"), F.slice(runs, 2, F.size(runs)).alias("next"))
    equal = F.filter(neighbours, lambda p: p["this"]["h"] == p["next"]["h"])
    starts = F.array_sort(F.array_distinct(F.flatten(F.transform(equal, lambda p: F.array(p["this"]["i"], p["next"]["i"])))))
    covered = F.aggregate(
        at,
        F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["sum"] + F.least(F.lit(3), i - s["last"])).alias("sum"), i.alias("last")),
        lambda s: s["sum"],
    )
    return [
        {"_vt_words": F.array_remove(F.split(value, SPACES), ""), "_vt_lines": lines},
        {"_vt_windows": _repeated_words(words)},
        {"_vt_repeats": starts},
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.regexp_count(value, F.lit(SYMBOLS)).cast("long"),
            "n_lines": F.size("_vt_lines").cast("long"),
            "n_dup_lines": (F.size("_vt_lines") - F.size(F.array_distinct("_vt_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
        },
        {
            "mean_word_chars": F.try_divide("word_chars", "n_words"),
            "symbol_share": F.try_divide("n_symbols", "word_chars"),
            "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
            "repeat_share": F.try_divide("n_repeat_words", "n_words"),
            "stop_share": F.try_divide("n_stop_words", "n_words"),
        },
    ]


def verdict(rules: tuple[Rule, ...] = RULES) -> dict[str, Column]:
    """``failed``: the measures out of bounds, in table order; ``kept``: whether there are none."""
    broken = [
        F.when(~F.coalesce(F.col(r.measure).between(r.low, r.high), F.lit(True)), F.lit(r.measure)) for r in rules
    ]
    failed = F.array_compact(F.array(*broken))
    return {"failed": failed, "kept": F.size(failed) == 0}


def rate_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` with its measures, ``failed`` and ``kept``.

    NULL text counts as empty and fails for having too few words. Columns of
    ``docs`` that share a measure's name are replaced.
    """
    for step in (*measures(text), verdict(rules)):
        docs = docs.withColumns(step)
    return docs.drop("_vt_words", "_vt_lines", "_vt_windows", "_vt_repeats")
