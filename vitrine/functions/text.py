"""Text expressions: null tokens, Unicode-aware stripping, re-casing and tag lists.

All helpers return Spark ``Column`` expressions, so they stay inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.domains import NULL_TOKENS

# Unicode white space, as Python's str.split() and str.strip() see it.
_WS = r"(?U)\s"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: list[str] = NULL_TOKENS) -> Column:
    """NULL when the whole field is one of the missing-value tokens."""
    c = col_of(c)
    return F.when(~c.isin(tokens), c)


def strip(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def collapse(c: Column | str) -> Column:
    """Strip the ends and collapse inner white-space runs to one space."""
    return F.regexp_replace(strip(c), r"(?U)\s+", " ")


def fold(c: Column | str) -> Column:
    """Key form of a text: stripped and lower-cased."""
    return F.lower(strip(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL or for text that is empty after stripping."""
    c = col_of(c)
    return c.isNull() | (strip(c) == "")


def _capitalize(w: Column) -> Column:
    return F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))


def _smart_word(w: Column) -> Column:
    # A word that is all upper case and holds a cased letter stays; others are capitalised.
    return F.when((w == F.upper(w)) & (w != F.lower(w)), w).otherwise(_capitalize(w))


def _title_runs(t: Column) -> Column:
    # Capitalise every run of letters, leave everything between runs as it is.
    parts = F.regexp_extract_all(t, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(parts, lambda p: F.when(p.rlike(r"^\p{L}"), _capitalize(p)).otherwise(p)), ""
    )


def recase(c: Column | str, mode: str | None = None) -> Column:
    """Re-case a text after collapsing white space.

    ``upper`` and ``lower`` change the whole text, ``capitalize`` upper-cases
    each word's first character and lower-cases the rest, ``title`` capitalises
    each run of letters. Any other mode keeps all-capital words (``RPG``,
    ``TV``) and capitalises the others (``Multi-player``).
    """
    t = collapse(c)
    if mode == "upper":
        return F.upper(t)
    if mode == "lower":
        return F.lower(t)
    if mode == "title":
        return _title_runs(t)
    return F.array_join(F.transform(F.split(t, " "), _capitalize if mode == "capitalize" else _smart_word), " ")


def canonical_tags(c: Column | str, mode: str | None = None) -> Column:
    """Drop null and blank tags, re-case, de-duplicate and sort by code point.

    NULL when nothing is left. Applying it twice changes nothing.
    """
    kept = F.filter(col_of(c), lambda x: x.isNotNull() & (strip(x) != ""))
    tags = F.array_sort(F.array_distinct(F.transform(kept, lambda x: recase(x, mode))))
    return F.when(F.size(tags) > 0, tags)


def has_tag(c: Column | str) -> Column:
    """True when a tag list holds at least one non-blank element."""
    return F.coalesce(F.exists(col_of(c), lambda x: x.isNotNull() & (strip(x) != "")), F.lit(False))


def contains_text(c: Column | str, text: str) -> Column:
    """Case-insensitive literal substring test; a NULL value never matches."""
    return F.lower(col_of(c)).contains(text.strip().lower())


def split_list(c: Column | str, sep: str) -> Column:
    """Split on a literal separator."""
    import re

    return F.split(col_of(c), re.escape(sep))
