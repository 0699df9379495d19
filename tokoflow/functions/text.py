"""Case-insensitive substring search with SQL LIKE wildcards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_ci(column: Column, term: str) -> Column:
    """``term`` occurs in ``column`` ignoring case; only '%' and '_' are wildcards.

    NULL never matches (the comparison is NULL, which a filter drops).
    """
    literal = term.replace("\\", "\\\\")
    return column.ilike(f"%{literal}%")


def any_contains_ci(columns: list[Column], term: str) -> Column:
    """``term`` occurs in at least one of ``columns``; NULL-safe to False."""
    return reduce(lambda a, b: a | b,
                  [F.coalesce(contains_ci(c, term), F.lit(False)) for c in columns])


def shorten(text: Column, length: int = 30, end: str = "...", leeway: int = 5) -> Column:
    """Shorten long text at a word boundary with an ellipsis.

    Text up to ``length + leeway`` characters is kept whole; longer text is
    cut to ``length - len(end)`` characters, back to the last space when
    there is one, and ``end`` is appended.
    """
    cut = F.substring(text, 1, length - len(end))
    at_word = F.regexp_replace(cut, " [^ ]*$", "")
    return F.when(F.char_length(text) <= length + leeway, text).otherwise(F.concat(at_word, F.lit(end)))


def title_case(text: Column) -> Column:
    """Every word capitalised ('makanan ringan' -> 'Makanan Ringan')."""
    return F.initcap(text)
