"""Word expressions shared by the text operators.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order; NULL text has none."""
    parts = F.split(F.coalesce(text, F.lit("")), f"{WHITE_SPACE}+")
    return F.array_remove(parts, "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def count_matching(text: Column, char_class: str) -> Column:
    """How many characters of the text belong to a regular-expression character class."""
    whole = F.coalesce(text, F.lit(""))
    return (F.length(whole) - F.length(F.regexp_replace(whole, char_class, ""))).cast("long")
