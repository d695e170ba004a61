"""Names and digests of columns, for operators that add to tables whose other columns they do not know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(table: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front for as long as the table has a column of that name."""
    taken = {c.lower() for c in table.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def row_digest(table: DataFrame) -> Column:
    """A string that only equal rows of ``table`` (text and others) share; columns of any type count."""
    others = [c for c in table.columns if c != "text"]
    return F.concat(F.coalesce(F.md5("text"), F.lit("")), F.lit(" "), F.md5(F.to_json(F.struct(*others))))
