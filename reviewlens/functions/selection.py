"""The first n rows of a table, or the rows at given ranks, without ranking all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.ordering import ordered_positions

#: Bits of the order key that one pass over the rows resolves.
BITS_PER_PASS = 14
#: Rows that are few enough to be sorted by one task.
FEW = 10_000


def is_among_first(rows: DataFrame, key: Column, tie: str, n: int, shift: int) -> Column:
    """A condition on the columns of ``rows`` that holds for its first ``n`` rows by ``key``, then ``tie``.

    ``key`` is a whole number, NULL first; no two rows may share both. Each pass
    counts rows per range of the key and goes on with the range that holds row
    ``n``, until that has few rows; only those are sorted. ``shift`` says how
    many low bits of the key the first ranges span: it should leave some
    thousand ranges, whose counts reach the Spark driver.
    """
    if n <= 0:
        return F.lit(False)
    key = F.coalesce(key.cast("long"), F.lit(-2 ** 63))
    inside, left = rows, n
    while True:
        counts = inside.groupBy(F.shiftright(key, shift).alias("range")).count().orderBy("range").collect()
        for found in counts:
            if left <= found["count"]:
                break
            left -= found["count"]
        else:
            return F.lit(True)
        inside = inside.where(F.shiftright(key, shift) == found["range"])
        if found["count"] <= FEW or shift == 0:
            break
        shift = max(0, shift - BITS_PER_PASS)
    edge = inside.select(key.alias("key"), F.col(tie).alias("tie"))
    if found["count"] <= FEW:
        last = edge.orderBy("key", "tie").offset(left - 1).first()
    else:
        last = ordered_positions(edge, ["key"], [F.col("tie").asc()]).where(F.col("position") == left).first()
    return (key < last["key"]) | ((key == last["key"]) & (F.col(tie) <= last["tie"]))


def texts_at_ranks(rows: DataFrame, keys: list[str], text: str, wanted: DataFrame, step: int = 3, few: int = 100_000) -> DataFrame:
    """(*keys, rank, text): of each group the text that has a given rank in ascending order, from 1.

    ``wanted`` has ``keys`` and ``rank``. Texts are counted by their first ``step``
    characters, then those with the right beginning by the next ones, until only equal
    texts are left; no group is sorted. Up to ``few`` wanted ranks are sent to
    the rows; with more of them the rows are shuffled by key.
    """
    open_ = wanted.select(*keys, "rank", F.col("rank").alias("_left"), F.lit("").alias("_start")).checkpoint()
    found = None
    while True:
        n = open_.count()
        if found is not None and not n:
            return found
        beginning = F.substring(F.col(text), F.lit(1), F.length("_start") + step)
        counts = (rows.select(*keys, text).join(F.broadcast(open_) if n <= few else open_, keys)
                  .where(F.col(text).startswith(F.col("_start")))
                  .groupBy(*keys, "rank", "_left", beginning.alias("_start"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.min(text).alias(text), F.max(text).alias("_last")))
        so_far = Window.partitionBy(*keys, "rank").orderBy("_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hit = (counts.withColumn("_to", F.sum("_n").over(so_far)).where("_left <= _to and _left > _to - _n")
               .withColumn("_left", F.expr("_left - _to + _n")).checkpoint())
        settled = hit.where(F.col(text) == F.col("_last")).select(*keys, "rank", text)
        found = settled if found is None else found.unionByName(settled)
        open_ = hit.where(F.col(text) != F.col("_last")).select(*keys, "rank", "_left", "_start")
