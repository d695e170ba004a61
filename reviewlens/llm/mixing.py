"""Mixing sources to target weights over the course of training.

Every source has a weight that changes linearly while training runs. Its
integral says how many words of the source are due by any moment, and the
inverse of that curve gives each document the moment at which its words fall
due: its training position. Sorting by position yields the curriculum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.columns import free_name, row_digest
from reviewlens.llm.storage import stored
from reviewlens.llm.words import word_count


@dataclass(frozen=True)
class Schedule:
    """A source's weight at moment t of training: ``weight * (1 + slope * (1 - 2t))``, 0 <= t <= 1.

    The mean over training is ``weight``; a slope of 1 starts at twice that and
    fades to nothing, -1 does the reverse.
    """

    weight: float
    slope: float = 0.0


DEFAULT_SCHEDULES = (Schedule(3, 0.5), Schedule(1, -0.5), Schedule(2, 0.0))


def moment_due(share: Column, slope: Column) -> Column:
    """The t by which ``share`` of a source's words are due: the inverse of t + slope * (t - t*t)."""
    b = 1 + slope
    return 2 * share / (b + F.sqrt(F.greatest(b * b - 4 * slope * share, F.lit(0.0))))


def source_targets(sized: DataFrame, schedules: tuple[Schedule, ...] = DEFAULT_SCHEDULES,
                   total_share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """One row per source: its size, its target and its schedule's slope.

    Sources take the schedules in turn by name, NULL last. All targets together are
    ``total_share`` of all words; none exceeds ``max_repeats`` times its
    source, and what that cuts off is shared out among the others by weight.
    That is the level at which each source gets the smaller of level * weight
    and its limit: sources are ranked by the level that fills them, and the
    wanted one lies where the running total of the filled ones fits.
    """
    weights = F.array(*(F.lit(float(s.weight)) for s in schedules))
    slopes = F.array(*(F.lit(float(s.slope)) for s in schedules))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
               .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("turn", F.pmod("place", F.lit(len(schedules))))
               .withColumn("weight", F.get(weights, F.col("turn"))).withColumn("slope", F.get(slopes, F.col("turn")))
               .withColumn("limit", (max_repeats * F.col("source_size")).cast("double"))
               .withColumn("fills_at", F.col("limit") / F.col("weight")))
    everything = Window.partitionBy()
    filled = Window.orderBy("fills_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    level = ((total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filled), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))))
    # The first source that its own level does not fill has the level of all that are left.
    return (sources.withColumn("own_level", level)
            .withColumn("level", F.min(F.when(F.col("own_level") <= F.col("fills_at"), F.struct("fills_at", "place", "own_level")))
                        .over(everything)["own_level"])
            .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")))
            .select("source", "source_size", "source_docs", "target", "slope"))


def mix_documents(docs: DataFrame, schedules: tuple[Schedule, ...] = DEFAULT_SCHEDULES, total_share: float = 1.5,
                  max_repeats: int = 2, bucket_docs: int = 2000, seed: int = 7, carry: tuple[str, ...] = ()) -> DataFrame:
    """Size, target, words taken and training positions of every document, sorted by position.

    ``docs`` has doc_id, source and text; NULL text has no words. A source's
    documents stand in an order fixed by ``seed``, one full pass after another,
    and each pass takes a document if the middle of its words comes before the
    source's target. So whole documents are taken, and a source misses its
    target by half a document at most. ``positions`` holds one moment in
    [0, 1] per time that the document is taken; documents never taken come
    last. Rows with the same doc_id are documents of their own, and an empty
    table stays empty. Of other columns only those named in ``carry`` are returned.

    Running totals are taken in buckets of about ``bucket_docs`` documents,
    each starting from the sum of the buckets before it, so a large source
    is spread over many tasks.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("_order"), *carry),
                   "document-sizes")
    targets = stored(source_targets(sized, schedules, total_share, max_repeats), "source-targets")
    n_buckets = F.ceil(F.col("source_docs") / bucket_docs)
    spread = F.shiftrightunsigned("_order", 1) / F.lit(float(2 ** 63))
    placed = (sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("_bucket", F.floor(spread * n_buckets)))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
               .select(F.col("source").alias("_source"), F.col("_bucket").alias("_of"),
                       F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_offset")))
    inside = (Window.partitionBy("source", "_bucket").orderBy(F.shiftrightunsigned("_order", 1), "_order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    middle = F.col("_offset") + F.col("_before") + F.col("size") / 2
    due = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: k * F.col("source_size") + middle),
                   lambda x: x < F.col("target"))
    positions = F.transform(due, lambda x: moment_due(x / F.col("target"), F.col("slope")))
    return (placed.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_of")))
            .withColumn("positions", positions)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * F.size("positions")).alias("taken"), "positions", *carry)
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def in_training_order(docs: DataFrame, **settings) -> DataFrame:
    """All columns of ``docs`` and the mix's ``size``, ``source_size``, ``target``, ``taken`` and ``positions``, sorted by position.

    ``settings`` are those of ``mix_documents``, which places the documents
    without moving their texts; each text then moves once to its place. Where
    ``docs`` has a column of such a name itself, the mix's gets underscores in front.
    """
    key = free_name(docs, "_row")
    named = docs.withColumn(key, row_digest(docs))
    mixed = mix_documents(named, carry=(key,), **settings)
    added = {c: free_name(docs, c) for c in ("size", "source_size", "target", "taken", "positions")}
    # Equal rows are interchangeable: one of them serves all their places.
    return (named.dropDuplicates([key]).join(mixed.select(key, *(F.col(c).alias(name) for c, name in added.items())), key)
            .select(*docs.columns, *added.values())
            .orderBy(F.get(added["positions"], F.lit(0)).asc_nulls_last(), "doc_id"))
