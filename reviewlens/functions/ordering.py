"""Exact positions and running totals within groups, without one task per group.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to a
single task. When one game holds a third of all reviews, that task holds a
third of the table. Instead the rows are range-partitioned on
``(group, order)`` so that every slice is about the same size whatever the
skew. Each slice numbers its own rows and sums its own values; a small table
of per-slice totals then gives each slice the offset of everything before it
in the same group.

The range-partitioned rows are checkpointed to the shared folder first, so
the slice every row landed in is fixed and both uses of it agree, even if
an executor is lost and its tasks run again.

``in_slices`` and ``number_slices`` are the two halves of ``ordered_positions``.
Rows that stay in their slices can be filtered and numbered again without
being ordered anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import default_partitions, shared_dir

_SLICE = "_slice"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def ordered_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sum_cols: Sequence[str] = (),
    position_col: str = "position",
    slices: int | None = None,
) -> DataFrame:
    """``df`` with positions and running sums in the given order, as in ``number_slices``."""
    return number_slices(in_slices(df, group_cols, order, slices), group_cols, order, sum_cols, position_col).drop(_SLICE)


def in_slices(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], slices: int | None = None) -> DataFrame:
    """``df`` cut into slices of similar size by group and order; a column says which slice a row is in."""
    spark = df.sparkSession
    shared_dir(spark)
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    return (df.repartitionByRange(slices or default_partitions(spark), *keys)
            .withColumn(_SLICE, F.spark_partition_id())
            .checkpoint(eager=True))


def number_slices(
    ranged: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sum_cols: Sequence[str] = (),
    position_col: str = "position",
    next_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``position`` within each group and inclusive running sums.

    ``order`` must be a total order within a group (end it with a unique
    key). Each column in ``sum_cols`` gets ``<name>_running``: its sum over
    the group's rows up to and including this one. Each column in ``next_cols``
    gets ``<name>_next``: its value in the group's next row, which the next
    slice hands over at a border, or NULL in the last row.
    """
    group_cols = list(group_cols)
    rows = Window.partitionBy(_SLICE, *group_cols).orderBy(*order)
    w = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        F.row_number().over(w).alias("_local_pos"),
        *[F.sum(c).over(w).alias(f"_lsum_{c}") for c in sum_cols],
        *[F.lead(F.struct(*next_cols)).over(rows).alias("_lnext") for _ in next_cols[:1]],
    )

    totals = (local if next_cols else ranged).groupBy(_SLICE, *group_cols).agg(
        F.count(F.lit(1)).alias("_slice_rows"),
        *[F.sum(c).alias(f"_slice_{c}") for c in sum_cols],
        *[F.max(F.when(F.col("_local_pos") == 1, F.struct(*next_cols))).alias("_slice_first") for _ in next_cols[:1]],
    )
    before = (Window.partitionBy(*group_cols).orderBy(_SLICE)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        _SLICE, *group_cols,
        F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)).alias("_rows_before"),
        *[F.coalesce(F.sum(f"_slice_{c}").over(before), F.lit(0)).alias(f"_before_{c}")
          for c in sum_cols],
        *[F.lead("_slice_first").over(Window.partitionBy(*group_cols).orderBy(_SLICE)).alias("_after") for _ in next_cols[:1]],
    )
    tag = uuid.uuid4().hex[:8]
    la, oa = f"l{tag}", f"o{tag}"
    o = offsets.alias(oa)
    lf = local.alias(la)
    joined = lf.join(o, _null_safe_on(lf, o, [_SLICE, *group_cols]), "inner")
    out_cols = [F.col(f"{la}.{c}") for c in ranged.columns]
    out_cols.append((F.col(f"{la}._local_pos") + F.col(f"{oa}._rows_before")).alias(position_col))
    out_cols += [(F.col(f"{la}._lsum_{c}") + F.col(f"{oa}._before_{c}")).alias(f"{c}_running")
                 for c in sum_cols]
    out_cols += [F.coalesce(f"{la}._lnext", f"{oa}._after")[c].alias(f"{c}_next") for c in next_cols]
    return joined.select(*out_cols)
