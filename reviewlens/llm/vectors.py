"""Vectors as table columns and as matrices, for the operators that compare them by inner product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def one_per_id(rows: DataFrame) -> DataFrame:
    """One row for each value of ``id``: of several the one with the smallest other columns."""
    others = [c for c in rows.columns if c != "id"]
    return rows.groupBy("id").agg(F.min(F.struct(*others)).alias("_row")).select("id", "_row.*")


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """One row of at least ``width`` numbers per vector; shorter vectors are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    table = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    table[np.arange(table.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return table


def codes(*ids: pa.ChunkedArray) -> list[np.ndarray]:
    """Numbers for the ids of several columns, in order of the ids and equal where they are equal."""
    together = pa.concat_arrays([part for column in ids for part in column.chunks])
    order = np.unique(together.to_numpy(zero_copy_only=False), return_inverse=True)[1]
    return np.split(order, np.cumsum([len(column) for column in ids])[:-1])


def first_per_group(group: np.ndarray, score: np.ndarray, tie: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, best first; equal scores go by the smaller ``tie``."""
    order = np.lexsort((tie, -score, group))
    sorted_groups = group[order]
    starts = np.flatnonzero(np.append(True, sorted_groups[1:] != sorted_groups[:-1])) if len(order) else np.empty(0, int)
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]
