"""Exact search for the vectors with the highest inner products, by columns.

Candidates are held dimension by dimension. Products are summed up over one
block of dimensions after another, and after each block whatever can no longer
reach the best scores found so far is dropped: what is still missing is at most
the product of the lengths of the remaining parts of both vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.vectors import codes, first_per_group, is_complete, matrix, one_per_id
from reviewlens.session import ship_package

#: Pairs of query and candidate whose sums are held at once.
PAIRS_AT_ONCE = 1 << 20
#: Share of surviving pairs below which they are listed one by one instead of as a full table.
SPARSE = 0.2


def rest_lengths(vectors: np.ndarray, edges: list[int]) -> np.ndarray:
    """Length of each vector's part from every edge on; one row per edge."""
    return np.array([np.sqrt((vectors[:, e:] ** 2).sum(axis=1)) for e in edges])


def surviving_pairs(queries: np.ndarray, columns: np.ndarray, rest_q: np.ndarray, rest_c: np.ndarray, edges: list[int],
                    floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, score) of all pairs that reach the query's ``floor``; ``columns`` has a row per dimension."""
    # Sums are rounded, so a pair that reaches the floor exactly may seem to miss it by this much.
    slack = 1e-9 * (rest_q[0].max(initial=0) * rest_c[0].max(initial=0) + 1)
    sums, listed = np.zeros((len(queries), columns.shape[1])), None
    for k, (start, end) in enumerate(zip(edges, edges[1:]), 1):
        if listed is None:
            sums += queries[:, start:end] @ columns[start:end]
            alive = sums + rest_q[k][:, None] * rest_c[k] >= floor[:, None] - slack
            if alive.sum() > SPARSE * alive.size:
                continue
            listed = np.nonzero(alive)
            sums = sums[listed]
        else:
            q, c = listed
            sums = sums + np.einsum("pd,dp->p", queries[q, start:end], columns[start:end, c])
            alive = sums + rest_q[k][q] * rest_c[k][c] >= floor[q] - slack
            listed, sums = (q[alive], c[alive]), sums[alive]
    if listed is None:
        listed = np.nonzero(sums >= floor[:, None])
        sums = sums[listed]
    return *listed, sums


def best_of_cell(queries: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int,
                 block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, score) of each query's ``k`` best candidates with another id."""
    edges = [*range(0, queries.shape[1], block), queries.shape[1]]
    rest_q, rest_c = rest_lengths(queries, edges), rest_lengths(candidates, edges)
    columns = np.ascontiguousarray(candidates.T)
    q, c, score = np.empty(0, int), np.empty(0, int), np.empty(0)
    floor = np.full(len(queries), -np.inf)
    # Small steps first: they soon give a floor that shortens the larger ones.
    start, size, most = 0, max(4 * k, 64), max(1, PAIRS_AT_ONCE // max(1, len(queries)))
    while start < len(candidates):
        end = min(start + min(size, most), len(candidates))
        new = surviving_pairs(queries, columns[:, start:end], rest_q, rest_c[:, start:end], edges, floor)
        other = query_ids[new[0]] != ids[new[1] + start]
        q, c, score = (np.append(a, b[other]) for a, b in zip((q, c, score), (new[0], new[1] + start, new[2])))
        best = first_per_group(q, score, ids[c], k)
        q, c, score = q[best], c[best], score[best]
        full = np.bincount(q, minlength=len(queries)) == k
        lowest = np.full(len(queries), np.inf)
        np.minimum.at(lowest, q, score)
        floor = np.where(full, lowest, -np.inf)
        start, size = end, 2 * size
    return q, c, score


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5, cell_rows: int = 8192, block: int = 16) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` candidates with the highest inner products, ranked from 1.

    Both tables have the columns ``id`` and ``vector``; others are ignored. A
    candidate with the query's own id is left out, equal scores go to the
    smaller id, and a query with fewer candidates gets them all. Rows without
    id, vector or any finite component take no part. Of queries that share an
    id the one with the smallest vector is asked; repeated candidates count as
    often as they occur. A shorter vector counts as if zeros followed.

    Both tables are dealt into parts of about ``cell_rows`` rows, and each task
    compares one part of the queries with one of the candidates, ``block``
    dimensions at a time, so it needs the same memory whatever their sizes.
    """
    ship_package(queries.sparkSession)
    asked, held = (t.select("id", F.col("vector").cast("array<double>").alias("vector"))
                   .where(F.col("id").isNotNull() & is_complete(F.col("vector"))) for t in (queries, candidates))
    across, down = (max(1, -(-t.count() // cell_rows)) for t in (queries, candidates))

    def dealt(rows: DataFrame, own: int, other: int, cell) -> DataFrame:
        placed = rows.withColumn("_own", F.monotonically_increasing_id() % own)
        return placed.select("id", "vector", F.explode(F.transform(F.sequence(F.lit(0), F.lit(other - 1)),
                                                                   lambda x: cell(F.col("_own"), x))).alias("cell"))

    left = dealt(one_per_id(asked), across, down, lambda q, c: q * down + c)
    right = dealt(held, down, across, lambda c, q: q * down + c)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        width = max(matrix(t["vector"]).shape[1] for t in (asked, held))
        query_ids, ids = codes(asked["id"], held["id"])
        q, c, score = best_of_cell(matrix(asked["vector"], width), matrix(held["vector"], width), query_ids, ids, k, block)
        return pa.table({"query_id": asked["id"].take(pa.array(q)), "id": held["id"].take(pa.array(c)), "score": score})

    types = [t.schema["id"].dataType.simpleString() for t in (queries, candidates)]
    found = left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(search, f"query_id {types[0]}, id {types[1]}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
