"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint is cut into short segments, and the vector of their bit
counts is a point in a grid. The Manhattan distance of two points is a lower
bound of the number of differing bits, so fingerprints within the limit are
found by a range join in the grid and then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.columns import row_digest
from reviewlens.llm.graph import connected_components
from reviewlens.llm.storage import stored
from reviewlens.session import ship_package

BITS = 64
#: Shingles whose bits are counted at once, to bound memory on very long texts.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as an unsigned number.

    A-Z are lower-cased, and each run of ``shingle_words`` words joined by
    spaces is hashed with XXH64 (seed 42). A bit is set if it is set in over
    half of the hashes, repeats included. A shorter text is one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at:min(at + BLOCK, n) + shingle_words - 1]
        runs = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``text_fingerprint`` of a column, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def batch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.array([text_fingerprint(t, shingle_words) for t in part], np.uint64).view(np.int64))

    return batch(text)


def segment_counts(fp: Column, segment_bits: int) -> Column:
    """The bit counts of all segments of one or two bits, packed in place."""
    if segment_bits == 1:
        return fp
    even, upper = F.lit(0x5555555555555555), F.shiftrightunsigned(fp, 1)
    one, two = fp.bitwiseXOR(upper).bitwiseAND(even), fp.bitwiseAND(upper).bitwiseAND(even)
    return one.bitwiseOR(F.shiftleft(two, 1))


def manhattan(a: Column, b: Column, segment_bits: int) -> Column:
    """Distance of two packed vectors of segment counts."""
    if segment_bits == 1:
        return F.bit_count(a.bitwiseXOR(b))
    fields = [F.abs(F.shiftrightunsigned(a, k).bitwiseAND(F.lit(3)) - F.shiftrightunsigned(b, k).bitwiseAND(F.lit(3)))
              for k in range(0, BITS, 2)]
    return sum(fields[1:], fields[0])


def grid_cells(points: DataFrame, max_bits: int, segment_bits: int, groups: int) -> DataFrame:
    """``points`` (fp) once per grid cell that it lies in.

    Segments are dealt into ``groups`` groups. Vectors at distance ``max_bits``
    or less differ in that many groups at most, so they agree on all the others
    and share the cell that those span.
    """
    edges = [round(k * (BITS / segment_bits) / groups) * segment_bits for k in range(groups + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    kept = [sum(masks[k] for k in chosen) for chosen in combinations(range(groups), groups - max_bits)]
    signed = np.array(kept, np.uint64).view(np.int64).tolist()
    return (points.select("fp", F.posexplode(F.array(*map(F.lit, signed))).alias("side", "mask"))
            .select("fp", "side", segment_counts(F.col("fp"), segment_bits).bitwiseAND(F.col("mask")).alias("cell")))


def linked_in_cells(members: DataFrame, max_bits: int, segment_bits: int) -> DataFrame:
    """Pairs (a, b) of fingerprints that share a cell and differ in ``max_bits`` bits or fewer."""
    a = members.select(F.col("fp").alias("a"), "side", "cell")
    b = members.select(F.col("fp").alias("b"), "side", "cell")
    near = manhattan(segment_counts(F.col("a"), segment_bits), segment_counts(F.col("b"), segment_bits), segment_bits)
    return (a.join(b, ["side", "cell"]).where((F.col("a") < F.col("b")) & (near <= max_bits))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b"))


def grid_groups(points: int, max_bits: int, members: int = 16) -> int:
    """The fewest groups of two-bit segments whose cells hold about ``members`` of so many unrelated fingerprints or fewer.

    Two random segments have equal bit counts with a chance of 3/8. More
    groups make finer cells, but put each fingerprint into more of them.
    """
    groups = max_bits + 3
    while groups < BITS // 2 and points * 0.375 ** (BITS / 2 * (groups - max_bits) / groups) > members:
        groups += 1
    return groups


def near_fingerprints(points: DataFrame, max_bits: int = 3, dense: int = 1000) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints ``fp`` that differ in ``max_bits`` bits or fewer, some of them twice.

    The first grid counts the bits of two-bit segments and is as fine as the
    number of fingerprints asks for. Where related texts still crowd a cell
    with more than ``dense`` members, it is divided again by a grid of 16
    groups of single bits, whose cells cannot hold more than
    2 ** (4 * max_bits) fingerprints whatever the size of the table.
    """
    cells = grid_cells(points, max_bits, 2, grid_groups(points.count(), max_bits))
    shared = cells.groupBy("side", "cell").count().where("count > 1")
    members = stored(cells.join(shared, ["side", "cell"]), "grid-cells")
    crowded = members.where(F.col("count") > dense).select("fp").distinct()
    return (linked_in_cells(members.where(F.col("count") <= dense), max_bits, 2)
            .union(linked_in_cells(grid_cells(crowded, max_bits, 1, 16), max_bits, 1)))


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked, and ``component_id`` is the smallest doc_id that links lead to.
    Texts without words, NULL included, have fingerprint 0 and are linked like
    any other. Equal fingerprints are compared once, as one point named by its
    smallest doc_id. A NULL doc_id belongs to the component of its fingerprint.
    """
    ship_package(docs.sparkSession)
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    points = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    near = near_fingerprints(points.select("fp"), max_bits)
    links = (near.join(points.select(F.col("fp").alias("a"), F.col("node").alias("node_a")), "a")
             .join(points.select(F.col("fp").alias("b"), F.col("node").alias("node_b")), "b")
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    component = connected_components(links)
    named = (points.join(component, "node", "left")
             .select("fp", F.coalesce("component", "node").alias("component_id")))
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` (doc_id, text and others) for each group of texts that links between fingerprints lead to.

    The row with the smallest doc_id stays, of several with the same one that
    with the smallest digest. Groups are told apart by their fingerprints, so
    different texts stay even if they share a doc_id or have none. Further
    columns may have any name and type; an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    digest = row_digest(docs)
    marked = stored(docs.select("doc_id", digest.alias("digest"), fingerprint(F.col("text"), shingle_words).alias("fp")),
                    "fingerprints")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("best")
    points = stored(marked.groupBy("fp").agg(best), "distinct-fingerprints")
    component = connected_components(near_fingerprints(points.select("fp"), max_bits))
    kept = (points.join(component.withColumnRenamed("node", "fp"), "fp", "left")
            .groupBy(F.coalesce("component", "fp")).agg(F.min("best").alias("best")).select(F.col("best.digest").alias("_digest")))
    return docs.withColumn("_digest", digest).join(kept, "_digest").dropDuplicates(["_digest"]).select(docs.columns)
