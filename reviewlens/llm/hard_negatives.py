"""Hard negatives: vectors of another label that score high, but clearly lower than a true match.

Vectors are filed in a tree of hyperplanes. A node has several split points,
and each vector below it belongs to the nearest one. Every split point also
knows the smallest and largest distance to the vectors of each of its
siblings. A search wants scores within a window, which is a shell around the
anchor; a subtree whose distances from any split point cannot meet that shell
is left out. Whatever remains is compared exactly.

Higher inner products must mean smaller distances. For that each vector gets
one more component that brings all of them to the same length, and an anchor
gets a zero there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored
from reviewlens.llm.vectors import codes, first_per_group, is_complete, matrix, one_per_id
from reviewlens.session import ship_package

#: Scores that are held at once.
SCORES_AT_ONCE = 1 << 21


def lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """The vectors with a further component that makes their squared length ``norm``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(norm - (vectors ** 2).sum(axis=1), 0))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T, 0))


@dataclass
class Node:
    """Split points, and below each of them a further node or the number of a leaf."""

    points: np.ndarray
    below: list[Node | int]
    #: Smallest and largest distance from each split point (row) to the vectors below each of them (column).
    nearest: np.ndarray = field(init=False)
    farthest: np.ndarray = field(init=False)

    def __post_init__(self):
        self.nearest = np.full((len(self.points),) * 2, np.inf)
        self.farthest = np.full((len(self.points),) * 2, -np.inf)


class SplitTree:
    """A tree built from a sample of lifted vectors; ``leaf_sample`` sampled vectors or fewer make a leaf."""

    def __init__(self, sample: np.ndarray, norm: float, leaf_sample: int, ways: int = 16):
        self.norm, self.nodes, self.leaves = norm, [], 0
        self.root = self._grow(np.unique(sample, axis=0), max(1, leaf_sample), ways)

    def _grow(self, sample: np.ndarray, leaf_sample: int, ways: int) -> Node | int:
        if len(sample) <= leaf_sample:
            self.leaves += 1
            return self.leaves - 1
        # Each further split point is the vector farthest from those chosen before.
        chosen = [0]
        gap = distances(sample, sample[:1])[:, 0]
        while len(chosen) < min(ways, len(sample)):
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, distances(sample, sample[chosen[-1:]])[:, 0])
        points = sample[chosen]
        side = distances(sample, points).argmin(axis=1)
        node = Node(points, [])
        self.nodes.append(node)
        node.below = [self._grow(sample[side == k], leaf_sample, ways) for k in range(len(points))]
        return node

    def file(self, vectors: np.ndarray, measure: bool = False) -> np.ndarray:
        """The leaf of each lifted vector; ``measure`` widens the nodes' distance ranges to take them in."""
        leaf = np.zeros(len(vectors), np.int64)
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if isinstance(node, int):
                leaf[rows] = node
                continue
            gaps = distances(vectors[rows], node.points)
            side = gaps.argmin(axis=1)
            for k, below in enumerate(node.below):
                part = gaps[side == k]
                if len(part):
                    if measure:
                        node.nearest[:, k] = np.minimum(node.nearest[:, k], part.min(axis=0))
                        node.farthest[:, k] = np.maximum(node.farthest[:, k], part.max(axis=0))
                    waiting.append((below, rows[side == k]))
        return leaf

    def visits(self, anchors: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(anchor, leaf) wherever a leaf may hold a vector that scores from ``lowest`` to ``highest`` with the anchor."""
        base = (anchors ** 2).sum(axis=1) + self.norm
        slack = 1e-6 * np.sqrt(base)
        outer, inner = (np.sqrt(np.maximum(base - 2 * x, 0)) for x in (lowest, highest))
        anchors = np.column_stack([anchors, np.zeros(len(anchors))])
        found, waiting = [], [(self.root, np.arange(len(anchors)))]
        while waiting:
            node, rows = waiting.pop()
            if isinstance(node, int):
                found.append((rows, np.full(len(rows), node)))
                continue
            gaps = distances(anchors[rows], node.points)
            for k, below in enumerate(node.below):
                near, far = node.nearest[:, k], node.farthest[:, k]
                closest = np.maximum(gaps - far, near - gaps).max(axis=1)
                reached = (closest <= outer[rows] + slack[rows]) & ((gaps + far).min(axis=1) >= inner[rows] - slack[rows])
                if np.isfinite(near[0]) and reached.any():
                    waiting.append((below, rows[reached]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


@dataclass
class Index:
    """All rows filed by leaf part, the number of parts of each leaf, the tree with its distance ranges, and its sample."""

    rows: DataFrame
    leaves: DataFrame
    tree: SplitTree
    sample: np.ndarray
    labels: np.ndarray
    ids: pa.ChunkedArray


def build_index(rows: DataFrame, sample_rows: int, leaf_rows: int) -> Index:
    """File ``rows`` (id, label, vector) under a tree whose shape comes from at most ``sample_rows`` of them.

    The distance ranges cover all rows. A leaf with more than ``leaf_rows`` rows, such as
    many copies of one vector, is dealt into several parts.
    """
    spark = rows.sparkSession
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    n, largest, width = rows.agg(F.count("*"), F.max(norm), F.max(F.size("vector"))).first()
    picked = rows.select("id", "label", "vector").sample(min(1.0, sample_rows / max(n, 1)), 7).limit(sample_rows).toArrow()
    sample, largest = matrix(picked["vector"], width or 0), largest or 0.0
    tree = SplitTree(lifted(sample, largest), largest, -(-len(sample) * leaf_rows // max(n, 1)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tree.leaves, np.int64)
        for batch in batches:
            counts += np.bincount(tree.file(lifted(matrix(batch.column(0), width), largest), measure=True), minlength=tree.leaves)
        for k, node in enumerate(tree.nodes):
            size = node.nearest.size
            yield pa.RecordBatch.from_arrays(
                [pa.array([k] * size), pa.array(range(size)), pa.array(node.nearest.ravel()), pa.array(node.farthest.ravel())], names)
        yield pa.RecordBatch.from_arrays([pa.array([-1] * len(counts)), pa.array(range(len(counts))), pa.array(-counts.astype(float)),
                                          pa.array(counts.astype(float))], names)

    names = ["node", "place", "nearest", "farthest"]
    # A row per pair of sibling split points and per leaf; both are bounded by the sample.
    ranges = (rows.select("vector").mapInArrow(measure, "node long, place long, nearest double, farthest double")
              .groupBy("node", "place").agg(F.min("nearest"), F.max("farthest"), F.sum("farthest")).collect())
    counts = dict.fromkeys(range(tree.leaves), 0)
    for k, place, near, far, total in ranges:
        if k < 0:
            counts[place] = int(total)
        else:
            tree.nodes[k].nearest.flat[place], tree.nodes[k].farthest.flat[place] = near, far
    sizes = [-(-counts[leaf] // leaf_rows) for leaf in range(tree.leaves)]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            leaf = tree.file(lifted(matrix(batch.column("vector"), width), largest))
            part = (seen + np.arange(len(leaf))) % np.maximum(np.array(sizes), 1)[leaf]
            seen += len(leaf)
            yield batch.append_column("leaf", pa.array(leaf)).append_column("part", pa.array(part))

    filed = rows.mapInArrow(file, f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}, "
                                  "vector array<double>, leaf long, part long")
    leaves = spark.createDataFrame([(leaf, size) for leaf, size in enumerate(sizes) if size], "leaf long, parts long")
    return Index(filed, leaves, tree, sample, picked["label"].to_numpy(), picked["id"])


def floor_of_sample(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest score of each row, or -inf where fewer count."""
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf)


def search(index: Index, anchors: DataFrame, schema: str, visit, compare) -> DataFrame:
    """Send every anchor to the leaves that ``visit`` names and ``compare`` it there with their rows."""
    def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, leaf = visit(batch)
            yield batch.take(pa.array(anchor)).append_column("leaf", pa.array(leaf))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
    # There are no more leaves than sampled rows.
    sent = (anchors.mapInArrow(travel, f"{fields}, leaf long").join(F.broadcast(index.leaves), "leaf")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
    return sent.groupBy("leaf", "part").cogroup(index.rows.groupBy("leaf", "part")).applyInArrow(compare, schema)


def mine_hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), sample_rows: int = 4096, leaf_rows: int = 8192) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), negatives ranked from 1.

    Both tables have ``id``, ``label`` and ``vector``; others are ignored. A score
    is the inner product with the anchor, and equal scores go by the smaller
    id. An anchor's positives are the ``positives`` best rows of its label with
    another id. For each of them come the ``negatives`` best rows of other
    labels that score between the two percentages of the positive's score,
    borders included; fewer if there are no more, none for a negative score.

    Rows without id, label, vector or any finite component take no part. Of
    anchors that share an id the smallest row is used; repeated rows count as
    often as they occur. A shorter vector counts as if zeros followed.

    ``sample_rows`` bounds the rows that shape the tree and nothing else: every row is
    filed and the result is exact.
    """
    ship_package(rows.sparkSession)
    low, high = window
    asked, held = (t.select("id", "label", F.col("vector").cast("array<double>").alias("vector"))
                   .where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_complete(F.col("vector"))) for t in (anchors, rows))
    asked, index = stored(one_per_id(asked), "anchors"), build_index(held, sample_rows, leaf_rows)
    tree, sample, labels, sample_ids = index.tree, index.sample, index.labels, index.ids
    width = sample.shape[1]
    id_type, row_type = (t.schema["id"].dataType.simpleString() for t in (anchors, rows))

    def scored(anchor: pa.Table, row: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Scores of some anchors at a time with all rows of a leaf part; rows of the anchor's own id have NaN."""
        a, r = matrix(anchor["vector"], width), matrix(row["vector"], width)
        both = max(a.shape[1], r.shape[1])
        a, r = (np.pad(x, ((0, 0), (0, both - x.shape[1]))) for x in (a, r))
        anchor_ids, ids = codes(anchor["id"], row["id"])
        same = np.equal.outer(anchor["label"].to_numpy(), row["label"].to_numpy()) if len(r) else np.empty((len(a), 0), bool)
        step = max(1, SCORES_AT_ONCE // max(1, len(r)))
        for start in range(0, len(a), step):
            scores = a[start:start + step] @ r.T
            scores[anchor_ids[start:start + step, None] == ids] = np.nan
            yield start, scores, same[start:start + step]

    def visit_positives(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        vectors = matrix(batch.column("vector"), width)
        scores = vectors[:, :width] @ sample.T
        own, ids = codes(pa.chunked_array([batch.column("id")]), sample_ids)
        scores[(batch.column("label").to_numpy()[:, None] != labels) | (own[:, None] == ids)] = -np.inf
        return tree.visits(vectors[:, :width], floor_of_sample(scores, positives), np.full(len(vectors), np.inf))

    def compare_positives(anchor: pa.Table, row: pa.Table) -> pa.Table:
        found = []
        ids = codes(row["id"])[0]
        for start, scores, same in scored(anchor, row):
            a, r = np.nonzero(same & ~np.isnan(scores))
            best = first_per_group(a, scores[a, r], ids[r], positives)
            found.append((a[best] + start, r[best], scores[a[best], r[best]]))
        a, r, score = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 3
        return pa.table({"anchor_id": anchor["id"].take(pa.array(a)), "positive_id": row["id"].take(pa.array(r)),
                         "positive_score": score.astype(float)})

    def ranked(found: DataFrame, keys: list[str], score: str, tie: str, k: int, name: str) -> DataFrame:
        best = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
        return found.withColumn(name, F.row_number().over(best)).where(F.col(name) <= k)

    matches = ranked(search(index, asked, f"anchor_id {id_type}, positive_id {row_type}, positive_score double",
                            visit_positives, compare_positives), ["anchor_id"], "positive_score", "positive_id", positives, "place")
    matches = stored(matches, "positives")
    wanted = (matches.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("matches"))
              .select("id", F.transform("matches", lambda m: m["positive_score"]).alias("scores"),
                      F.transform("matches", lambda m: m["place"]).alias("places")))

    def visit_negatives(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        scores = matrix(batch.column("scores"))
        smallest = np.array([min(s.as_py()) for s in batch.column("scores")])
        return tree.visits(matrix(batch.column("vector"), width)[:, :width], low * smallest / 100, high * scores.max(axis=1) / 100)

    def compare_negatives(anchor: pa.Table, row: pa.Table) -> pa.Table:
        found = []
        ids = codes(row["id"])[0]
        limits, places = matrix(anchor["scores"], positives), matrix(anchor["places"], positives)
        for start, scores, same in scored(anchor, row):
            for k in range(positives):
                positive, place = limits[start:start + len(scores), k, None], places[start:start + len(scores), k]
                fits = (low * positive <= 100 * scores) & (100 * scores <= high * positive) & ~same & (place > 0)[:, None]
                a, r = np.nonzero(fits)
                best = first_per_group(a, scores[a, r], ids[r], negatives)
                found.append((a[best] + start, r[best], scores[a[best], r[best]], place[a[best]]))
        a, r, score, place = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 4
        return pa.table({"anchor_id": anchor["id"].take(pa.array(a)), "place": place.astype(np.int32),
                         "negative_id": row["id"].take(pa.array(r)), "negative_score": score.astype(float)})

    chosen = ranked(search(index, asked.join(wanted, "id"), f"anchor_id {id_type}, place int, negative_id {row_type}, negative_score double",
                           visit_negatives, compare_negatives), ["anchor_id", "place"], "negative_score", "negative_id", negatives, "rank")
    return chosen.join(matches, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id",
                                                               "positive_score", "negative_score")
