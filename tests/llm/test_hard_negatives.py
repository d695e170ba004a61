"""Hard negatives against a full comparison, on made-up vectors."""

import numpy as np
import pytest

from reviewlens.llm.hard_negatives import SplitTree, lifted, mine_hard_negatives


def full_comparison(anchors, rows, positives=5, negatives=10):
    got = []
    for i, label, q in anchors:
        scored = sorted((-sum(a * b for a, b in zip(q, v)), j, other) for j, other, v in rows if j != i)
        for s, j, _ in [x for x in scored if x[2] == label][:positives]:
            near = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
            got += [(i, j, rank, x[1], -s, -x[0]) for rank, x in enumerate(near, 1)]
    return sorted(got)


@pytest.fixture()
def rows():
    rng = np.random.default_rng(6)
    centres = rng.integers(-40, 40, (8, 6))
    made = [(k, int(k % 3), (centres[k % 8] + rng.integers(-9, 9, 6)).astype(float).tolist()) for k in range(240)]
    return made + [(300 + k, 1, made[6][2]) for k in range(40)]


def test_negatives_equal_a_full_comparison(spark, rows):
    odd = [(500, None, rows[0][2]), (501, 1, None), (502, 1, [1.0, None]), (503, 2, [float("nan")] * 6), (None, 1, rows[0][2])]
    table = (spark.createDataFrame(rows + odd, "id long, label int, vector array<double>")
             .selectExpr("*", "map(1, 2) AS leaf", "'x' AS part").repartition(3))
    want = full_comparison([r for r in rows if r[0] % 10 == 0], rows)
    assert len(want) > 300
    for sample_rows, leaf_rows in ((4096, 8192), (100, 30)):
        got = mine_hard_negatives(table.where("id % 10 = 0"), table, sample_rows=sample_rows, leaf_rows=leaf_rows)
        assert sorted(map(tuple, got.collect())) == want


def test_empty_tables_and_labels_without_partner(spark, rows):
    table = spark.createDataFrame(rows[:3], "id long, label int, vector array<double>")
    assert mine_hard_negatives(table, table).count() == 0
    assert mine_hard_negatives(table.limit(0), table).count() == 0
    assert mine_hard_negatives(table, table.limit(0)).count() == 0


def test_subtrees_outside_the_window_are_left_out():
    """Well separated groups: an anchor only visits leaves that can hold the wanted scores, and misses none."""
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 100, (40, 5))
    vectors = centres[rng.integers(0, 40, 4000)] + rng.normal(0, 1, (4000, 5))
    norm = float((vectors ** 2).sum(axis=1).max())
    tree = SplitTree(lifted(vectors[:1000], norm), norm, 30)
    leaf = tree.file(lifted(vectors, norm), measure=True)
    anchors = vectors[:50]
    scores = anchors @ vectors.T
    best = np.sort(scores, axis=1)[:, -5]
    anchor, visited = tree.visits(anchors, best, np.full(50, np.inf))
    seen = set(zip(anchor.tolist(), visited.tolist()))
    assert all((a, leaf[r]) in seen for a, r in zip(*np.nonzero(scores >= best[:, None])))
    assert len(seen) < 50 * tree.leaves / 3
