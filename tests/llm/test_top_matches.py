"""Top matches against a full comparison, on made-up vectors."""

import numpy as np

from reviewlens.llm.top_matches import best_of_cell, top_matches


def full_comparison(queries, rows, k):
    got = []
    for i, q in queries.items():
        scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i)
        got += [(i, rank, j, -s) for rank, (s, j) in enumerate(scored[:k], 1)]
    return sorted(got)


def test_dropping_candidates_early_loses_none():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 60, (12, 40))
    rows = np.floor(centres[rng.integers(0, 12, 3000)] + rng.normal(0, 10, (3000, 40)))
    rows[100:400] = rows[7]
    ids = np.arange(3000)
    q, c, s = best_of_cell(rows[::30], rows, ids[::30], ids, 5, 8)
    got = {a: [] for a in range(100)}
    for a, b, x in zip(q, c, s):
        got[a].append((-x, b))
    scores = rows[::30] @ rows.T
    for a in range(100):
        assert sorted(got[a]) == sorted((-scores[a, b], b) for b in range(3000) if b != 30 * a)[:5]


def test_matches_equal_a_full_comparison(spark):
    rng = np.random.default_rng(9)
    rows = [(k, rng.integers(-9, 9, 6).astype(float).tolist()) for k in range(200)]
    rows += [(200 + k, rows[3][1]) for k in range(20)] + [(220, [1.0]), (220, [1.0]), (221, [])]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>").selectExpr("*", "1 AS score", "map(1, 2) AS rank").repartition(3)
    queries = {k: v for k, v in rows if k % 10 == 0}
    padded = [(j, v + [0.0] * (6 - len(v))) for j, v in rows]
    want = full_comparison({i: v + [0.0] * (6 - len(v)) for i, v in queries.items()}, padded, 5)
    for cell_rows in (10000, 37):
        got = sorted(map(tuple, top_matches(table.where("id % 10 = 0"), table, 5, cell_rows, 2).collect()))
        assert got == want
    few = table.where("id < 3")
    assert top_matches(few, few, 5).count() == 6
    assert top_matches(table.limit(0), table).count() == 0 and top_matches(few, table.limit(0)).count() == 0
