"""The first n rows by key and id against sorting, with ties, missing keys and more ties than one task sorts."""

import random

from pyspark.sql import functions as F

from reviewlens.functions import selection


def test_first_rows_equal_sorting(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(rng.choice((None, 5, 5, 7, rng.randrange(-2 ** 62, 2 ** 62), rng.randrange(90))), f"r{k}") for k in range(400)]
    df = spark.createDataFrame(rows, "key long, id string")
    ordered = [i for _, i in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]
    for few in (10_000, 20):
        monkeypatch.setattr(selection, "FEW", few)
        for n in (0, 1, 150, 263, 399, 400, 999):
            first = selection.is_among_first(df, F.col("key"), "id", n, shift=50)
            assert {r.id for r in df.where(first).collect()} == set(ordered[:n])
    assert df.limit(0).where(selection.is_among_first(df.limit(0), F.col("key"), "id", 3, 50)).count() == 0


def test_texts_at_ranks_equal_sorting(spark):
    rng = random.Random(4)
    groups = {g: sorted(rng.choice(("", "prefix-", "prefix-1")) + str(rng.randrange(10 ** rng.randrange(1, 9))) for _ in range(90)) for g in "ab"}
    groups["b"] = sorted(groups["b"] + ["same"] * 40)
    rows = spark.createDataFrame([(g, t) for g, texts in groups.items() for t in texts], "g string, id string")
    ranks = [(g, k) for g in groups for k in (1, 2, 45, 89, len(groups[g]))]
    for few in (100, 0):
        got = selection.texts_at_ranks(rows, ["g"], "id", spark.createDataFrame(ranks, "g string, rank long"), few=few)
        assert sorted(map(tuple, got.collect())) == sorted((g, k, groups[g][k - 1]) for g, k in ranks)
    assert selection.texts_at_ranks(rows, ["g"], "id", spark.createDataFrame([], "g string, rank long")).isEmpty()
