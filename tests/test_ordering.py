"""Exact positions and running totals against a brute-force pandas version."""

import random

import pandas as pd
from pyspark.sql import functions as F

from reviewlens.functions.ordering import ordered_positions


def _rows():
    rng = random.Random(7)
    rows = []
    # One hot group holding most rows, a few small ones, NULL orders and a NULL group.
    for i in range(3000):
        g = 1 if i % 10 < 8 else (2 if i % 10 == 8 else None)
        votes = None if i % 97 == 0 else rng.choice([0, 0, 0, 1, 2, 5, 10])
        rows.append((g, votes, f"{i:08d}", rng.randint(0, 3)))
    rows.append((3, 4, "x", 1))
    return rows


def test_positions_and_sums_match_brute_force(spark):
    df = spark.createDataFrame(_rows(), "g long, votes long, id string, v long")
    order = [F.col("votes").desc_nulls_last(), F.col("id").asc()]
    got = (ordered_positions(df, ["g"], order, sum_cols=["v"], slices=7)
           .toPandas().set_index("id").sort_index())
    pdf = pd.DataFrame(_rows(), columns=["g", "votes", "id", "v"])
    pdf["_nulls"] = pdf["votes"].isna()
    pdf["_gkey"] = pdf["g"].fillna(-1)
    pdf = pdf.sort_values(["_gkey", "_nulls", "votes", "id"], ascending=[True, True, False, True])
    pdf["position"] = pdf.groupby("_gkey").cumcount() + 1
    pdf["v_running"] = pdf.groupby("_gkey")["v"].cumsum()
    want = pdf.set_index("id").sort_index()
    assert list(got["position"]) == list(want["position"])
    assert list(got["v_running"]) == list(want["v_running"])
