"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("games", "game_details", "reviewers", "reviews", "review_scores", "review_pages", "patch_notes")


def duck(location: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_sql(location: str, sql: str):
    con = duck(location)
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def assert_same(df, location: str, sql: str, digits: int = 6, ignore=()):
    """Same column names, same multiset of rows (floats to ``digits`` places)."""
    expected, names = rows_of_sql(location, sql)
    assert df.columns == names, (df.columns, names)
    keep = [i for i, n in enumerate(names) if n not in ignore]
    got = sorted((tuple(_norm(r[i], digits) for i in keep) for r in rows_of_spark(df)), key=repr)
    want = sorted((tuple(_norm(r[i], digits) for i in keep) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
