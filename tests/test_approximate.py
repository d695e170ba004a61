"""The approximate per-game figures stay within their stated error."""

import math
import os

from reviewlens.plans import dashboard
from oracle import rows_of_sql
from reviewlens.operators.dashboard import DISTINCT_REVIEWERS_EXACT_SQL, PLAYTIME_QUANTILES_EXACT_SQL


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    store = os.path.join(data_root, "sf0.01")
    got = {r.appid: r for r in dashboard.playtime_quantiles_approx(spark, store).collect()}
    exact, _ = rows_of_sql(store, """
        SELECT appid, list(playtime_at_review ORDER BY playtime_at_review) FROM reviews
        WHERE playtime_at_review IS NOT NULL GROUP BY appid""")
    assert set(got) == {a for a, _ in exact}
    for appid, values in exact:
        n = len(values)
        assert got[appid].n == n
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            v = getattr(got[appid], name)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (appid, name, v)
            target = math.ceil(q * n)
            gap = 0 if positions[0] <= target <= positions[-1] else min(abs(target - positions[0]),
                                                                         abs(target - positions[-1]))
            assert gap <= 0.01 * n, (appid, name, gap, n)
    assert rows_of_sql(store, PLAYTIME_QUANTILES_EXACT_SQL)[0]


def test_distinct_authors_within_five_percent(spark, data_root):
    store = os.path.join(data_root, "sf0.01")
    got = {r.appid: r for r in dashboard.distinct_reviewers_approx(spark, store).collect()}
    exact, _ = rows_of_sql(store, DISTINCT_REVIEWERS_EXACT_SQL)
    for appid, reviews, authors in exact:
        assert got[appid].reviews == reviews
        assert abs(got[appid].reviewers_estimate - authors) <= 0.05 * max(authors, 1)
