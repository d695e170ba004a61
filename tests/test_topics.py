"""Topics of the sample store, their figures counted again word by word."""

import math
import re
from itertools import combinations

from reviewlens.operators.topics import review_topics
from reviewlens.plans import insights


def test_topics_cover_reviews_and_figures_are_right(spark, sf_medium):
    topics = sorted(insights.review_topics(spark, sf_medium).collect())
    rows = spark.read.parquet(f"{sf_medium}/reviews.parquet").where("review_text is not null").select("review_text", "voted_up").collect()
    texts = [({w.lower() for w in re.findall(r"\w+", r.review_text)}, r.voted_up) for r in rows]
    assert [t.topic for t in topics] == list(range(1, 21)) and len({frozenset(t.words) for t in topics}) == 20
    assert [t.reviews for t in topics] == sorted((t.reviews for t in topics), reverse=True)
    touched = set()
    for t in topics:
        own = [k for k, (words, _) in enumerate(texts) if len(words & set(t.words)) >= 3]
        touched.update(own)
        votes = [texts[k][1] for k in own if texts[k][1] is not None]
        assert t.reviews == len(own) and len(set(t.words)) == 10
        assert t.recommend_pct is None if not votes else math.isclose(t.recommend_pct, 100 * sum(votes) / len(votes))
        share = {w: sum(w in words for words, _ in texts) / len(texts) for w in t.words}
        assert max(share.values()) <= 0.5
        both = [(a, b, sum(a in words and b in words for words, _ in texts) / len(texts)) for a, b in combinations(t.words, 2)]
        each = [math.log(p / (share[a] * share[b])) / -math.log(p) if p else -1 for a, b, p in both]
        assert math.isclose(t.coherence, sum(each) / 45, abs_tol=1e-9)
    assert sum(t.coherence for t in topics) / 20 > 0.3
    assert len(touched) >= len(texts) / 3


def test_too_few_words_give_no_topics(spark):
    rows = spark.createDataFrame([("a b", 1), (None, 0)], "review_text string, voted_up long")
    assert review_topics(rows).count() == 0 and review_topics(rows.limit(0)).count() == 0
