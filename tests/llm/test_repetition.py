"""Periodic runs against a brute-force search on made-up texts over tiny alphabets."""

import random

from reviewlens.llm import repetition


def brute_force(words, min_length, min_periods):
    """Every stretch that keeps a period, extended as far as it goes, with its smallest period."""
    found = {}
    n = len(words)
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(min_length, min_periods * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((*run, q) for run, q in found.items())


def made_up_words(rng):
    """A few random words, some of them said many times over."""
    words = []
    for _ in range(rng.randrange(1, 7)):
        part = [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 9))]
        words += part * rng.choice((1, 1, 2, 4, 5, 9)) + part[:rng.randrange(len(part))]
    return words


def test_runs_match_brute_force():
    rng = random.Random(5)
    for min_length, min_periods in ((6, 4), (6, 4), (1, 2), (4, 2), (9, 3)):
        texts = [made_up_words(rng) for _ in range(400)] + [[], ["a"], ["a"] * 6, ["a"] * 5, ["a", "b"] * 300, ["a"] * 3000]
        got = repetition.runs_of([[w.encode() for w in t] for t in texts], min_length, min_periods)
        want = [brute_force(t, min_length, min_periods) for t in texts]
        assert got == want
        assert sum(map(len, want)) > 100


def test_collapsed_text_keeps_one_period(spark):
    rows = [(1, "x a b\ta b a b  a b\ny"), (2, None), (3, ""), (4, " \t\n"), (5, "no no no no no no"), (5, "no no no no no no"),
            (None, "na na " * 7 + "end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "map(1, 2) AS collapsed")
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repetition.find_runs(docs).collect()]
    want = [(1, 10, [(1, 8, 2)], "x a b y"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""),
            (5, 6, [(0, 6, 1)], "no"), (5, 6, [(0, 6, 1)], "no"), (None, 8, [(0, 7, 1)], "na na end")]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repetition.find_runs(docs.limit(0)).count() == 0


def test_a_long_text_is_searched_alone(spark, monkeypatch):
    monkeypatch.setattr(repetition, "WORDS_AT_ONCE", 50)
    rng = random.Random(8)
    texts = [made_up_words(rng) for _ in range(60)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r.runs] for r in repetition.find_runs(docs).collect()}
    assert got == {k: brute_force(t, 6, 4) for k, t in enumerate(texts)}
