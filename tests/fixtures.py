"""A store of seven reviews, made up for the tests, whose report values are worked out by hand.

Games 1, 2 and 3; authors u1 to u4 are stored, u9 is not. 2024-01-07 is a
Sunday. r5 has only spaces and r6 only a newline, so neither is scored.
"""

from reviewlens.schemas import GAMES, REVIEW_SCORES, REVIEWERS, REVIEWS

REVIEW_ROWS = [
    # id, appid, steamid, created, voted_up, votes_up, playtime, text
    ("r1", 1, "u1", "2024-01-06T23:59:59+00:00", 1, 10, 0, "good"),
    ("r2", 1, "u2", "2024-01-07 00:00:00", 0, 10, 599, "bad"),
    ("r3", 1, "u3", "2024-01-07T12:00:00+00:00", 1, 5, 600, "bad but fun"),
    ("r4", 1, "u1", "2024-01-08 00:00:00", 1, 0, 3000, "ok"),
    ("r5", 1, "u4", "2024-01-11T08:00:00+00:00", 0, 0, 12000, "   "),
    ("r6", 1, "u9", "2024-01-11T09:00:00+00:00", 1, 0, None, "\n"),
    ("r7", 2, "u1", "2024-01-08T10:00:00+00:00", 1, 1, 50, "great"),
]
SCORE_ROWS = [("r1", "positive", 0.75), ("r2", "negative", 0.5), ("r3", "negative", 1.0),
              ("r4", "neutral", 0.5), ("r7", "positive", 1.0)]


def edge_store(spark):
    reviews = spark.createDataFrame(
        [(i, a, s, t, len(t), "english", v, u, 0, 0.0, 0, p, p, 1, 0, 0, c, c)
         for i, a, s, c, v, u, p, t in REVIEW_ROWS], REVIEWS)
    scores = spark.createDataFrame([(i, lab, sc, "2024-02-01T00:00:00.000000+00:00")
                                    for i, lab, sc in SCORE_ROWS], REVIEW_SCORES)
    reviewers = spark.createDataFrame([(u, 10, 1, "2024-01-01 00:00:00") for u in ("u1", "u2", "u3", "u4")],
                                      REVIEWERS)
    games = spark.createDataFrame([(1, "One", "2024-01-01 00:00:00"), (2, "Two", "2024-01-01 00:00:00"),
                                   (3, "Three", "2024-01-01 00:00:00")], GAMES)
    return games, reviewers, reviews, scores
