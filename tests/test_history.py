"""Versions of reviews: made-up pulls that leave fields out, go back to an earlier text and land out of order."""

import datetime
import os

from oracle import assert_same
from reviewlens.operators.history import review_versions

PULLED = ("run_id long, page_no int, position int, fetched_at timestamp, recommendationid string, "
          "review struct<recommendationid:string,author:struct<steamid:string>,review:string,voted_up:boolean,"
          "timestamp_created:long,timestamp_updated:long>")


def day(n):
    return datetime.datetime(2024, 12, n)


def test_versions_follow_the_order_of_the_pulls(spark):
    def pull(run, name, text, vote, author="a"):
        return (run, 0, 0, day(run), name, (name, (author,), text, vote, 1, 1))

    stored = spark.createDataFrame([("1", "good", 1), ("2", None, None)], "recommendation_id string, review_text string, voted_up long")
    pulls = [pull(5, "1", "good", True), pull(2, "1", "good", True), pull(3, "1", "bad", None), pull(4, "1", None, False),
             pull(6, "2", None, None), pull(7, "2", "x", None), pull(8, "3", None, None), pull(9, "3", "y", True), pull(10, "1", "z", True, None)]
    got = review_versions(stored, spark.createDataFrame(pulls, PULLED)).orderBy("recommendation_id", "version").collect()
    assert [tuple(r) for r in got] == [
        ("1", 1, "good", 1, None, day(3)), ("1", 2, "bad", 1, day(3), day(4)), ("1", 3, "bad", 0, day(4), day(5)),
        ("1", 4, "good", 1, day(5), None), ("2", 1, None, None, None, day(7)), ("2", 2, "x", None, day(7), None),
        ("3", 1, None, None, day(8), day(9)), ("3", 2, "y", 1, day(9), None)]
