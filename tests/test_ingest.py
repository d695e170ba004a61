"""Page stop rules, caps, defaults and the write path of an ingest, on made-up pages."""

import os

import pytest
from pyspark.sql import functions as F

from fixtures import edge_store
from reviewlens.operators import ingest
from reviewlens.schemas import REVIEW_PAGE
from reviewlens.sources.tables import table_path

NOW = "2025-01-10 00:00:00"

# Every page, author, id and details response in this file is made up for the test.


def review(rid, lang="english", author=("a1", 5, 2, 100, 50), text="fine", created=1704067200,
           wvs="0.5", voted=True):
    a = None if author is None else dict(zip(
        ("steamid", "num_games_owned", "num_reviews", "playtime_forever", "playtime_at_review"), author))
    return {"recommendationid": rid, "author": a, "review": text, "language": lang, "voted_up": voted,
            "votes_up": 1, "votes_funny": None, "weighted_vote_score": wvs, "comment_count": None,
            "steam_purchase": True, "received_for_free": None, "written_during_early_access": False,
            "timestamp_created": created, "timestamp_updated": None if created is None else created + 60}


def page(run, no, reviews, cursor="c", request="*", success=1, appid=1):
    return {"appid": appid, "run_id": run, "page_no": no, "fetched_at": None,
            "request_cursor": request if no == 0 else f"c{no - 1}", "success": success,
            "cursor": cursor if cursor is None else f"c{no}" if cursor == "c" else cursor,
            "reviews": reviews}


def pages_df(spark, pages):
    return spark.createDataFrame(pages, REVIEW_PAGE)


def test_stop_rules_language_and_cap(spark):
    pages = [
        # run 1: page 1 has success 0 and ends the pull; page 2 is never read.
        page(1, 0, [review("1a"), review("1b", lang="french")]),
        page(1, 1, None, success=0),
        page(1, 2, [review("1c")]),
        # run 2: page 0 repeats its cursor, so it is kept and ends the pull.
        page(2, 0, [review("2a")], cursor="*"),
        page(2, 1, [review("2b")]),
        # run 3: three English reviews but a cap of two, counted across pages; copies count once.
        page(3, 0, [review("3a"), review("3a")]),
        page(3, 0, [review("3a"), review("3a")]),
        page(3, 1, [review("3b")]),
        # run 4: an empty page ends the pull.
        page(4, 0, []),
        page(4, 1, [review("4a")]),
    ]
    got = ingest.accepted_page_reviews(pages_df(spark, pages), max_reviews=2)
    rows = sorted((r.run_id, r.page_no, r.position, r.recommendationid) for r in got.collect())
    assert rows == [(1, 0, 0, "1a"), (2, 0, 0, "2a"), (3, 0, 0, "3a"), (3, 0, 1, "3a")]


def test_normalize_defaults_and_rejects(spark):
    pages = [page(1, 0, [review("ok", wvs=None), review("blank", wvs=""), review(None),
                         review("noauthor", author=None), review("nosteam", author=(None, 1, 1, 1, 1)),
                         review("nots", created=None), review("nulltext", text=None)])]
    occ = ingest.accepted_occurrences(pages_df(spark, pages))
    rejected = {r.position: r.missing for r in ingest.rejected_page_reviews(occ).collect()}
    assert rejected == {2: "recommendationid", 3: "author", 4: "steamid", 5: "timestamp_created"}
    norm = {r.recommendation_id: r for r in ingest.normalized_page_reviews(occ).collect()}
    assert set(norm) == {"ok", "blank", "nulltext"}
    assert norm["ok"].weighted_vote_score == 0.0 and norm["blank"].weighted_vote_score is None
    assert norm["nulltext"].review_text == "" and norm["nulltext"].review_length == 0
    assert norm["ok"].votes_funny == 0 and norm["ok"].received_for_free == 0 and norm["ok"].voted_up == 1
    assert norm["ok"].timestamp_created == "2024-01-01T00:00:00+00:00"


def test_earliest_arrival_wins_and_stored_rows_stay(spark):
    _, _, stored, _ = edge_store(spark)
    pages = [page(2, 0, [review("new", text="second")]), page(1, 0, [review("new", text="first")]),
             page(1, 1, [review("r1", text="changed")])]
    occ = ingest.accepted_occurrences(pages_df(spark, pages))
    out = {r.recommendation_id: r for r in
           ingest.ingest_reviews(stored, ingest.normalized_page_reviews(occ)).collect()}
    assert out["new"].review_text == "first" and out["r1"].review_text == "good"
    assert len(out) == 8


def test_reviewers_latest_counts_and_first_seen(spark):
    _, reviewers, _, _ = edge_store(spark)
    pages = [page(1, 0, [review("x", author=("u1", 99, 7, 0, 0)), review("y", author=("new", 3, 1, 0, 0))]),
             page(2, 0, [review("z", author=("u1", 100, 8, 0, 0))])]
    occ = ingest.accepted_occurrences(pages_df(spark, pages))
    out = {r.steamid: r for r in ingest.refresh_reviewers(
        reviewers, ingest.normalized_page_reviews(occ), NOW).collect()}
    assert (out["u1"].num_games_owned, out["u1"].num_reviews, out["u1"].first_seen_at) == (
        100, 8, "2024-01-01 00:00:00")
    assert out["new"].first_seen_at == NOW and out["u2"].num_games_owned == 10


def test_new_games_named_from_latest_details(spark):
    games, _, _, _ = edge_store(spark)
    details = spark.createDataFrame([
        (7, "2024-01-01 00:00:00", '{"7": {"success": true, "data": {"name": "Old"}}}'),
        (7, "2024-02-01 00:00:00", '{"7": {"success": true, "data": {"name": "New"}}}'),
        (7, "2024-03-01 00:00:00", '{"7": {"success": false}}'),
        # A deliberately truncated response, made up for the test.
        (8, "2024-03-01 00:00:00", '{"8": {"data": {"na'),
        (9, "2024-03-01 00:00:00", '{"9": {"data": {"name": 42}}}'),
        (10, "2024-03-01 00:00:00", '{"10": {"data": {"name": {"en": "Ten"}}}}'),
        (11, "2024-03-01 00:00:00", '{"11": {"data": {"name": "Eleven"}}} and more'),
        (12, "2024-03-01 00:00:00", '{"status": "ok", "12": {"data": {"name": "Twelve"}}}'),
    ], "appid long, fetched_at string, body string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    pages = [page(1, 0, [review("a")], appid=7), page(2, 0, [], appid=8), page(3, 0, [], appid=1),
             *[page(n, 0, [], appid=n) for n in (9, 10, 11, 12)]]
    out = {r.appid: r.name for r in ingest.register_new_games(games, pages_df(spark, pages), details, NOW).collect()}
    assert out == {1: "One", 2: "Two", 3: "Three", 7: "New", 8: "App 8",
                   9: "App 9", 10: "App 10", 11: "App 11", 12: "Twelve"}


def _copy_edge_store(spark, root):
    games, reviewers, reviews, scores = edge_store(spark)
    for name, df in (("games", games), ("reviewers", reviewers), ("reviews", reviews),
                     ("review_scores", scores)):
        df.write.parquet(table_path(root, name))
    spark.createDataFrame([], "appid long, fetched_at timestamp, body string").write.parquet(
        table_path(root, "game_details"))


def test_scan_table_reads_text_formats_with_declared_schema(spark, workdir):
    from reviewlens.schemas import REVIEWS
    from reviewlens.sources.tables import scan_table
    _, _, reviews, _ = edge_store(spark)
    reviews.write.json(os.path.join(workdir, "reviews.json"))
    back = scan_table(spark, workdir, "reviews", appid=2, fmt="json")
    assert back.schema == REVIEWS and [r.recommendation_id for r in back.collect()] == ["r7"]
