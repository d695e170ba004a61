"""The streaming refresh ends where the batch ingest does, whatever the landing order or restarts."""

import os
import shutil

from pyspark.sql import functions as F

from fixtures import edge_store
from test_ingest import NOW, page, pages_df, review
from reviewlens.operators import ingest
from reviewlens.sources.tables import table_path
from reviewlens.streaming.refresh import StreamingRefresh, daily_counts


def _store(spark, root):
    games, reviewers, reviews, scores = edge_store(spark)
    for name, df in (("games", games), ("reviewers", reviewers), ("reviews", reviews),
                     ("review_scores", scores)):
        df.write.parquet(table_path(root, name))
    spark.createDataFrame([], "appid long, fetched_at timestamp, body string").write.parquet(
        table_path(root, "game_details"))


# Pages made up for the test: two pulls, one ended early by a failed page.
PAGES = [
    page(1, 0, [review("a1", text="good"), review("dup", text="first copy")]),
    page(1, 1, [review("a2", text="bad")]),
    page(1, 2, None, success=0),          # ends run 1
    page(1, 3, [review("gone")]),         # after the end: never accepted
    page(2, 0, [review("dup", text="later copy"), review("r1", text="edited stored review")]),
    page(2, 1, [review("b1", text="   ", created=1704499200)], cursor=None),
]


def _land(spark, folder, order, prefix):
    """Drop each page into the landing folder as its own file, in the given order."""
    for i, idx in enumerate(order):
        written = os.path.join(folder + "-written", f"{prefix}{i:02d}")
        pages_df(spark, [PAGES[idx]]).coalesce(1).write.parquet(written)
        part = next(f for f in os.listdir(written) if f.endswith(".parquet"))
        shutil.copyfile(os.path.join(written, part), os.path.join(folder, f"{prefix}{i:02d}.parquet"))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_with_late_pages_and_restart_equals_batch(spark, workdir):
    store = os.path.join(workdir, "store")
    _store(spark, store)
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    checkpoint = os.path.join(workdir, "checkpoint")
    # Land run 1's later pages first (including the page after the stop), then stop the stream.
    _land(spark, landing, [3, 1, 4], "early")
    refresh = StreamingRefresh(spark, store, NOW)
    refresh.start(landing, checkpoint, max_files_per_trigger=1, glob="*.parquet").awaitTermination()
    # 'gone' was taken while its pull's stop page had not landed yet.
    assert "gone" in {r.recommendation_id for r in refresh.streamed_reviews().collect()}
    # The rest lands late; a new stream resumes from the same checkpoint.
    _land(spark, landing, [0, 2, 5, 4], "late")
    refresh = StreamingRefresh(spark, store, NOW)
    refresh.start(landing, checkpoint, max_files_per_trigger=2, glob="*.parquet").awaitTermination()

    _, _, stored, scores = edge_store(spark)
    all_pages = pages_df(spark, PAGES)
    batch = ingest.ingest_reviews(stored, ingest.normalized_page_reviews(ingest.accepted_occurrences(all_pages)))
    assert _sorted(refresh.store.reviews) == _sorted(batch)
    streamed = {r.recommendation_id: r for r in refresh.streamed_reviews().collect()}
    assert set(streamed) == {"a1", "a2", "dup", "b1"} and streamed["dup"].review_text == "first copy"
    # One score row per stored-or-streamed review with non-space text.
    scored = refresh.store.review_scores
    assert scored.groupBy("recommendation_id").count().filter("count > 1").count() == 0
    ids = {r.recommendation_id for r in scored.collect()}
    # r6 was stored without a score; the stream scores it too.
    assert ids == {"r1", "r2", "r3", "r4", "r6", "r7", "a1", "a2", "dup"}
    counts = {(r.appid, str(r.day)): (r.new_reviews, r.new_recommended)
              for r in refresh.daily_counts().collect()}
    assert counts == {(r.appid, str(r.day)): (r.new_reviews, r.new_recommended)
                      for r in daily_counts(refresh.streamed_reviews()).collect()}
    batch_reviewers = ingest.refresh_reviewers(edge_store(spark)[1], ingest.normalized_page_reviews(
        ingest.accepted_occurrences(all_pages)), NOW)
    assert _sorted(refresh.store.reviewers) == _sorted(batch_reviewers)
    assert counts == {(1, "2024-01-01"): (3, 3), (1, "2024-01-06"): (1, 1)}
    reviewers = {r.steamid: r for r in refresh.store.reviewers.collect()}
    assert reviewers["a1"].first_seen_at == NOW and reviewers["u1"].first_seen_at == "2024-01-01 00:00:00"


def _refresh(spark, workdir, *batches):
    store = os.path.join(workdir, "store")
    _store(spark, store)
    refresh = StreamingRefresh(spark, store, NOW)
    for epoch, pages in enumerate(batches):
        refresh.process(pages_df(spark, pages), epoch)
    return refresh


def _ids(df):
    return {r.recommendation_id for r in df.collect()}


def test_a_late_failed_first_page_withdraws_the_whole_pull(spark, workdir):
    refresh = _refresh(spark, workdir, [page(1, 1, [review("w1", author=("w", 1, 1, 1, 1))])])
    assert _ids(refresh.streamed_reviews()) == {"w1"}
    refresh.process(pages_df(spark, [page(1, 0, None, success=0)]), 1)
    assert refresh.streamed_reviews().isEmpty()
    assert "w" not in {r.steamid for r in refresh.store.reviewers.collect()}
    assert "w1" not in _ids(refresh.store.review_scores)


def test_replay_after_a_crash_between_any_two_writes(spark, workdir, monkeypatch):
    first, late = [page(1, 0, [review("c0")]), page(1, 2, [review("c2")])], [page(1, 1, None, success=0)]
    for crash_at in (0, 1, 2):
        refresh = _refresh(spark, os.path.join(workdir, str(crash_at)), first)
        write, calls = StreamingRefresh._replace_groups, []

        def crash(self, *args):
            if len(calls) == crash_at:
                raise OSError("made up for the test")
            calls.append(args)
            write(self, *args)

        with monkeypatch.context() as m:
            m.setattr(StreamingRefresh, "_replace_groups", crash)
            if crash_at < 2:
                try:
                    refresh.process(pages_df(spark, late), 1)
                    raise AssertionError("the write should have failed")
                except OSError:
                    pass
            else:  # every write done, but the epoch not committed
                refresh.process(pages_df(spark, late), 1)
        refresh.process(pages_df(spark, late), 1)
        assert _ids(refresh.streamed_reviews()) == {"c0"}


def test_an_earlier_arrival_brings_its_own_text_and_score(spark, workdir):
    refresh = _refresh(spark, workdir, [page(500, 0, [review("e", text="bad awful broken")])],
                       [page(2, 0, [review("e", text="great fun awesome")])])
    assert [r.review_text for r in refresh.streamed_reviews().collect()] == ["great fun awesome"]
    scores = [r.sentiment_label for r in refresh.store.review_scores.collect() if r.recommendation_id == "e"]
    assert scores == ["positive"]
    # Withdrawing the earlier arrival brings the later one back.
    refresh.process(pages_df(spark, [page(2, -1, None, success=0)]), 2)
    assert [r.review_text for r in refresh.streamed_reviews().collect()] == ["bad awful broken"]


def test_a_batch_leaves_other_groups_alone(spark, workdir):
    refresh = _refresh(spark, workdir, [page(1, 0, [review("g1")])])

    def files():
        root = table_path(refresh.location, "streamed_reviews")
        return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}

    old, folders = files(), set(os.listdir(refresh.location))
    refresh.process(pages_df(spark, [page(900, 0, [review("g2")])]), 1)
    assert old < files() and set(os.listdir(refresh.location)) == folders
