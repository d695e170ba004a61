"""Moving finished pulls from the stream to the stored tables; all pages are made up for the test."""

import os

import pytest

from fixtures import edge_store
from reviewlens.operators import ingest
from reviewlens.streaming import refresh as streaming
from reviewlens.streaming.refresh import StreamingRefresh
from test_ingest import NOW, page, pages_df, review
from test_streaming import _ids, _sorted, _store

PAGES = [
    page(1, 0, [review("a"), review("dup", text="first copy")]),
    page(1, 1, [review("b", text="great fun")], cursor=None),              # ends run 1
    page(2, 0, [review("c"), review("dup", text="later copy")], cursor="*"),  # ends run 2
    page(3, 0, [review("d")]),                                              # run 3 goes on
    page(3, 2, [review("e")], cursor=None),                                 # but its page 1 is missing
    page(150, 0, [review("c", text="later copy"), review("f")], cursor=None),
]


def _batch_reviews(spark, pages):
    _, _, stored, _ = edge_store(spark)
    return ingest.ingest_reviews(stored, ingest.normalized_page_reviews(ingest.accepted_occurrences(pages_df(spark, pages))))


def _open(spark, folder):
    _store(spark, folder)
    return StreamingRefresh(spark, folder, NOW)


def _no_repeats(refresh):
    for table in (refresh.store.reviews, refresh.store.review_scores):
        assert table.groupBy("recommendation_id").count().where("count > 1").isEmpty()


def test_finished_pulls_move_and_reports_stay_the_same(spark, workdir):
    refresh = _open(spark, workdir)
    refresh.process(pages_df(spark, PAGES), 0)
    before = _sorted(refresh.store.reviews), _sorted(refresh.store.review_scores), _sorted(refresh.daily_counts())
    status = {r.run_id: (r.finished, r.settled, r.waiting) for r in refresh.settle().collect()}
    assert status == {1: (True, 3, 0), 2: (True, 1, 0), 3: (False, 0, 2), 150: (True, 1, 0)}
    assert before == (_sorted(refresh.store.reviews), _sorted(refresh.store.review_scores), _sorted(refresh.daily_counts()))
    assert _ids(refresh.streamed_reviews()) == {"d", "e"}
    assert {"a", "b", "c", "f", "dup"} < _ids(refresh.store.stored("reviews"))
    assert _sorted(refresh.store.reviews) == _sorted(_batch_reviews(spark, PAGES))
    # Once more, and after the missing page.
    refresh.settle()
    last = page(3, 1, [review("g")], cursor=None)
    refresh.process(pages_df(spark, [last]), 1)
    status = {r.run_id: (r.finished, r.settled, r.waiting) for r in refresh.settle().collect()}
    assert status[3] == (True, 2, 0) and refresh.streamed_reviews().isEmpty()
    assert _sorted(refresh.store.reviews) == _sorted(_batch_reviews(spark, [*PAGES, last]))
    _no_repeats(refresh)


def test_a_pull_that_lands_late_takes_its_reviews_back(spark, workdir):
    refresh = _open(spark, workdir)
    for epoch, at in enumerate((2, 5, 4, 3, 1, 0)):
        refresh.process(pages_df(spark, [PAGES[at]]), epoch)
        refresh.settle()
        landed = [PAGES[k] for k in (2, 5, 4, 3, 1, 0)[:epoch + 1]]
        assert _sorted(refresh.store.reviews) == _sorted(_batch_reviews(spark, landed))
        _no_repeats(refresh)
    assert {r.run_id: r.settled for r in refresh.pull_status().collect()} == {1: 3, 2: 1, 3: 0, 150: 1}


@pytest.mark.parametrize("crash_at", (1, 2, 4))
def test_a_move_that_was_cut_off_is_ended(spark, workdir, monkeypatch, crash_at):
    refresh = _open(spark, os.path.join(workdir, "store"))
    refresh.process(pages_df(spark, PAGES), 0)
    before = _sorted(refresh.store.reviews), _sorted(refresh.store.review_scores)
    done = []

    def counted(write):
        def run(*args):
            if len(done) == crash_at:
                raise OSError("made up for the test")
            done.append(write)
            return write(*args)
        return run

    with monkeypatch.context() as m:
        m.setattr(streaming, "append_rows", counted(streaming.append_rows))
        m.setattr(streaming, "rename", counted(streaming.rename))
        with pytest.raises(OSError):
            refresh.settle()
    assert before == (_sorted(refresh.store.reviews), _sorted(refresh.store.review_scores))
    again = StreamingRefresh(spark, refresh.location, NOW)
    again.process(pages_df(spark, [PAGES[3]]), 1)
    again.settle()
    assert before == (_sorted(again.store.reviews), _sorted(again.store.review_scores))
    assert _ids(again.streamed_reviews()) == {"d", "e"}
