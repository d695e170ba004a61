"""The whole pipeline on made-up documents, among them columns named like those that its steps work with."""

import collections
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import mixing, private_data, quotations

OWN = ("languages", "leaks", "base", "spans", "row", "size", "target", "positions", "fp", "digest", "component")
WORDS = {"en": "the river and its old stone bridge were quiet that morning while people walked to market with bread".split(),
         "de": "der alte fluss und seine steinerne brücke waren still als die leute am morgen mit brot zum markt gingen".split()}


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    rng = random.Random(4)
    item = " ".join(f"{w}{k}" for k, w in enumerate(WORDS["en"] * 2))
    texts = [(" ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "ly"]) for _ in range(80)), lang)
             for lang in ("en", "de") for _ in range(20)]
    texts += [texts[0], texts[0], (texts[1][0] + " " + item, "en"), (texts[2][0] + " at 10.0.0.1 or a@made-up.example", None),
              ("", None), (None, None), ("1234 !", "en")]
    rows = [(k, t, lang, "ab"[k % 2], len(t or ""), {"k": k}) for k, (t, lang) in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, tags map<string,int>")
    docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in OWN}).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_texts_and_own_columns_come_through(spark, location):
    docs = spark.read.parquet(f"{location}/documents.parquet")
    done = corpus_pipeline.run(spark, location)
    assert done.columns[:len(docs.columns)] == docs.columns
    assert done.columns[len(docs.columns):] == ["_size", "source_size", "_target", "taken", "_positions"]
    before, after = ({r.doc_id: r.asDict() for r in t.collect()} for t in (docs, done))
    assert sorted(after) == [*range(40), 43]  # without copies, the leaked item and texts without letters
    assert "[IP]" in after[43]["text"] and "[EMAIL]" in after[43]["text"] and after[43]["lang"] == "en"
    for k, row in after.items():
        assert all(row[c] == before[k][c] for c in (*OWN, "tags", "source"))
        assert k == 43 or row["text"] == before[k]["text"]
        assert row["n_chars"] == len(row["text"]) and row["_size"] == len(row["text"].split())


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_accept_empty_tables(spark, location, stage):
    docs = spark.read.parquet(f"{location}/documents.parquet").limit(0)
    assert stage(spark, docs, location).count() == 0


def test_equal_rows_each_get_their_place(spark):
    rows = [(1, "a", "x y z")] * 5 + [(k, "b", "x " * k) for k in range(10)] + [(None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.in_training_order(docs).collect()
    assert collections.Counter((r.doc_id, r.source, r.text) for r in got) == collections.Counter(rows)
    plain = mixing.mix_documents(docs).collect()
    assert sorted(str(r.positions) for r in got) == sorted(str(r.positions) for r in plain)
    assert [r.positions[0] for r in got if r.positions] == [r.positions[0] for r in plain if r.positions]


def test_a_single_credential_is_found(spark):
    """Made-up credentials and plain codes, each alone in its corpus."""
    for text, secret in (("password = hunter2hunter2hunter2x", True), ("token: ghp_abcdefgh0123456789", True),
                         ("the part abcdefgh12345678 fits the pump", False)):
        found = private_data.find_private_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
        assert [s.kind for s in found.spans] == ["secret"] * secret, text


def test_messages_may_have_columns_named_like_links(spark):
    table = spark.createDataFrame([(1, 0, "Hello there", 5, 6), (1, 1, "> Hello there\nHi", 7, 8)],
                                  "thread long, position long, text string, root int, level int")
    assert [(r.root, r.level, r.text) for r in quotations.link_replies(table).collect()] == [(0, 0, "Hello there"), (0, 1, "Hi")]
