"""Test items in documents: short questions, phrases that many items share, and several blocks. All texts are made up."""

import random

from pyspark.sql import functions as F

from reviewlens.llm import decontamination
from reviewlens.llm.decontamination import TestItems as Items


def _found(spark, texts, items, **settings):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("leaks", F.lit("own"))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.with_leaks(docs, table, into="copies", **settings)
    assert found.columns == ["doc_id", "text", "leaks", "copies"]
    return {r.doc_id: sorted(x.item_id for x in r.copies) for r in found.collect()}


def test_a_turn_of_phrase_is_no_copy_of_a_short_question(spark):
    items = [(1, "Which of the following is true?"), (2, "True or false"), (3, "Yes")]
    texts = ["You can take which of the following buses you like.", "He asked: which of the following is TRUE, and left.",
             "It is true or false, they say", "Yes", "which of the following was true"]
    assert _found(spark, texts, items) == {0: [], 1: [1], 2: [2], 3: [], 4: []}
    table = spark.createDataFrame(items, "item_id long, text string")
    assert [r.item_id for r in decontamination.unchecked_items(table).collect()] == [3]


def test_a_shared_phrase_is_no_seed():
    rng = random.Random(3)
    phrase = "read the passage below and choose the best answer "
    items = [phrase + " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(12)) for _ in range(5000)]
    block = Items(list(range(5000)), items, seed_words=3)
    assert 5000 * 12 < len(block.seeds) + 2 * 5000 and max(map(len, items)) > 0
    words = items[77].split()
    edited = " ".join(w if k % 6 else "changed" for k, w in enumerate(words))
    assert [x["item_id"] for x in block.leaks("so " + edited + " it is")] == [77]
    assert block.leaks(phrase * 50) == []


def test_equal_and_nearly_equal_items_are_all_reported(spark):
    long = " ".join(f"word{k}" for k in range(30))
    items = [(k, long) for k in range(30)] + [(100 + k, long + f" end{k}") for k in range(30)]
    got = _found(spark, [long, "word1 word2"], items)
    assert got == {0: [i for i, _ in items], 1: []}


def test_items_in_several_blocks(spark):
    rng = random.Random(1)
    items = [(k, " ".join(f"w{rng.randrange(500)}" for _ in range(20))) for k in range(40)]
    texts = [f"{items[k][1]} and {items[k + 1][1]}" for k in range(0, 40, 4)] + ["", None]
    want = {k: [4 * k, 4 * k + 1] for k in range(10)} | {10: [], 11: []}
    assert _found(spark, texts, items) == _found(spark, texts, items, block_chars=1000) == want
