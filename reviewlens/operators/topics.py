"""What players talk about: recurring topics, each a few words that tend to share reviews."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import pct
from reviewlens.operators.insights import WORD


def review_words(text: Column) -> Column:
    """The different words of a review, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def shared_reviews(reviews: DataFrame, known: list[str]) -> np.ndarray:
    """How many ``reviews`` (words) hold each pair of the ``known`` words; a word with itself gives its own number.

    Each task adds up its own table of pairs, and Spark adds up those tables.
    """
    size, values = len(known), pa.array(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            words = batch.column(0)
            place = pc.fill_null(pc.index_in(words.flatten(), value_set=values), -1).to_numpy(zero_copy_only=False)
            review = np.repeat(np.arange(len(words)), words.value_lengths())
            present = np.zeros((len(words), size), np.float32)
            present[review[place >= 0], place[place >= 0]] = 1
            total += present.T @ present
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b].astype(np.int64))], ["a", "b", "n"])

    pairs = reviews.select("words").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((size, size))
    counts[pairs["a"], pairs["b"]] = pairs["n"]
    return counts


def affinity(counts: np.ndarray, total: int) -> np.ndarray:
    """How much more often than by chance two words share a review: 1 always together, 0 by chance, -1 never together."""
    both, each = counts / total, np.diag(counts) / total
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.log(both / np.outer(each, each)) / -np.log(both)
    return np.where(both > 0, np.where(both < 1, found, 1.0), -1.0)


def grow_topics(counts: np.ndarray, total: int, topics: int, words: int) -> list[list[int]]:
    """Groups of words, most typical first: each begins with a common pair of words and takes in what shares reviews with all of it."""
    near, found = affinity(counts, total), []
    free = np.ones(len(counts), bool)
    pull = np.triu(near * np.sqrt(counts), 1)
    while len(found) < topics and free.sum() >= words:
        topic = list(np.unravel_index(np.argmax(np.where(np.outer(free, free), pull, -np.inf)), pull.shape))
        while len(topic) < words:
            closeness = np.where(free, near[topic].sum(axis=0), -np.inf)
            closeness[topic] = -np.inf
            topic.append(int(closeness.argmax()))
        free[topic] = False
        found.append(sorted(map(int, topic), key=lambda k: (-near[k, topic].sum(), k)))
    return found


def review_topics(reviews: DataFrame, topics: int = 20, words: int = 10, least_words: int = 3, vocabulary: int = 1000) -> DataFrame:
    """(topic, words, reviews, recommend_pct, coherence) of up to ``topics`` topics, most reviews first.

    A topic is ``words`` words that tend to share reviews, and no word belongs to
    two. Words of over half of all reviews say nothing about a topic and are
    left out; of the others the ``vocabulary`` most common ones are looked at.
    A review touches a topic if it has ``least_words`` of its words. Coherence is
    the mean ``affinity`` of all pairs of the topic's words.

    Only the counts of pairs of words reach the Spark driver. If there are too few
    words for a topic, the table is empty.
    """
    rows = (reviews.filter(F.col("review_text").isNotNull())
            .select("voted_up", review_words(F.col("review_text")).alias("words")).checkpoint())
    total = rows.count()
    common = (rows.select(F.explode("words").alias("word")).groupBy("word").count().filter(2 * F.col("count") <= total)
              .orderBy(F.desc("count"), "word").limit(vocabulary))
    known = [r["word"] for r in common.collect()]
    found: list[tuple[int, list[str], float]] = []
    if len(known) >= words:
        counts = shared_reviews(rows, known)
        near, pairs = affinity(counts, total), np.triu_indices(words, 1)
        found = [(k, [known[i] for i in topic], float(near[np.ix_(topic, topic)][pairs].mean()))
                 for k, topic in enumerate(grow_topics(counts, total, topics, words))]
    named = reviews.sparkSession.createDataFrame(found, "id int, words array<string>, coherence double")
    hits = [F.when(F.size(F.array_intersect("words", F.array(*map(F.lit, topic)))) >= least_words, F.lit(k)) for k, topic, _ in found]
    touched = (rows.select("voted_up", F.explode(F.array_compact(F.array(*hits).cast("array<int>"))).alias("id"))
               .groupBy("id").agg(F.count(F.lit(1)).alias("reviews"), pct(F.avg("voted_up"), None).alias("recommend_pct")))
    number = F.row_number().over(Window.orderBy(F.desc("reviews"), "words"))  # a row per topic
    return (named.join(touched, "id", "left").withColumn("reviews", F.coalesce("reviews", F.lit(0)))
            .select(number.alias("topic"), "words", "reviews", "recommend_pct", "coherence"))
