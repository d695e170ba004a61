"""Periodic runs: stretches of a text that say the same sequence of words over and over.

In a run of period q the text from its first word on equals the text from q
words later on, for as long as the run lasts. Such a pair of equal stretches
can be extended neither to the left nor to the right, and its two starts lie
close together in comparison with its length. Conversely every maximal pair
of equal stretches that are close enough is a run. All maximal pairs are found
in the tree of common prefixes of a text's suffixes: each node joins the
positions of its children, in text order and with the word to the left of
each, and looks for close pairs with different left words.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.session import ship_package

#: Short texts are searched together until they have this many words; a longer text is searched alone.
WORDS_AT_ONCE = 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"
RUNS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _rank(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks of the pairs (first, second) from 0, in order; equal pairs share one."""
    return np.unique(first * (second.max() + 1) + second, return_inverse=True)[1]


def repeated_windows(words: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Positions whose next ``width`` words occur at another position of the same text (by hash: a few more may be listed)."""
    n = len(words) - width + 1
    if n < 2:
        return np.empty(0, np.int64)
    mixed = owner[:n].astype(np.uint64)
    for k in range(width):
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) ^ words[k:k + n].astype(np.uint64)
        mixed ^= mixed >> np.uint64(29)
    inside = np.flatnonzero(owner[:n] == owner[width - 1:])
    return inside[pd.Series(mixed[inside]).duplicated(keep=False).to_numpy()]


def sorted_suffixes(words: np.ndarray, owner: np.ndarray, repeated: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``repeated`` positions in the order of the text from there on, and the words that each shares with the next one.

    The order of ``width`` words is doubled until no two positions are equal.
    What follows a repeated window is ranked too; no other position can tell
    two equal stretches apart.
    """
    end = len(words)
    words, owner = np.append(words, -1), np.append(owner, -1)
    after = repeated + width
    at = np.union1d(repeated, after[owner[np.minimum(after, end)] == owner[repeated]])
    slot = np.full(end + 1, -1)
    slot[at] = np.arange(len(at))
    rank = owner[at]
    for k in range(width):
        here = np.minimum(at + k, end)
        rank = _rank(rank, np.where(owner[here] == owner[at], words[here] + 1, 0))
    ranks, span = [rank], width
    while rank.max() + 1 < len(at):
        further = slot[np.minimum(at + span, end)]
        rank = _rank(rank, np.where(further >= 0, rank[further], len(at)))
        ranks.append(rank)
        span *= 2
    order = at[np.argsort(rank)]
    order = order[np.isin(order, repeated)]
    first, second = order[:-1], order[1:]
    a, b = first.copy(), second.copy()
    for rank in reversed(ranks):
        x, y = slot[np.minimum(a, end)], slot[np.minimum(b, end)]
        same = (x >= 0) & (y >= 0) & (rank[x] == rank[y])
        a, b = a + span * same, b + span * same
        span //= 2
    going = owner[first] == owner[second]
    for _ in range(width - 1):
        going &= (words[a] == words[b]) & (owner[a] == owner[first]) & (owner[b] == owner[second])
        a, b = a + going, b + going
    return order, np.append(a - first, 0)


def close_pairs(order: list[int], shared: list[int], left: list[int], width: int, gaps: int) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs (first, second, length) of equal stretches whose starts are at most length / ``gaps`` apart.

    Goes up the tree of common prefixes. A node's positions are in text order;
    ``left`` is the class of each, the word before it. When two children meet,
    every position of the smaller one is looked up in the larger one. Equal
    stretches this close overlap and have a common period, so of all partners
    on one side only the farthest to the left, or the next to the right, can
    have another left word: two looks find every pair.
    """
    waiting: list[tuple[int, list[int]]] = []
    for position, follows in zip(order, shared):
        node = [position]
        while waiting and waiting[-1][0] >= follows:
            length, other = waiting.pop()
            few, many = (node, other) if len(node) < len(other) else (other, node)
            reach = length // gaps
            for i in few:
                k = bisect_left(many, i - reach)
                if k < len(many) and many[k] < i and left[many[k]] != left[i]:
                    yield many[k], i, length
                k = bisect_right(many, i, k)
                if k < len(many) and many[k] <= i + reach and left[many[k]] != left[i]:
                    yield i, many[k], length
            if 8 * len(few) < len(many):
                for i in few:
                    insort(many, i)
            else:
                many += few
                many.sort()
            node = many
        if follows >= width:
            waiting.append((follows, node))


def runs_of(texts: list[list[bytes]], min_length: int, min_periods: int) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, given as words, by start and then period."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    numbers = {w: k for k, w in enumerate({w for t in texts for w in t})}
    words = np.fromiter((numbers[w] for t in texts for w in t), np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(texts)), sizes)
    # The two equal stretches of the shortest run have at least this many words.
    width = min(max(min_length - q, (min_periods - 1) * q) for q in range(1, max(min_length, 1) + 1))
    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    at = repeated_windows(words, owner, width)
    if len(at):
        order, shared = sorted_suffixes(words, owner, at, width)
        left = np.append(-1, words[:-1])
        left[starts[sizes > 0]] = -1
        for first, second, length in close_pairs(order.tolist(), shared.tolist(), left.tolist(), width, min_periods - 1):
            period, text = second - first, owner[first]
            if length + period >= min_length:
                run = (first - int(starts[text]), length + period)
                # Multiples of the period give the same stretch.
                found[text][run] = min(period, found[text].get(run, period))
    return [sorted((*run, period) for run, period in of.items()) for of in found]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that are in no run or in the first period of every run that holds them."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


def find_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs`` (doc_id, text).

    A run is a stretch of at least ``min_length`` words and ``min_periods`` (two
    or more) times its smallest period that no neighbouring word continues.
    ``runs`` lists start, length and period in words, from word 0, by start and
    then period. ``collapsed`` is the text with one space between words and
    only the first period of each run.

    NULL and empty texts have no words, no runs and an empty ``collapsed``. Rows
    are independent, so repeated rows and ids give repeated results and an
    empty table an empty one. Other columns of ``docs`` are not returned.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")
    ship_package(docs.sparkSession)
    types = [pa.int64(), RUNS_ARROW, pa.string()]

    def search(ids: list[pa.Array], texts: list[list[bytes]]) -> pa.RecordBatch:
        found = runs_of(texts, min_length, min_periods)
        columns = ([len(words) for words in texts], [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found],
                   [b" ".join(without_repeats(words, runs)).decode() for words, runs in zip(texts, found)])
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *map(pa.array, columns, types)], names)

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for k, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode().split()  # on bytes this knows ASCII white space only
                if texts and size + len(words) > WORDS_AT_ONCE:
                    yield search(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(batch.column(0).slice(k, 1))
                texts.append(words)
                size += len(words)
        if texts:
            yield search(ids, texts)

    names = ["doc_id", "n_words", "runs", "collapsed"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search_all, f"doc_id {id_type}, n_words long, runs {RUNS}, collapsed string")
