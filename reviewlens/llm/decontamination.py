"""Benchmark decontamination: documents that hold copies of test items, edited ones included.

The seeds are word n-grams that few test items share. How often documents have
them does not matter: an item that leaked into many documents would otherwise
lose its seeds. Wherever a document has a seed and enough of the item's words
around it, those words are aligned with the item (Smith-Waterman), so changed,
missing and added words lower the score but do not hide the copy. Each
document is judged by itself, so a copy is found in a corpus of any size. Test
items are a query set: they are taken in blocks of bounded size, and every
block is held against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored
from reviewlens.session import ship_package

WORD = re.compile(r"\w+")
#: The ASCII characters that belong to no word, as spaces.
ASCII_GAPS = {code: " " for code in range(128) if not WORD.match(chr(code))}
#: Scores of the alignment, per word.
MATCH, MISMATCH, GAP = 1.0, -1.0, -1.0
LEAKS = "array<struct<item_id:bigint,score:double,start_word:int,end_word:int>>"


def lower_words(text: str | None) -> list[str]:
    """The words of a text in lower case; ASCII texts are split without the slower pattern."""
    lower = (text or "").lower()
    return lower.translate(ASCII_GAPS).split() if lower.isascii() else WORD.findall(lower)


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences and the first end (exclusive) of a part of ``words`` that reaches it."""
    steps = GAP * np.arange(len(words) + 1)
    row, best, end = np.zeros(len(words) + 1), 0.0, 0
    for word in item:
        score = np.maximum(row + GAP, 0.0)
        score[1:] = np.maximum(score[1:], row[:-1] + np.where(words == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(score - steps) + steps
        top, at = float(row.max()), int(row.argmax())
        if top > best or top == best and at < end:
            best, end = top, at
    return best, end


@dataclass
class TestItems:
    """A block of test items: their words as numbers, and their seeds by packed word numbers."""

    ids: list[int]
    texts: list[str]
    seed_words: int
    least_score: float = 0.5
    least_words: int = 8
    common: int = 20
    vocabulary: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Items of the same words are compared once and reported by all their ids.
        same: dict[tuple[str, ...], list[int]] = {}
        for i, text in zip(self.ids, self.texts, strict=True):
            same.setdefault(tuple(lower_words(text)), []).append(i)
        self.owners = list(same.values())
        self.words = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int64) for words in same]
        codes = [self.codes(w) for w in self.words]
        seeds = np.concatenate([*codes, np.zeros(0, np.int64)])
        items = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        at = np.concatenate([*(np.arange(len(c)) for c in codes), np.zeros(0, np.int64)]).astype(np.int64)
        kept = self.rare(seeds, items)
        order = np.lexsort((at[kept], items[kept], seeds[kept]))
        self.seeds, self.items, self.at = seeds[kept][order], items[kept][order], at[kept][order]

    def rare(self, seeds: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Whether at most ``common`` items have a seed, or it is among the rarer half of its item's seeds."""
        if not len(seeds):
            return np.zeros(0, bool)
        each = np.unique(np.stack([seeds, items]), axis=1)[0]
        known, holders = np.unique(each, return_counts=True)
        holders = holders[np.searchsorted(known, seeds)]
        order, sizes = np.lexsort((holders, items)), np.bincount(items)
        place = np.empty(len(seeds), np.int64)
        place[order] = np.arange(len(seeds)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return (holders <= self.common) | (2 * place < sizes[items])

    def needed(self, item: int) -> float:
        """The points that make a copy: a share of the item's words, but ``least_words`` or all of them in short items."""
        n = len(self.words[item])
        return max(self.least_score * n, min(n, self.least_words))

    def codes(self, words: np.ndarray) -> np.ndarray:
        """One number per run of ``seed_words`` words, -1 where a word is in no item."""
        n = max(0, len(words) - self.seed_words + 1)
        total, known = np.zeros(n, np.int64), np.ones(n, bool)
        for k in range(self.seed_words):
            part = words[k:k + n]
            total = total * 0x100000001B3 + part
            known &= part > 0
        return np.where(known, total & 0x7FFFFFFFFFFFFFFF, -1)

    @staticmethod
    def places(seeds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the codes are among the sorted seeds, and where there."""
        at = np.searchsorted(seeds, codes)
        where = np.flatnonzero(seeds[np.minimum(at, len(seeds) - 1)] == codes) if len(seeds) else np.zeros(0, np.int64)
        return where, at[where]

    def numbered(self, text: str | None) -> np.ndarray:
        get = self.vocabulary.get
        return np.array([get(w, 0) for w in lower_words(text)], np.int64)

    def stretches(self, item: int, starts: np.ndarray, words: np.ndarray) -> list[tuple[int, int]]:
        """Where ``words`` can hold a copy of the item, which would begin near one of the sorted ``starts``.

        A copy that reaches the score shares at least that part of its words
        with the item. Stretches that overlap are joined.
        """
        own = self.words[item]
        slack = len(own) // 2
        first, last = np.maximum(starts - slack, 0), np.minimum(starts + len(own) + slack, len(words))
        shared = np.concatenate(([0], np.cumsum(np.isin(words[first[0]:last[-1]], own))))
        enough = shared[last - first[0]] - shared[first - first[0]] >= self.needed(item)
        first, last = first[enough], last[enough]
        gaps = np.flatnonzero(first[1:] >= last[:-1])
        return list(zip(first[[0, *(gaps + 1)]].tolist(), last[[*gaps, -1]].tolist(), strict=True)) if len(first) else []

    def leaks(self, text: str | None) -> list[dict]:
        """Items that the text holds, each with its best score as a share of the item's length."""
        words = self.numbered(text)
        codes = self.codes(words)
        where, place = self.places(self.seeds, codes)
        if not len(where):
            return []
        times = np.searchsorted(self.seeds, codes[where], "right") - place
        places = np.repeat(place + times - np.cumsum(times), times) + np.arange(times.sum())
        items, starts = self.items[places], np.repeat(where, times) - self.at[places]
        order = np.lexsort((starts, items))
        items, starts = items[order], starts[order]
        found: dict[int, dict] = {}
        for near in np.split(np.arange(len(items)), np.flatnonzero(np.diff(items)) + 1):
            item = int(items[near[0]])
            own = self.words[item]
            for first, last in self.stretches(item, starts[near], words):
                score, end = align(own, words[first:last])
                if score >= self.needed(item) and score / len(own) > found.get(item, {"score": 0})["score"]:
                    _, back = align(own[::-1], words[first:first + end][::-1])
                    found[item] = {"score": score / len(own),
                                   "start_word": first + end - back, "end_word": first + end}
        return [{"item_id": i, **leak} for item, leak in found.items() for i in self.owners[item]]


def item_blocks(items: DataFrame, block_chars: int, **settings) -> Iterator[TestItems]:
    """The items (item_id, text) in blocks of about ``block_chars`` characters; only one block is held at a time."""
    texts = items.where("text is not null").select("item_id", "text")
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield TestItems([r["item_id"] for r in rows], [r["text"] for r in rows], **settings)


def unchecked_items(items: DataFrame, seed_words: int = 3) -> DataFrame:
    """The items that are too short to be told from chance; ``with_leaks`` finds them nowhere."""
    return items.where(F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"(?U)\w+"), F.lit(0))) < seed_words)


def with_leaks(docs: DataFrame, items: DataFrame, text: str = "text", seed_words: int = 3, least_score: float = 0.5,
               least_words: int = 8, common: int = 20, block_chars: int = 20_000_000, into: str = "leaks") -> DataFrame:
    """``docs`` plus a column ``into``, an array of (item_id, score, start_word, end_word).

    A score is the alignment's points as a share of the item's words: 1 for a
    full copy, and each changed, missing or added word costs up to 2 words' worth.
    A copy has ``least_score`` or more, and at least ``least_words`` points or the
    whole item, so that a turn of phrase is no copy of a short question. Words
    are runs of letters and digits without regard to case.

    NULL texts hold nothing, and no items or no documents give no leaks. Items of fewer than ``seed_words``
    words are listed by ``unchecked_items``. Repeated items are each reported. A
    column of ``docs`` that is called like ``into`` is replaced; all others stay.

    Seeds that more than ``common`` items of a block share are left out, but for
    each item at least the rarer half of its seeds stays. Items come in blocks of ``block_chars`` characters; between two blocks the
    documents are written out, so that no task holds more than one.
    """
    ship_package(docs.sparkSession)
    whole, found = F.coalesce(F.col(text), F.lit("")), None
    blocks = item_blocks(items, block_chars, seed_words=seed_words, least_score=least_score, least_words=least_words, common=common)
    for block in blocks:
        if found is not None:
            docs, found = stored(docs.withColumn(into, found), "leaks-so-far"), F.col(into)
        new = _leaks_of(docs, block)(whole)
        found = new if found is None else F.concat(found, new)
    return docs.withColumn(into, found)


def _leaks_of(docs: DataFrame, block: TestItems):
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf(LEAKS)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(shared.value.leaks)

    return leaks
