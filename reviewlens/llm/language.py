"""Languages of documents as mixtures.

Every language is a distribution of letter trigrams learned from labelled
documents. A document's trigrams are explained as a mixture of languages whose
proportions expectation-maximisation estimates. Languages join the mixture one
after another, each time the one that adds most to the likelihood, as long as
that outweighs a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import ship_package

#: Trigrams are hashed into so many slots, so a model holds this many numbers per language.
SLOTS = 1 << 15
#: Characters looked at together, to bound memory on very long texts.
BLOCK = 1 << 20
UNKNOWN = "und"


def trigram_counts(text: str) -> np.ndarray:
    """Counts by slot of the letter trigrams of a lower-cased text.

    Anything between letters counts as one space, so digits, marks and
    markup say nothing.
    """
    total = np.zeros(SLOTS, np.int64)
    for at in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[at:at + BLOCK].lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        letters = _is_letter(codes)
        kept = letters | np.concatenate(([True], letters[:-1]))  # the first of each run of other characters
        codes = np.concatenate(([32], np.where(letters, codes, 32)[kept], [32]))
        if letters.any():
            mixed = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * 0x9E3779B1
            total += np.bincount((mixed >> 16) & (SLOTS - 1), minlength=SLOTS)
    return total


#: Whether each character is a letter. Planes 2 and 3 hold ideographs, and there are none above.
_LETTERS = np.array([chr(c).isalpha() for c in range(1 << 18)])


def _is_letter(codes: np.ndarray) -> np.ndarray:
    return (codes < len(_LETTERS)) & _LETTERS[np.minimum(codes, len(_LETTERS) - 1)]


@dataclass(frozen=True)
class LanguageModel:
    """``chances``: one row per slot with each language's smoothed trigram frequency."""

    languages: list[str]
    chances: np.ndarray
    penalty: float

    def proportions(self, text: str | None) -> dict[str, float]:
        """Shares of the languages that the text is written in, largest first; none without letters.

        A model that knows no language calls every text with letters ``und``.
        """
        counts = trigram_counts(text or "")
        seen = np.flatnonzero(counts)
        if not len(seen) or not self.languages:
            return {UNKNOWN: 1.0} if len(seen) else {}
        weights, chances = counts[seen].astype(float), self.chances[seen]
        single = weights @ np.log(chances)
        chosen, best, shares = [int(single.argmax())], single.max(), np.ones(1)
        least = self.penalty * np.log(weights.sum() + 1)
        while True:
            # The likelihood is concave, so a mixture gains no more than the steepest slope towards one of its languages.
            slopes = (weights / (chances[:, chosen] @ shares)) @ chances - weights.sum()
            fits = {k: self.fit(weights, chances[:, [*chosen, k]]) for k in range(len(self.languages))
                    if k not in chosen and max(slopes[k], *slopes[chosen]) > least}
            further = max(fits, key=lambda k: fits[k][1], default=None)
            if further is None or fits[further][1] - best <= least:
                break
            chosen, (shares, best) = [*chosen, further], fits[further]
        order = np.argsort(-shares, kind="stable")
        return {self.languages[chosen[k]]: float(shares[k]) for k in order}

    @staticmethod
    def fit(weights: np.ndarray, chances: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
        """Mixture proportions by expectation-maximisation, and the log likelihood that they reach."""
        shares = np.full(chances.shape[1], 1 / chances.shape[1])
        for _ in range(rounds):
            shares = shares * ((weights / (chances @ shares)) @ chances) / weights.sum()
        return shares, float(weights @ np.log(chances @ shares))


def learn_languages(labelled: DataFrame, penalty: float = 8.0, smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang) in which neither is NULL.

    Each task sums its own documents, and Spark the sums. The model that
    reaches the Spark driver has ``SLOTS`` numbers per language. ``penalty``
    is what a further language must add to the log likelihood, times the log
    of the number of trigrams; it allows for trigrams that overlap.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums.setdefault(lang, np.zeros(SLOTS, np.int64))
                sums[lang] += trigram_counts(text)
        for lang, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])],
                                             ["lang", "slot", "n"])

    rows = (labelled.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((SLOTS, len(languages)), smoothing)
    table[rows["slot"], rows["lang"].map({x: k for k, x in enumerate(languages)})] += rows["n"]
    return LanguageModel(languages, table / table.sum(axis=0), penalty)


def with_languages(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "languages") -> DataFrame:
    """``docs`` plus a column ``into``, an array of (lang, share), largest share first.

    NULL texts and texts without a letter have an empty array. A column of
    ``docs`` that is called like ``into`` is replaced; all others stay.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<lang:string,share:double>>")
    def mixture(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda t: [{"lang": k, "share": v} for k, v in shared.value.proportions(t).items()])

    return docs.withColumn(into, mixture(F.coalesce(F.col(text), F.lit(""))))


def main_language(languages: Column) -> Column:
    """The language with the largest share, or ``und``."""
    return F.coalesce(F.get(languages, F.lit(0))["lang"], F.lit(UNKNOWN))


def main_share(languages: Column) -> Column:
    return F.coalesce(F.get(languages, F.lit(0))["share"], F.lit(0.0))
