"""Document quality: text statistics, and a decision list learned from labelled documents.

The list is learned by sequential covering. Labelled documents are reduced to a
table of counts per combination of feature bins, so learning reads a few
thousand numbers whatever the corpus holds. Each rule grows by the threshold
test with the largest information gain on two thirds of the labels, is pruned
on the other third, and takes the documents that it covers out of the next
rule's sight. The result is one ordered Spark conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored
from reviewlens.llm.words import WHITE_SPACE, bind, count_matching, words

SYMBOLS = r"[#*$%&|<>]"

#: Ratios that a rule may test. A document without words has 0 everywhere.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "upper_share": ("n_upper", "word_chars"),
    "mark_share": ("n_marks", "n_words"),
}

#: Points of each class's distribution at which a feature may be cut.
GOOD_QUANTILES = (0.5, 0.9, 0.99)
BAD_QUANTILES = (0.25, 0.5, 0.75)


def repeated_words(tokens: Column) -> Column:
    """Words inside a 3-word window that occurs twice or more in the document.

    Windows are sorted by hash so that equal ones become neighbours; the
    starts of those with an equal neighbour are then walked in text order,
    each adding the words that the one before did not cover.
    """
    def starts(t: Column) -> Column:
        hashed = F.transform(
            F.sequence(F.lit(0), F.size(t) - 3),
            lambda i: F.struct(F.xxhash64(F.get(t, i), F.get(t, i + 1), F.get(t, i + 2)).alias("h"), i.alias("i")))
        return F.when(F.size(t) >= 3, F.sort_array(hashed))

    def in_text_order(s: Column) -> Column:
        marked = F.transform(s, lambda x, k: F.when(
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)), x["i"]))
        return F.sort_array(F.array_compact(marked))

    covered = F.aggregate(
        bind(bind(tokens, starts), in_text_order),
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"])
    return F.coalesce(covered, F.lit(0).cast("long"))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus counts of words, characters, symbols, lines and repeats.

    NULL and blank texts have zero everywhere; texts are read whole.
    """
    def per_line(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(words(whole), lambda t: F.struct(F.size(t).cast("long").alias("n_words"),
                                                   repeated_words(t).alias("n_repeat_words")))
    measured = docs.select(
        *(c for c in docs.columns if c != text),
        counts.alias("_words"), bind(lines, per_line).alias("_lines"),
        F.length(F.regexp_replace(whole, f"{WHITE_SPACE}+", "")).cast("long").alias("word_chars"),
        count_matching(whole, SYMBOLS).alias("n_symbols"),
        count_matching(whole, r"\p{Lu}").alias("n_upper"),
        count_matching(whole, r"[!?]").alias("n_marks"))
    return measured.select("*", "_words.*", "_lines.*").drop("_words", "_lines")


def with_features(stats: DataFrame) -> DataFrame:
    return stats.withColumns({name: F.coalesce(F.try_divide(*ratio), F.lit(0.0)) for name, ratio in FEATURES.items()})


@dataclass(frozen=True)
class Test:
    """``feature > cut`` or ``feature <= cut``."""

    feature: str
    cut: float
    above: bool

    def column(self) -> Column:
        return F.col(self.feature) > self.cut if self.above else F.col(self.feature) <= self.cut


@dataclass(frozen=True)
class DecisionList:
    """Rules that reject a document, in order; a document that none covers is kept."""

    rules: tuple[tuple[Test, ...], ...]

    def rule_number(self) -> Column:
        """The first rule that covers the document, from 1; NULL when none does."""
        found = F.lit(None).cast("int")
        for k, rule in reversed(list(enumerate(self.rules, 1))):
            covers = F.lit(True)
            for test in rule:
                covers = covers & test.column()
            found = F.when(covers, F.lit(k)).otherwise(found)
        return found


def candidate_cuts(labelled: DataFrame) -> dict[str, list[float]]:
    """At most six cuts a feature, at quantiles of the good and of the bad documents."""
    wanted = [F.percentile_approx(F.when(F.col("bad") == b, F.col(f)), list(q), 1000).alias(f"{f}_{b}")
              for f in FEATURES for b, q in ((0, GOOD_QUANTILES), (1, BAD_QUANTILES))]
    row = labelled.agg(*wanted).first()
    return {f: sorted({x for b in (0, 1) for x in row[f"{f}_{b}"] or ()}) for f in FEATURES}


def count_cells(labelled: DataFrame, cuts: dict[str, list[float]]) -> list[tuple]:
    """(bins, held out, bad, good) for each occupied combination of feature bins.

    There are at most 7 bins a feature, so at most 7 ** 6 combinations reach
    the Spark driver; the number of documents does not matter.
    """
    bins = [sum(((F.col(f) > c).cast("int") for c in cuts[f]), F.lit(0)).alias(f"bin_{f}") for f in FEATURES]
    names = [f"bin_{f}" for f in FEATURES]
    rows = (labelled.select(*bins, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"), "bad")
            .groupBy(*names, "held").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect())
    return [(tuple(r[n] for n in names), r["held"], r["bad"], r["good"]) for r in rows]


def _totals(cells: list[tuple]) -> tuple[int, int]:
    return sum(c[2] for c in cells), sum(c[3] for c in cells)


def _covered(cells: list[tuple], rule: list[tuple[int, int, bool]]) -> list[tuple]:
    return [c for c in cells if all((c[0][f] > k) == above for f, k, above in rule)]


def _grow(cells: list[tuple], n_cuts: list[int]) -> list[tuple[int, int, bool]]:
    """Add the test with the largest gain until no good document is covered or no test helps."""
    rule: list[tuple[int, int, bool]] = []
    while cells:
        bad, good = _totals(cells)
        if not bad or not good:
            break
        best, best_gain = None, 1e-9
        before = math.log2(bad / (bad + good))
        for f, n in enumerate(n_cuts):
            by_bin = [[0, 0] for _ in range(n + 1)]
            for c in cells:
                by_bin[c[0][f]][0] += c[2]
                by_bin[c[0][f]][1] += c[3]
            low_bad = low_good = 0
            for k in range(n):
                low_bad += by_bin[k][0]
                low_good += by_bin[k][1]
                for above, b, g in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    gain = b * (math.log2(b / (b + g)) - before) if b else 0.0
                    if gain > best_gain:
                        best, best_gain = (f, k, above), gain
        if best is None:
            break
        rule.append(best)
        cells = _covered(cells, [best])
    return rule


def _prune(cells: list[tuple], rule: list[tuple[int, int, bool]]) -> tuple[list[tuple[int, int, bool]], float]:
    """The shortest head of the rule with the best precision on held-out labels, and that precision."""
    def worth(head: list) -> float:
        bad, good = _totals(_covered(cells, head))
        return (bad + 1) / (bad + good + 2)

    heads = [rule[:k] for k in range(1, len(rule) + 1)]
    best = max(heads, key=lambda h: (round(worth(h), 4), -len(h)))
    return best, worth(best)


def learn_decision_list(labelled: DataFrame, min_precision: float = 0.8, max_rules: int | None = None) -> DecisionList:
    """Learn ordered rejection rules from ``labelled``: the features, doc_id and ``bad`` (0 or 1).

    A rule is accepted only if, on held-out labels, at least ``min_precision``
    of what it rejects is bad, and the list ends with the first that is not,
    or after ``max_rules``. Without bad or good labels the list is empty and
    keeps every document.
    """
    cuts = candidate_cuts(labelled)
    cells = count_cells(labelled, cuts)
    names, n_cuts, rules = list(FEATURES), [len(cuts[f]) for f in FEATURES], []
    while max_rules is None or len(rules) < max_rules:
        grown = _grow([c for c in cells if not c[1]], n_cuts)
        if not grown:
            break
        rule, precision = _prune([c for c in cells if c[1]], grown)
        if precision < min_precision:
            break
        rules.append(tuple(Test(names[f], cuts[names[f]][k], above) for f, k, above in rule))
        covered = set(map(id, _covered(cells, rule)))
        cells = [c for c in cells if id(c) not in covered]
    return DecisionList(tuple(rules))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (1 good,
    0 bad; NULL is ignored). The basic checks reject documents of fewer than
    50 words and those more than half of whose words repeat; the learned list
    judges the others. ``rule`` is the number of the rule that rejected one.
    Repeated rows are judged each on its own.
    """
    stats = with_features(text_statistics(docs.select("doc_id", "text")))
    stats = stored(stats, "quality-statistics")
    marks = labels.where(F.col("quality").isNotNull()).select("doc_id", (1 - F.col("quality")).alias("bad"))
    learned = learn_decision_list(stats.join(marks, "doc_id").where(~_base_failed()))
    return (stats.withColumn("base_failed", _base_failed())
            .withColumn("rule", F.when(~F.col("base_failed"), learned.rule_number()))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
