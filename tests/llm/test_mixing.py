"""Source targets against pouring words in step by step, with sources that fill up at the same moment."""

import random

import pytest

from reviewlens.llm import mixing


def poured(sizes, total_share=1.5, max_repeats=2):
    """Share out by weight; what exceeds a source's limit goes to the others, until nothing does."""
    weights = [(3, 1, 2)[k % 3] for k in range(len(sizes))]
    left, target, open_ = total_share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_ and left > 1e-9:
        per_weight, left = left / sum(weights[k] for k in open_), 0.0
        for k in list(open_):
            target[k] += per_weight * weights[k]
            if target[k] >= max_repeats * sizes[k]:
                left += target[k] - max_repeats * sizes[k]
                target[k] = max_repeats * sizes[k]
                open_.remove(k)
    return target


rng = random.Random(2)


@pytest.mark.parametrize("sizes", [[300, 100], [100] * 6, [300, 100, 200], [7], [1, 1000, 1, 1000], [0, 5], [0, 0],
                                   *[[rng.choice((30, 60, 90, rng.randrange(1, 400))) for _ in range(rng.randrange(1, 9))] for _ in range(6)]])
def test_targets_equal_pouring(spark, sizes):
    rows = spark.createDataFrame([(f"s{k}", n) for k, n in enumerate(sizes)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    want = poured(sizes)
    assert [got[f"s{k}"] for k in range(len(sizes))] == pytest.approx(want)
    assert sum(want) == pytest.approx(1.5 * sum(sizes))


def test_taken_words_come_near_the_targets_of_tied_sources(spark):
    rows = [(k, f"s{k % 2}", "word " * (3 if k % 2 == 0 else 1)) for k in range(200)] + [(500, None, None), (501, "s0", "")]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    taken = {s: sum(r.taken for r in mixed if r.source == s) for s in ("s0", "s1")}
    assert abs(taken["s0"] - 450) <= 3 and abs(taken["s1"] - 150) <= 3 and len(mixed) == 202
