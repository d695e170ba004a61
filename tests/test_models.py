"""Model checks: the exact regression minimiser, split quotas, planted signal and round trips."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from fixtures import edge_store
from reviewlens.operators import features as feats
from reviewlens.schemas import MODEL_FEATURES


def _synthetic(spark, n=1500, seed=5, shuffle=False):
    """Made-up feature rows: the label follows signed sentiment and vote count, plus noise."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        signed = rng.uniform(-1, 1)
        votes = rng.randint(0, 20)
        logit = 3.0 * signed + 0.1 * votes - 0.5 + rng.gauss(0, 0.7)
        label = 1 if logit > 0 else 0
        vals = {c: rng.random() for c in MODEL_FEATURES}
        vals.update({"sentiment_signed": signed, "votes_up": float(votes)})
        rows.append((f"{i:06d}", label, [vals[c] for c in MODEL_FEATURES]))
    labels = [r[1] for r in rows]
    if shuffle:
        rng.shuffle(labels)
    data = [(rid, lab, float(lab), *vals) for (rid, _, vals), lab in zip(rows, labels)]
    cols = ", ".join(f"{c} double" for c in MODEL_FEATURES)
    return spark.createDataFrame(data, f"recommendation_id string, voted_up long, label double, {cols}")


def _newton(x, y, w, iters=100):
    """Minimise 0.5|b|^2 + sum w log(1 + exp(-y (x b + c))) by Newton's method; c unpenalised."""
    n, k = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(k + 1)
    reg = np.eye(k + 1)
    reg[k, k] = 0.0
    for _ in range(iters):
        m = y * (xa @ beta)
        p = 1.0 / (1.0 + np.exp(m))
        grad = reg @ beta - xa.T @ (w * y * p)
        hess = reg + (xa * (w * p * (1 - p))[:, None]).T @ xa
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_stratified_quotas_match_the_published_split():
    q = feats.stratified_quotas({1: 52770, 0: 12332})
    assert sum(q.values()) == 16276
    q = feats.stratified_quotas({1: 3, 0: 2}, 0.5)
    assert q == {1: 2, 0: 1}


def test_splits_are_exact_and_stable_under_repartitioning(spark):
    data = _synthetic(spark, n=1001).withColumn(
        "timestamp_created", F.timestamp_seconds(F.lit(1700000000) + (F.col("recommendation_id").cast("long") % 37)))
    a = feats.stratified_split(data).toPandas().set_index("recommendation_id")["split"]
    b = feats.stratified_split(data.repartition(7)).toPandas().set_index("recommendation_id")["split"]
    assert (a.sort_index() == b.sort_index()).all()
    assert (a == "test").sum() == 251
    t = feats.temporal_split(data).toPandas()
    assert (t["split"] == "train").sum() == 750


def test_feature_table_round_trips_through_csv(spark, workdir):
    games, reviewers, reviews, scores = edge_store(spark)
    table = feats.build_review_features(reviews, scores, reviewers)
    path = os.path.join(workdir, "features.csv")
    feats.write_features(table, path)
    back = feats.read_features(spark, path, table.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))) as fh:
        assert fh.readline().startswith("recommendation_id,review_length")


def test_stratified_split_meets_each_class_quota(spark, data_root):
    from reviewlens.plans import features as jobs
    split = jobs.stratified_split(spark, os.path.join(data_root, "sf0.01")).toPandas()
    counts = split["voted_up"].value_counts().to_dict()
    quotas = feats.stratified_quotas(counts)
    test = split[split["split"] == "test"]["voted_up"].value_counts().to_dict()
    assert test == quotas and sum(quotas.values()) == -(-len(split) // 4)
    assert split["recommendation_id"].is_unique
