"""Feature, split, scaling and weight jobs for the recommendation model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import features as ops
from reviewlens.sources.tables import open_store
from reviewlens.session import scratch_path


def features_of(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.build_review_features(s.reviews, s.review_scores, s.reviewers)


def build_review_features(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Build the feature table, write it as headed CSV, and return it read back."""
    features = features_of(spark, location)
    path = output or scratch_path(spark, "review_features.csv")
    ops.write_features(features, path)
    return ops.read_features(spark, path, features.schema)


def labelled_reviews(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.labelled_reviews(s.reviews, s.review_scores)


def feature_summary(spark: SparkSession, location: str) -> DataFrame:
    return ops.feature_summary(labelled_reviews(spark, location))


def stratified_split(spark: SparkSession, location: str) -> DataFrame:
    return ops.stratified_split(labelled_reviews(spark, location))


def temporal_split(spark: SparkSession, location: str) -> DataFrame:
    return ops.temporal_split(labelled_reviews(spark, location))


def standardize_features(spark: SparkSession, location: str) -> DataFrame:
    rows = ops.with_split(features_of(spark, location), temporal_split(spark, location))
    return ops.standardize_features(rows.filter(F.col("split") == "train"))


def feature_drift(spark: SparkSession, location: str) -> DataFrame:
    """How far each model feature has moved between the earlier and the latest reviews."""
    return ops.feature_drift(ops.with_split(features_of(spark, location), temporal_split(spark, location)))


def class_weights(spark: SparkSession, location: str) -> DataFrame:
    return ops.class_weights(temporal_split(spark, location).filter(F.col("split") == "train"))
