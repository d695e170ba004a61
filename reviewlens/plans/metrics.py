"""How well signed text sentiment predicts the author's verdict, per game and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import metrics as ops
from reviewlens.sources.tables import open_store


def _rows(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.sentiment_rows(s.reviews, s.review_scores)


def sentiment_roc_auc(spark: SparkSession, location: str) -> DataFrame:
    return ops.roc_auc(_rows(spark, location))


def sentiment_confusion_matrix(spark: SparkSession, location: str) -> DataFrame:
    return ops.confusion_matrix(_rows(spark, location))


def sentiment_classification_report(spark: SparkSession, location: str) -> DataFrame:
    return ops.classification_report(_rows(spark, location))


def sentiment_roc_curve(spark: SparkSession, location: str) -> DataFrame:
    return ops.roc_curve(_rows(spark, location))
