"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a new Parquet table in the shared folder and read again.

    Several later steps can read it without computing it anew, and a lost
    executor loses nothing of it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
