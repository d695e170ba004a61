"""Game-review analytics on Spark: ingest, sentiment, reports, models and series."""

__version__ = "0.1.0"
