"""DataFrame-to-DataFrame operators: reports, dashboard summaries, ingest, sentiment,
metrics, features, models and time series. Each takes the tables it reads and
returns a lazy DataFrame; none writes anything."""
