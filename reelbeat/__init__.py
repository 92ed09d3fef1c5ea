"""Spark analytics for film catalogues, ratings and tags, and music tracks with audio features.

Subpackages:

- ``reelbeat.functions``: column expressions for parsing values (ratings, times, titles, genres,
  tags, artists, CSV lines).
- ``reelbeat.sources``: readers and writers (CSV, JSON Lines, Parquet, Avro), delimited text,
  raw track line loading and the activity export.
- ``reelbeat.operators``: the analytics, as functions from DataFrames to DataFrames.
- ``reelbeat.plans``: ready-made jobs over a data folder, and standalone report entry points.
- ``reelbeat.streaming``: Structured Streaming jobs over arriving ratings, tags and track lines.
"""

__version__ = "0.1.0"
