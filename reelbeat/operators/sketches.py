"""Approximate and histogram-based summaries that stay cheap at any data size.

- Distinct users per film use HyperLogLog sketches (``hll_sketch_agg``): bounded state per
  film, merged map-side, so even a film with a third of all ratings costs one small sketch.
- Rating quantiles per genre come from a value histogram: ratings are counted per
  (film, value), joined to the genres, counted per (genre, value), and the quantile is read off
  the running count. Rating values are few, so this is exact and the windowed step only sees
  the histogram, never the rating rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeat.functions import distinct_genres, rating_value

# Relative standard deviation of the distinct-user sketch (about 1% typical error).
DISTINCT_RSD = 0.01


def distinct_users_per_film(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL users per non-NULL film id: ``movieId, users``.

    A film's sketch starts as a short list of users, so a film with few of them costs few bytes.
    """
    precision = math.ceil(2 * math.log2(1.04 / rsd))
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", precision)).alias("users"))
    )


def rating_quantiles_per_genre(
    ratings: DataFrame, movies: DataFrame, quantiles: tuple[float, float] = (0.5, 0.9)
) -> DataFrame:
    """``genre, ratings, p50, p90``: value count and nearest-rank quantiles per genre.

    The quantile ``q`` of ``n`` sorted values is the smallest value whose running count
    reaches ``ceil(q * n)``. Each distinct genre of a film counts its ratings once.
    """
    per_film = (
        ratings.select("movieId", rating_value("rating").alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("movieId", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    genres = movies.where(F.col("genres").isNotNull()).select(
        "movieId", F.explode(distinct_genres("genres")).alias("genre")
    )
    hist = per_film.join(genres, "movieId").groupBy("genre", "value").agg(F.sum("n").alias("n"))
    running = Window.partitionBy("genre").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("genre")
    cum = hist.select(
        "genre",
        "value",
        F.sum("n").over(running).alias("cum"),
        F.sum("n").over(whole).alias("total"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.col("total") * q), F.col("value"))).alias(name)
        for q, name in zip(quantiles, ("p50", "p90"))
    ]
    return cum.groupBy("genre").agg(F.first("total").cast("long").alias("ratings"), *picks)
