"""A current-ratings table: each user's latest rating of each film, kept up to date by merges.

The table is a change log (see :mod:`reelbeat.streaming.changelog`): the snapshot is batch 0
and each merge appends only the keys it changes as the next batch. The current rating of a key
is its latest-timed row over the whole log, the highest value among rows tied on time; since
that is a maximum, merging the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbeat.operators.ratings import latest_per_pair
from reelbeat.streaming import changelog
from reelbeat.session import checkpoint_root

COLUMNS = ["userId", "movieId", "rating", "rated_at"]
SCHEMA = "userId string, movieId string, rating double, rated_at timestamp, batch_id long"


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Start the table at ``path`` from a snapshot of current ratings (replacing the table)."""
    snapshot.select(*COLUMNS).withColumn(changelog.BATCH_COLUMN, F.lit(0).cast("long")).write.mode(
        "overwrite"
    ).partitionBy(changelog.BATCH_COLUMN).parquet(path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current ``userId, movieId, rating, rated_at`` rows of the table."""
    return latest_per_pair(changelog.read_log(spark, path, SCHEMA).select(*COLUMNS))


def merge_batch(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Merge qualifying rating rows into the table; returns the number of keys changed.

    A key takes the batch's latest row when it is later (or equal in time with a higher
    value) than its current row; new keys are added; other keys stay.
    """
    checkpoint_root(spark)
    log = changelog.read_log(spark, path, SCHEMA)
    current = latest_per_pair(log.select(*COLUMNS))
    incoming = latest_per_pair(batch.select(*COLUMNS))
    cur = current.select(
        "userId", "movieId", F.struct(F.col("rated_at"), F.col("rating")).alias("_cur")
    )
    changed = (
        incoming.join(cur, ["userId", "movieId"], "left")
        .where(F.col("_cur").isNull() | (F.struct(F.col("rated_at"), F.col("rating")) > F.col("_cur")))
        .select(*COLUMNS)
        .checkpoint()
    )
    n = changed.count()
    if n:
        next_batch = (log.agg(F.max(changelog.BATCH_COLUMN)).first()[0] or 0) + 1
        changelog.write_batch(changed, path, next_batch)
    return n
