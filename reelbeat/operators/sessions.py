"""Splitting each user's activity into sessions separated by idle gaps.

A plain window over each user's rows would sort a very active user's whole history in one
task. Instead rows are windowed per (user, UTC day), which bounds the work of any one task by
a day of one user's activity; only the parts of sessions found there, one small row each, are
windowed per user to join those that go on across midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeat.functions import event_time, utc_date

# Idle time, in minutes, after which the next rating starts a new session.
SESSION_GAP_MINUTES = 30


def session_parts(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """The sessions of each UTC day, one row each: ``userId, session, last, ratings, tags, films``.

    ``events`` has ``userId, movieId, t, rated`` (1 for a rating, 0 for a tag), with neither user nor time
    NULL. ``session`` and ``last`` are the first and last time in epoch seconds, ``films`` the distinct films.
    """
    rows = events.select("userId", "movieId", "rated", F.unix_seconds("t").alias("secs"), utc_date("t").alias("day"))
    in_day = Window.partitionBy("userId", "day").orderBy("secs")
    opens = F.coalesce(F.col("secs") - F.lag("secs").over(in_day) > gap_minutes * 60, F.lit(True))
    # Rows of one second share their frame, in whatever order they come.
    rows = rows.withColumn("opens", F.when(opens, F.col("secs"))).withColumn("session", F.max("opens").over(in_day))
    return rows.groupBy("userId", "day", "session").agg(
        F.max("secs").alias("last"),
        F.sum("rated").alias("ratings"),
        F.sum(1 - F.col("rated")).alias("tags"),
        F.collect_set("movieId").alias("films"),
    ).drop("day")


def join_sessions(parts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Whole sessions from parts found apart, in any order: ``userId, session_start, session_end, ratings, tags, films``.

    ``parts`` has the columns of :func:`session_parts`. Parts that overlap, or lie at most the gap apart, are
    one session. The window over a user's parts sees one row per part, and parts of one day and origin
    lie more than the gap apart, so their number is bounded by time.
    """
    order = Window.partitionBy("userId").orderBy("session")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session") - reached > gap_minutes * 60, F.lit(True))
    placed = parts.withColumn("opens", F.when(opens, F.col("session"))).withColumn("whole", F.max("opens").over(order))
    return (
        placed.groupBy("userId", "whole")
        .agg(
            F.timestamp_seconds(F.max("last")).alias("session_end"),
            F.sum("ratings").alias("ratings"),
            F.sum("tags").alias("tags"),
            F.size(F.array_distinct(F.flatten(F.collect_list("films")))).cast("long").alias("films"),
        )
        .select("userId", F.timestamp_seconds("whole").alias("session_start"), "session_end", "ratings", "tags", "films")
    )


def rating_sessions(ratings: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session: ``userId, session_start, session_end, ratings, films``.

    Rows need a user and a time; ``films`` counts distinct non-NULL films.
    """
    rows = ratings.select("userId", "movieId", event_time("timestamp").alias("t"), F.lit(1).alias("rated")).where(
        F.col("userId").isNotNull() & F.col("t").isNotNull()
    )
    return join_sessions(session_parts(rows, gap_minutes), gap_minutes).drop("tags")
