"""Structured Streaming jobs over arriving ratings, tags and raw track lines.

Every job takes a streaming DataFrame (rows as they arrive, from any source), a results folder
and a checkpoint folder, and returns the started ``StreamingQuery``. Progress (source offsets)
and operator state live in the checkpoint folder; results are written per micro-batch with
idempotent partition overwrites (see :mod:`reelbeat.streaming.changelog`), so a query stopped
at any point resumes from its checkpoint with no row lost or counted twice. Each job has a
reader that returns its current result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbeat.functions import event_time, rating_value, tag_form, utc_date
from reelbeat.operators.ratings import latest_per_pair, qualifying_ratings
from reelbeat.operators.sessions import SESSION_GAP_MINUTES, join_sessions, session_parts
from reelbeat.sources.track_lines import loaded_tracks, parse_track_lines, rejected_lines
from reelbeat.streaming import changelog
from reelbeat.session import checkpoint_root

# The (day, user) pairs already counted, kept by the daily counts job.
_PAIRS = "day date, userId string, batch_id long"


def _start(stream: DataFrame, checkpoint: str, handler, trigger: dict | None, mode: str = "update") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# ------------------------------------------------------------ film rating summary


def film_rating_summary_stream(
    ratings: DataFrame, results: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running per-film rating counts and value sums; changed films are upserted per batch."""
    totals = (
        ratings.withColumn("value", rating_value("rating"))
        .groupBy("movieId")
        .agg(
            F.count("rating").alias("ratings"),
            F.sum("value").alias("value_sum"),
            F.count("value").alias("value_n"),
        )
    )
    return _start(totals, checkpoint, lambda df, bid: changelog.write_batch(df, results, bid), trigger)


def read_film_rating_summary(spark: SparkSession, results: str) -> DataFrame:
    """Current ``movieId, ratings, avg_rating`` of the film summary stream."""
    current = changelog.latest_by_key(changelog.read_log(spark, results), ["movieId"])
    return current.select(
        "movieId",
        "ratings",
        F.when(F.col("value_n") > 0, F.col("value_sum") / F.col("value_n")).alias("avg_rating"),
    )


# ------------------------------------------------------------ tag counts


def tag_counts_stream(tags: DataFrame, results: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running use counts of normalised tags; changed tags are upserted per batch."""
    counts = (
        tags.select(tag_form("tag").alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    return _start(counts, checkpoint, lambda df, bid: changelog.write_batch(df, results, bid), trigger)


def read_tag_counts(spark: SparkSession, results: str) -> DataFrame:
    return changelog.latest_by_key(changelog.read_log(spark, results), ["tag"])


# ------------------------------------------------------------ daily rating counts


def daily_rating_counts_stream(
    ratings: DataFrame, results: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Ratings and distinct users per UTC event day, late rows included.

    Each micro-batch records its rows per day and the (day, user) pairs not seen in earlier
    batches; day results are the sums over batches. Nothing is dropped for lateness.
    """
    checkpoint_root(ratings.sparkSession)
    timed = ratings.select("userId", event_time("timestamp").alias("t")).where(F.col("t").isNotNull())
    timed = timed.select("userId", utc_date("t").alias("day"))
    pairs_path, counts_path = f"{results}/pairs", f"{results}/counts"

    changelog.ensure(ratings.sparkSession, pairs_path, _PAIRS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        pairs = batch.where(F.col("userId").isNotNull()).select("day", "userId").distinct()
        earlier = changelog.read_log(spark, pairs_path, _PAIRS).where(F.col(changelog.BATCH_COLUMN) < batch_id)
        # Materialised before the log is written, since it reads that log.
        pairs = pairs.join(earlier.select("day", "userId"), ["day", "userId"], "left_anti").checkpoint()
        changelog.write_batch(pairs, pairs_path, batch_id)
        rows = batch.groupBy("day").agg(F.count(F.lit(1)).alias("ratings"))
        users = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("users"))
        changelog.write_batch(rows.join(users, "day", "full").fillna(0), counts_path, batch_id)

        batch.unpersist()

    return _start(timed, checkpoint, handle, trigger, mode="append")


def read_daily_rating_counts(spark: SparkSession, results: str) -> DataFrame:
    log = changelog.read_log(spark, f"{results}/counts")
    return log.groupBy("day").agg(
        F.sum("ratings").cast("long").alias("ratings"), F.sum("users").cast("long").alias("users")
    )


# ------------------------------------------------------------ latest ratings


def latest_ratings_stream(
    ratings: DataFrame, results: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert each user's latest rating of each film; a late row never replaces a later one."""
    rows = qualifying_ratings(ratings)
    return _start(
        rows,
        checkpoint,
        lambda df, bid: changelog.write_batch(latest_per_pair(df), results, bid),
        trigger,
        mode="append",
    )


def read_latest_ratings(spark: SparkSession, results: str) -> DataFrame:
    """Current ``userId, movieId, rating, rated_at``: the latest-timed row over all batches."""
    log = changelog.read_log(spark, results).drop(changelog.BATCH_COLUMN)
    return latest_per_pair(log)


# ------------------------------------------------------------ user sessions


def user_sessions_stream(
    ratings: DataFrame,
    tags: DataFrame,
    results: str,
    checkpoint: str,
    trigger: dict | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> StreamingQuery:
    """Sessions of rating and tagging, from both streams together, however late events arrive.

    Each micro-batch writes the sessions that its own events form, day by day; the reader joins
    those that belong together. Old sessions are never held in memory or rewritten, so a late event
    costs no more than another one.
    """

    def events(rows: DataFrame, rated: int) -> DataFrame:
        timed = rows.select("userId", "movieId", event_time("timestamp").alias("t"), F.lit(rated).alias("rated"))
        return timed.where(F.col("userId").isNotNull() & F.col("t").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(session_parts(batch, gap_minutes), results, batch_id)

    return _start(events(ratings, 1).unionByName(events(tags, 0)), checkpoint, handle, trigger, mode="append")


def read_user_sessions(spark: SparkSession, results: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Current ``userId, session_start, session_end, ratings, tags, films`` for the stream's gap."""
    return join_sessions(changelog.read_log(spark, results), gap_minutes)


# ------------------------------------------------------------ raw track line ingest


def track_ingest_stream(
    lines: DataFrame, results: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load arriving raw track lines into a typed table, quarantining rejected lines."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_track_lines(batch).persist()
        changelog.write_batch(loaded_tracks(parsed), f"{results}/tracks", batch_id)
        changelog.write_batch(rejected_lines(parsed), f"{results}/rejected", batch_id)
        parsed.unpersist()

    return _start(lines.select("line_no", "line"), checkpoint, handle, trigger, mode="append")


def read_ingested_tracks(spark: SparkSession, results: str) -> DataFrame:
    return changelog.read_log(spark, f"{results}/tracks").drop(changelog.BATCH_COLUMN)


def read_quarantined_lines(spark: SparkSession, results: str) -> DataFrame:
    return changelog.read_log(spark, f"{results}/rejected").drop(changelog.BATCH_COLUMN)
