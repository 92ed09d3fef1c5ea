"""Round trips through every file format, and streams that stop and resume."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from reelbeat import schemas, tables
from reelbeat.plans import files, films
from reelbeat.sources import current_ratings, formats
from reelbeat.streaming import jobs


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_csv_round_trip_keeps_null_empty_and_spaces(spark, odd):
    path = tempfile.mkdtemp(prefix="reelbeat-csv-") + "/tracks"
    original = tables.tracks(spark, odd)
    formats.write_csv(original, path, header=True)
    formats.write_csv(original, path, header=True)
    assert _bag(formats.read_csv(spark, path, schemas.TRACKS, header=True)) == _bag(original)
    # Made-up values for the test: NULL, empty, spaces, quotes and commas.
    odd_text = spark.createDataFrame([(1, None), (2, ""), (3, " x "), (4, 'a "b", c')], "k int, v string")
    formats.write_csv(odd_text, path + "-text")
    assert _bag(formats.read_csv(spark, path + "-text", "k int, v string", header=False)) == _bag(odd_text)


def test_write_jobs_return_the_original_rows(spark, odd):
    assert _bag(files.write_csv_folder(spark, odd)) == _bag(tables.ratings(spark, odd))
    assert _bag(files.write_avro_folder(spark, odd)) == _bag(tables.ratings(spark, odd))
    assert _bag(files.write_json_folder(spark, odd)) == _bag(tables.movies(spark, odd))
    assert _bag(files.write_parquet_folder(spark, odd)) == _bag(tables.tracks(spark, odd))
    json_path = tempfile.mkdtemp(prefix="reelbeat-json-") + "/r"
    formats.write_json(tables.ratings(spark, odd), json_path)
    assert _bag(formats.read_json(spark, json_path, schemas.RATINGS)) == _bag(tables.ratings(spark, odd))


def test_current_ratings_merge_is_idempotent(spark, odd):
    from reelbeat.operators.ratings import latest_per_pair, qualifying_ratings
    from reelbeat.functions import event_time

    rows = qualifying_ratings(tables.ratings(spark, odd))
    cut = event_time(F.lit("2010-01-01 00:00:00"))
    path = tempfile.mkdtemp(prefix="reelbeat-merge-") + "/current"
    current_ratings.write_snapshot(latest_per_pair(rows.where(F.col("rated_at") < cut)), path)
    batch = rows.where(F.col("rated_at") >= cut)
    assert current_ratings.merge_batch(spark, path, batch) > 0
    assert current_ratings.merge_batch(spark, path, batch) == 0
    assert _bag(current_ratings.read_current(spark, path)) == _bag(films.latest_rating_per_pair(spark, odd))


def _resume(spark, df, schema, start):
    root = tempfile.mkdtemp(prefix="reelbeat-stream-")
    landing, results, checkpoint = f"{root}/landing", f"{root}/results", f"{root}/checkpoint"
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    middle = ordered.approxQuantile("_pos", [0.5], 0.0)[0]
    # The second run continues from the checkpoint with new rows; the third finds none and must change nothing.
    for arrived in (f"_pos <= {middle}", f"_pos > {middle}", None):
        if arrived:
            ordered.where(arrived).repartitionByRange(2, "_pos").drop("_pos").write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, results, checkpoint).awaitTermination()
    return results


def test_streams_equal_batch_results(spark, odd):
    ratings = tables.ratings(spark, odd)
    results = _resume(spark, ratings, schemas.RATINGS, jobs.film_rating_summary_stream)
    streamed = {r.movieId: (r.ratings, r.avg_rating) for r in jobs.read_film_rating_summary(spark, results).collect()}
    from reelbeat.operators.ratings import film_partials

    batch = {
        r.movieId: (r.rated, r.value_sum / r.value_n if r.value_n else None)
        for r in film_partials(ratings).collect()
    }
    assert streamed.keys() == batch.keys()
    for k, (n, mean) in batch.items():
        assert streamed[k][0] == n
        assert (mean is None and streamed[k][1] is None) or abs(streamed[k][1] - mean) < 1e-9

    results = _resume(spark, ratings, schemas.RATINGS, jobs.latest_ratings_stream)
    assert _bag(jobs.read_latest_ratings(spark, results)) == _bag(films.latest_rating_per_pair(spark, odd))

    results = _resume(spark, ratings, schemas.RATINGS, jobs.daily_rating_counts_stream)
    from reelbeat.functions import event_time, utc_date

    timed = ratings.select("userId", utc_date(event_time("timestamp")).alias("day")).where("day IS NOT NULL")
    want = timed.groupBy("day").agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("userId").alias("users"))
    assert _bag(jobs.read_daily_rating_counts(spark, results)) == _bag(want)

    tags = tables.tags(spark, odd)
    results = _resume(spark, tags, schemas.TAGS, jobs.tag_counts_stream)
    want = {r.tag: r.uses for r in films.tag_frequency(spark, odd).collect()}
    assert {r.tag: r.uses for r in jobs.read_tag_counts(spark, results).collect()} == want

    lines = tables.track_lines(spark, odd)
    results = _resume(spark, lines, schemas.TRACK_LINES, jobs.track_ingest_stream)
    from reelbeat.plans import tracks as track_jobs

    assert _bag(jobs.read_ingested_tracks(spark, results)) == _bag(track_jobs.loaded_track_lines(spark, odd))
