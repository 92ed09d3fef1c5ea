"""Jobs that write tables to folders and return what a reader sees in them.

Each job takes ``(spark, data_dir)``, writes under a fresh folder of the session's shared
checkpoint location (see :func:`reelbeat.session.work_dir`) and returns the folder read back,
so the returned rows are exactly what a downstream reader gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbeat import schemas, tables
from reelbeat.operators import ratings as rating_ops
from reelbeat.operators import tracks as track_ops
from reelbeat.session import work_dir
from reelbeat.sources import formats, track_lines


def read_parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue read from its Parquet files with the stored schema."""
    return formats.read_parquet(spark, tables.table_path(data_dir, "movies"))


def write_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings written as a header-less CSV folder, read back with the 4-column text schema."""
    path = work_dir(spark, "write_csv_folder")
    formats.write_csv(tables.ratings(spark, data_dir), path, header=False)
    return formats.read_csv(spark, path, schemas.RATINGS, header=False, multi_line=True)


def write_json_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue written as JSON Lines, read back with the 3-column text schema."""
    path = work_dir(spark, "write_json_folder")
    formats.write_json(tables.movies(spark, data_dir), path)
    return formats.read_json(spark, path, schemas.MOVIES)


def write_parquet_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks written as Parquet, read back with the stored schema."""
    path = work_dir(spark, "write_parquet_folder")
    formats.write_parquet(tables.tracks(spark, data_dir), path)
    return formats.read_parquet(spark, path)


def write_avro_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings written as Avro, read back with the stored schema."""
    path = work_dir(spark, "write_avro_folder")
    formats.write_avro(tables.ratings(spark, data_dir), path)
    return formats.read_avro(spark, path)


def dedupe_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks reduced to one row per id, written as a Parquet table and read back."""
    path = work_dir(spark, "dedupe_tracks")
    formats.write_parquet(track_ops.dedupe_tracks(tables.tracks(spark, data_dir)), path)
    return formats.read_parquet(spark, path)


def invalid_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings split into a quarantine table and a typed clean table; returns the quarantine."""
    root = work_dir(spark, "invalid_rating_rows")
    rating_ops.split_ratings(tables.ratings(spark, data_dir), f"{root}/quarantine", f"{root}/clean")
    return formats.read_parquet(spark, f"{root}/quarantine")


def update_track_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tracks with the delivered lines merged in, written as a new table and read back.

    Lines that cannot be merged go to a quarantine table beside it.
    """
    root, lines = work_dir(spark, "update_track_catalogue"), tables.track_lines(spark, data_dir)
    formats.write_parquet(track_lines.merge_delivery(tables.tracks(spark, data_dir), lines), f"{root}/tracks")
    formats.write_parquet(track_lines.unmergeable_lines(lines), f"{root}/quarantine")
    return formats.read_parquet(spark, f"{root}/tracks")
