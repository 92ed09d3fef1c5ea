"""Loading the stored tables of a data folder by name.

A data folder holds one Parquet table per name (``movies``, ``ratings``, ``tags``,
``favourites``, ``tracks``, ``track_lines``); each may be a single file or a folder of parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("movies", "ratings", "tags", "favourites", "tracks", "track_lines")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of ``data_dir``, schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "movies")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "ratings")


def tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tags")


def favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "favourites")


def tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tracks")


def track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "track_lines")
