"""Ready-made track jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the stored ``tracks`` and ``track_lines`` tables (see :mod:`reelbeat.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbeat import tables
from reelbeat.operators import releases, tracks
from reelbeat.sources import delimited, track_lines


def high_valence_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.high_valence_tracks(tables.tracks(spark, data_dir))


def yearly_energy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.yearly_energy_stats(tables.tracks(spark, data_dir))


def yearly_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.yearly_feature_stats(tables.tracks(spark, data_dir))


def audio_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.correlation_matrix(tables.tracks(spark, data_dir))


def tracks_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.tracks_per_year(tables.tracks(spark, data_dir))


def tracks_by_vowel_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.tracks_by_vowel_initial(tables.tracks(spark, data_dir))


def artist_initial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.artist_initial_counts(tables.tracks(spark, data_dir))


def danceable_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.danceable_artists(tables.tracks(spark, data_dir))


def flag_top_danceable(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.flag_top_danceable(tables.tracks(spark, data_dir))


def top_tracks_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.top_tracks_per_year(tables.tracks(spark, data_dir))


def most_popular_track_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.most_popular_track_per_year(tables.tracks(spark, data_dir))


def top_artists_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.top_artists_by_popularity(tables.tracks(spark, data_dir))


def explicit_share_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.explicit_share_per_year(tables.tracks(spark, data_dir))


def artist_track_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.artist_track_stats(tables.tracks(spark, data_dir))


def artist_yearly_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.artist_yearly_popularity(tables.tracks(spark, data_dir))


def release_date_year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.release_date_year_mismatch(tables.tracks(spark, data_dir))


def decade_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.decade_feature_profile(tables.tracks(spark, data_dir))


def feature_correlation_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.feature_correlation_by_decade(tables.tracks(spark, data_dir))


def read_delimited_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.tokenize_lines(tables.track_lines(spark, data_dir))


def rejected_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_lines.reject_track_lines(tables.track_lines(spark, data_dir))


def clean_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_lines.clean_track_lines(tables.track_lines(spark, data_dir))


def loaded_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tracks of the raw lines, without writing anything."""
    return track_lines.load_tracks(tables.track_lines(spark, data_dir))


def canonical_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.canonical_tracks(tables.tracks(spark, data_dir))


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.delivery_drift_report(tables.tracks(spark, data_dir), tables.track_lines(spark, data_dir))
