"""Ready-made film jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the stored ``movies``, ``ratings``, ``tags`` and ``favourites`` tables
(see :mod:`reelbeat.tables`). The jobs are thin: they load tables and call the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbeat import tables
from reelbeat.operators import audience, catalogue, ratings, recommend, reviews, sessions, shifts, sketches, tags


def extract_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.extract_year(tables.movies(spark, data_dir))


def strip_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.strip_title_year(tables.movies(spark, data_dir))


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.split_genres(tables.movies(spark, data_dir))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.explode_genres(tables.movies(spark, data_dir))


def genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.genre_matrix(tables.movies(spark, data_dir))


def count_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.count_films(
        tables.movies(spark, data_dir), tables.ratings(spark, data_dir), tables.tags(spark, data_dir)
    )


def films_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.films_per_year(tables.movies(spark, data_dir))


def distinct_films_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.distinct_films_per_year(
        tables.movies(spark, data_dir), tables.ratings(spark, data_dir), tables.tags(spark, data_dir)
    )


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.genre_cooccurrence(tables.movies(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.duplicate_titles(tables.movies(spark, data_dir))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.ratings_per_user(tables.ratings(spark, data_dir))


def best_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.best_films(tables.ratings(spark, data_dir))


def best_films_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.best_films_dedup(tables.ratings(spark, data_dir))


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.film_rating_summary(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def film_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.film_tag_sets(tables.tags(spark, data_dir), tables.movies(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.orphan_ratings(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def unrated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.unrated_films(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.rating_value_histogram(tables.ratings(spark, data_dir))


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.monthly_rating_counts(tables.ratings(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.user_rating_stats(tables.ratings(spark, data_dir))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.genre_rating_summary(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.genre_year_trend(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def top_films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.top_films_per_genre(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def tags_without_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.tags_without_rating(tables.tags(spark, data_dir), tables.ratings(spark, data_dir))


def invalid_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.invalid_rating_rows(tables.ratings(spark, data_dir))


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.latest_rating_per_pair(tables.ratings(spark, data_dir))


def rating_baseline_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.rating_baseline(tables.ratings(spark, data_dir))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_frequency(tables.tags(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_cooccurrence(tables.tags(spark, data_dir))


def top_tags_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.top_tags_per_film(tables.tags(spark, data_dir))


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.top_tags(tables.tags(spark, data_dir))


def approx_distinct_users_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.distinct_users_per_film(tables.ratings(spark, data_dir))


def approx_rating_quantiles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.rating_quantiles_per_genre(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def resolve_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.resolve_favourites(tables.favourites(spark, data_dir), tables.movies(spark, data_dir))


def taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.taste_profile(tables.favourites(spark, data_dir), tables.movies(spark, data_dir))


def user_taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.user_taste_profiles(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def user_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.rating_sessions(tables.ratings(spark, data_dir))


def also_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.also_rated_films(tables.ratings(spark, data_dir))


def user_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.user_retention_by_cohort(tables.ratings(spark, data_dir))


def user_genre_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.user_genre_drift(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_rules(tables.tags(spark, data_dir))


def film_rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.film_rating_shifts(tables.ratings(spark, data_dir))


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.tag_sentiment(tables.tags(spark, data_dir), tables.ratings(spark, data_dir))


def user_year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.user_year_in_review(tables.ratings(spark, data_dir), tables.tags(spark, data_dir), tables.movies(spark, data_dir))
