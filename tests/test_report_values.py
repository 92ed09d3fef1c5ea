"""Summaries of films, tags and tracks, compared with answers worked out by hand.

All input rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelbeat.operators import catalogue, ratings, tracks


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame(
        [("10", "A (1999)", "Drama|Drama|War"), ("9", "A (1999)", "War"), ("12", None, None), ("13", None, "War")],
        "movieId string, title string, genres string",
    )


@pytest.fixture(scope="module")
def rated(spark):
    return spark.createDataFrame(
        [
            ("1", "10", "4.0", "2005-01-31 23:59:59"),
            ("1", "9", " 2.0 ", "1107216000"),  # the second after
            ("2", "10", "n/a", "yesterday"),
            (None, "10", "5.0", "2005-02-01 10:00:00"),
        ],
        "userId string, movieId string, rating string, timestamp string",
    )


def test_genre_lists_keep_order_and_repeats(movies):
    got = {r.movieId: r.genres for r in catalogue.split_genres(movies).collect()}
    assert got == {"10": ["Drama", "Drama", "War"], "9": ["War"], "12": None, "13": ["War"]}


def test_shared_titles_list_films_by_number(movies):
    assert rows(catalogue.duplicate_titles(movies)) == [("A (1999)", 2, ["9", "10"])]


def test_user_stats_count_rows_without_value_or_time(rated):
    stats = ratings.user_rating_stats(rated)
    got = stats.select("userId", "ratings", "avg_rating", F.col("first_rated").cast("long"), F.col("last_rated").cast("long"))
    assert rows(got) == [("1", 2, 3.0, 1107215999, 1107216000), ("2", 1, None, None, None)]


def test_months_count_rows_without_user(rated):
    assert rows(ratings.monthly_rating_counts(rated)) == [("2005-01", 1, 1, 1), ("2005-02", 2, 1, 2)]


def test_genre_years_count_a_repeated_genre_once(rated, movies):
    assert rows(ratings.genre_year_trend(rated, movies)) == [(2005, "Drama", 2, 4.5), (2005, "War", 3, pytest.approx(11 / 3))]


def test_danceable_artists_need_more_than_five_tracks(spark):
    played = [("['Ab']", 0.95)] * 3 + [("['AB']", 0.95)] * 3 + [("['C']", 0.99)] * 5 + [("['D']", 0.5)] * 9 + [("['C']", None)]
    got = tracks.danceable_artists(spark.createDataFrame(played, "artists string, danceability double"))
    assert rows(got) == [("AB", pytest.approx(0.95), 6)]


def test_vowels_of_first_artists(spark):
    names = ["['ada', 'Bo']", "['Ann']", '["Ed"]', "['Álex']", "['Bo', 'Ada']", "[]", None]
    got = tracks.tracks_by_vowel_initial(spark.createDataFrame([(n,) for n in names], "artists string"))
    assert rows(got) == [("A", 2), ("E", 1)]


def test_artist_stats_count_a_repeated_track_once(spark):
    first = ("t1", "['X', 'Y']", 10, "1999")
    played = spark.createDataFrame(
        [first, first, ("t2", "['X']", None, "2001"), ("t3", "['X']", 20, "2003")],
        "id string, artists string, popularity int, year string",
    )
    assert rows(tracks.artist_track_stats(played)) == [("X", 3, 15.0, 1999, 2003), ("Y", 1, 10.0, 1999, 1999)]
