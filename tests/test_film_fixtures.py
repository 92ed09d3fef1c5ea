"""Hand-worked answers on a five-film catalogue (made up for the test).

Film 99 is rated but not catalogued, 3 is only tagged, 4 has no activity, and 2 averages
exactly 4.5, so strict thresholds, outer joins and NULL handling all show.
"""

from __future__ import annotations

import tempfile

import pytest

from reelbeat.plans import films, reports

MOVIES = [
    ("1", "Paper Moonrise (1995)", "Adventure|Comedy"),
    ("2", "Long Ferry, The (1995)", "Adventure|Drama"),
    ("3", "Winter Salt (Sel d'hiver) (2001)", "Drama"),
    ("4", "Untitled Reel", "(no genres listed)"),
    ("10", "Paper Moonrise (2010)", "Comedy"),
]
RATINGS = [
    ("1", "1", "5.0", "2020-01-01 10:00:00"),
    ("2", "1", "4.5", "2020-01-02 10:00:00"),
    ("3", "1", None, "2020-01-03 10:00:00"),
    ("1", "2", "4.0", "2020-01-04 10:00:00"),
    ("2", "2", "5.0", "2020-01-05 10:00:00"),
    ("3", "10", "5.0", "2020-01-06 10:00:00"),
    ("1", "99", "5.0", "2020-01-07 10:00:00"),
]
TAGS = [
    ("1", "1", "Funny", "2020-02-01 10:00:00"),
    ("1", "1", "funny", "2020-02-02 10:00:00"),
    ("2", "2", "boats, rivers", "2020-02-03 10:00:00"),
    ("4", "3", "Slow", "2020-02-04 10:00:00"),
]
FAVOURITES = [
    ("Paper Moonrise (1995)", 5.0),
    ("Long Ferry, The (1995)", 3.0),
    ("No Such Film (1900)", 1.0),
]


@pytest.fixture(scope="module")
def fixture_dir(spark):
    root = tempfile.mkdtemp(prefix="reelbeat-films-")
    text = "string"
    spark.createDataFrame(MOVIES, f"movieId {text}, title {text}, genres {text}").write.parquet(f"{root}/movies.parquet")
    spark.createDataFrame(RATINGS, "userId string, movieId string, rating string, timestamp string").write.parquet(
        f"{root}/ratings.parquet"
    )
    spark.createDataFrame(TAGS, "userId string, movieId string, tag string, timestamp string").write.parquet(
        f"{root}/tags.parquet"
    )
    spark.createDataFrame(FAVOURITES, "title string, rating double").write.parquet(f"{root}/favourites.parquet")
    return root


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_best_films(spark, fixture_dir):
    assert rows(films.best_films(spark, fixture_dir)) == [("99", 5.0, 1), ("10", 5.0, 1), ("1", 4.75, 2)]


def test_film_rating_summary(spark, fixture_dir):
    got = [(r[0], r[1], r[2]) for r in rows(films.film_rating_summary(spark, fixture_dir))]
    assert got == [("10", 5.0, 1), ("99", 5.0, 1), ("1", 4.75, 2), ("2", 4.5, 2), ("3", 0.0, None), ("4", 0.0, None)]


def test_film_tag_sets(spark, fixture_dir):
    got = {r[0]: r[1] for r in rows(films.film_tag_sets(spark, fixture_dir))}
    assert got == {"1": ["funny"], "2": ["boats, rivers"], "3": ["slow"], "4": None, "10": None}


def test_taste_profile(spark, fixture_dir):
    got = {r[0]: (r[1], r[2]) for r in rows(films.taste_profile(spark, fixture_dir))}
    assert got == {
        "(no genres listed)": (0.0, 8.0),
        "Adventure": (8.0, 8.0),
        "Comedy": (5.0, 8.0),
        "Drama": (3.0, 8.0),
    }


def test_favourites_recommendation(spark, fixture_dir):
    got = [(r[0], r[3]) for r in rows(reports.favourites_recommendation(spark, fixture_dir))]
    assert got == [(None, 5.0), (1.625, 4.75), (1.375, 4.5), (0.625, 5.0), (0.375, 0.0), (0.0, 0.0)]


def test_film_catalogue_report(spark, fixture_dir):
    got = rows(reports.film_catalogue_report(spark, fixture_dir))
    assert got[0] == ("10", "Comedy", 5.0, 1)
    assert sorted(got[1:]) == [("1", "Adventure", 4.75, 2), ("1", "Comedy", 4.75, 2)]


def test_activity_export_and_report(spark, fixture_dir):
    exported = rows(reports.export_activity(spark, fixture_dir))
    assert len(exported) == 10
    assert sum(1 for r in exported if r[0] == "1" and r[1] == "1") == 2
    assert [r for r in exported if r[1] == "4"] == [(None, "4", "Untitled Reel", "(no genres listed)", None, None, None, None)]
    report = rows(reports.activity_genre_report(spark, fixture_dir))
    assert report[0] == ("99", None, 5.0, 1)
    assert sorted(report[1:], key=str) == sorted(
        [("10", "Comedy", 5.0, 1), ("1", "Adventure", 4.75, 2), ("1", "Comedy", 4.75, 2)], key=str
    )


def test_year_counts(spark, fixture_dir):
    assert rows(films.films_per_year(spark, fixture_dir)) == [("2010", 1), ("2001", 1), ("1995", 2), ("", 1)]
    assert rows(films.distinct_films_per_year(spark, fixture_dir)) == [("2010", 1), ("2001", 1), ("1995", 2), ("", 2)]
    assert rows(films.count_films(spark, fixture_dir)) == [(6,)]


def test_ratings_per_user(spark, fixture_dir):
    assert rows(films.ratings_per_user(spark, fixture_dir)) == [("1", 3), ("2", 2), ("3", 1)]
