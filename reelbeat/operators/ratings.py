"""Rating operators: per-user and per-film summaries, best films, genre reports and validation.

Ratings are the largest table and one film can hold a large share of its rows, so every
operator aggregates ratings per film (or per pair) *before* joining the catalogue: a partial
aggregate combines map-side, the join then sees one row per film, and a hot film never becomes
a hot join key. Genre-level results re-sum those per-film partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeat.functions import (
    distinct_genres,
    event_time,
    genre_list,
    in_star_range,
    is_half_star,
    numeric_id,
    rating_value,
    utc_date,
)
from reelbeat.functions.sql_text import NUMERIC_MOVIE_ID, RATING_VALUE
from reelbeat.session import checkpoint_root

# Films whose mean rating is strictly above this value count as the best.
BEST_FILM_THRESHOLD = 4.5


def with_value(ratings: DataFrame) -> DataFrame:
    """Append ``value``, the numeric value of the rating text (NULL when it has none)."""
    return ratings.withColumn("value", rating_value("rating"))


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Non-NULL rating rows per user, most active first."""
    return (
        ratings.groupBy("userId")
        .agg(F.count("rating").alias("count_movies"))
        .orderBy(F.col("count_movies").desc(), F.col("userId").asc_nulls_first())
    )


def film_partials(ratings: DataFrame) -> DataFrame:
    """Per film: ``value_sum``, ``value_n`` (rows with a value) and ``rated`` (non-NULL text)."""
    return (
        with_value(ratings)
        .groupBy("movieId")
        .agg(
            F.sum("value").alias("value_sum"),
            F.count("value").alias("value_n"),
            F.count("rating").alias("rated"),
        )
    )


def _mean(sum_col: str, n_col: str):
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col))


def _by_numeric_id_desc(df: DataFrame) -> DataFrame:
    return df.orderBy(numeric_id("movieId").desc_nulls_last(), F.col("movieId").desc_nulls_last())


def best_films(ratings: DataFrame, threshold: float = BEST_FILM_THRESHOLD) -> DataFrame:
    """Films whose rating values average strictly above ``threshold``, any number of ratings.

    ``count_movies`` counts rows with non-NULL rating text, including text with no value.
    """
    stats = film_partials(ratings).select(
        "movieId", _mean("value_sum", "value_n").alias("avg_rating"), F.col("rated").alias("count_movies")
    )
    return _by_numeric_id_desc(stats.where(F.col("avg_rating") > threshold))


def best_films_dedup(ratings: DataFrame, threshold: float = BEST_FILM_THRESHOLD) -> DataFrame:
    """:func:`best_films` over distinct (film, user, value) triples of rows that have a value."""
    triples = (
        with_value(ratings).where(F.col("value").isNotNull()).select("movieId", "userId", "value").distinct()
    )
    stats = triples.groupBy("movieId").agg(
        F.avg("value").alias("avg_rating"), F.count(F.lit(1)).alias("count_movies")
    )
    return _by_numeric_id_desc(stats.where(F.col("avg_rating") > threshold))


def best_films_by_genre(
    ratings: DataFrame, movies: DataFrame, threshold: float = BEST_FILM_THRESHOLD
) -> DataFrame:
    """(film, genre) pairs of catalogued films whose ratings average above ``threshold``.

    Each rating row counts once per listed genre (twice for a genre listed twice). Ratings are
    summed per film first; the per-film partials are joined to the catalogue and exploded.
    """
    exploded = (
        film_partials(ratings)
        .join(movies.select("movieId", "genres"), "movieId")
        .select("movieId", "value_sum", "value_n", "rated", F.explode(genre_list("genres")).alias("genres"))
    )
    stats = exploded.groupBy("movieId", "genres").agg(
        (F.sum("value_sum") / F.sum("value_n")).alias("avg_rating"),
        F.sum("rated").alias("count_movies"),
    )
    return _by_numeric_id_desc(stats.where(F.col("avg_rating") > threshold)).select(
        "movieId", "genres", "avg_rating", "count_movies"
    )


def best_films_by_genre_dedup(
    activity: DataFrame, threshold: float = BEST_FILM_THRESHOLD
) -> DataFrame:
    """(film, genre) pairs from typed activity records, after undoing the tag fan-out.

    Rows without a rating value are dropped; NULL genres keep one NULL genre, so films missing
    from the catalogue stay. Distinct (film, user, value, genre) tuples are averaged.
    """
    tuples = (
        activity.where(F.col("rating").isNotNull())
        .select("movieId", "userId", F.col("rating").alias("value"), F.explode_outer("genres").alias("genres"))
        .distinct()
    )
    stats = tuples.groupBy("movieId", "genres").agg(
        F.avg("value").alias("avg_rating"), F.count(F.lit(1)).alias("count_movies")
    )
    return _by_numeric_id_desc(stats.where(F.col("avg_rating") > threshold))


def film_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count of ratings per film, full-joined to the catalogue.

    A missing mean becomes 0; ``count_users`` stays NULL for films with no rating rows.
    """
    stats = film_partials(ratings).select(
        "movieId",
        _mean("value_sum", "value_n").alias("avg_rating"),
        F.col("rated").alias("count_users"),
    )
    return (
        stats.join(movies, "movieId", "full")
        .select(
            "movieId",
            F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating"),
            "count_users",
            "title",
            "genres",
        )
        .orderBy(
            F.col("avg_rating").desc(),
            F.col("count_users").desc_nulls_first(),
            F.col("movieId").asc_nulls_first(),
        )
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose film is not in the catalogue, per film id: rows and distinct users."""
    per_film = ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("userId").alias("users")
    )
    return per_film.join(movies.select("movieId"), "movieId", "left_anti")


def unrated_films(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogue films with no rating row that has a value."""
    valued = with_value(ratings).where(F.col("value").isNotNull()).select("movieId").distinct()
    return movies.join(valued, "movieId", "left_anti")


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value; text without a value and NULL form one NULL bucket."""
    return (
        with_value(ratings)
        .groupBy(F.col("value").alias("rating"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rating").asc_nulls_last())
    )


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Ratings, active users and films rated per calendar month (UTC) of the rating time."""
    timed = ratings.select("userId", "movieId", event_time("timestamp").alias("t")).where(
        F.col("t").isNotNull()
    )
    return (
        timed.groupBy(F.date_format(utc_date("t"), "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.countDistinct("userId").alias("users"),
            F.countDistinct("movieId").alias("films"),
        )
        .orderBy("month")
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: all rows, mean rating value, first and last rating time."""
    return (
        ratings.where(F.col("userId").isNotNull())
        .select("userId", rating_value("rating").alias("value"), event_time("timestamp").alias("t"))
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.avg("value").alias("avg_rating"),
            F.min("t").alias("first_rated"),
            F.max("t").alias("last_rated"),
        )
    )


def _film_genres(movies: DataFrame) -> DataFrame:
    """One row per catalogued film and distinct genre."""
    return movies.where(F.col("genres").isNotNull()).select(
        "movieId", F.explode(distinct_genres("genres")).alias("genre")
    )


def genre_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: rating rows, distinct users, distinct films and mean value.

    Rows are summed per film before the catalogue join; only the distinct (film, user) pairs, without
    their ratings, are spread over the genres to count users.
    """
    valued = with_value(ratings).where(F.col("value").isNotNull())
    genres = _film_genres(movies)
    films = valued.groupBy("movieId").agg(F.sum("value").alias("value_sum"), F.count(F.lit(1)).alias("n"))
    totals = films.join(genres, "movieId").groupBy("genre").agg(
        F.sum("n").alias("ratings"),
        F.countDistinct("movieId").alias("films"),
        (F.sum("value_sum") / F.sum("n")).alias("avg_rating"),
    )
    audience = valued.select("movieId", "userId").join(genres, "movieId").select("genre", "userId").distinct()
    users = audience.groupBy("genre").agg(F.count("userId").alias("users"))
    return totals.join(users, "genre").select("genre", "ratings", "users", "films", "avg_rating")


def genre_year_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and mean value per (calendar year of the rating, genre)."""
    per_film_year = (
        ratings.select(
            "movieId",
            rating_value("rating").alias("value"),
            F.year(utc_date(event_time("timestamp"))).alias("rating_year"),
        )
        .where(F.col("value").isNotNull() & F.col("rating_year").isNotNull())
        .groupBy("movieId", "rating_year")
        .agg(F.sum("value").alias("value_sum"), F.count(F.lit(1)).alias("n"))
    )
    return (
        per_film_year.join(_film_genres(movies), "movieId")
        .groupBy("rating_year", "genre")
        .agg(F.sum("n").alias("ratings"), (F.sum("value_sum") / F.sum("n")).alias("avg_rating"))
    )


def top_films_per_genre(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = 50, n: int = 10
) -> DataFrame:
    """The ``n`` best-rated films of each genre among films with at least ``min_ratings`` values."""
    stats = (
        with_value(ratings)
        .where(F.col("value").isNotNull())
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("value").alias("avg_rating"))
        .where(F.col("ratings") >= min_ratings)
    )
    films = movies.where(F.col("genres").isNotNull()).select(
        "movieId", "title", F.explode(distinct_genres("genres")).alias("genre")
    )
    w = Window.partitionBy("genre").orderBy(
        F.col("avg_rating").desc(), F.col("ratings").desc(), numeric_id("movieId").asc(), F.col("movieId")
    )
    return (
        stats.join(films, "movieId")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("genre", "rank", "movieId", "title", "avg_rating", "ratings")
    )


def tags_without_rating(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """(user, film) pairs that were tagged but never rated, with their tag rows."""
    per_pair = tags.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("tags"))
    rated = ratings.select("userId", "movieId").distinct()
    return per_pair.join(rated, ["userId", "movieId"], "left_anti")


def rating_checks(ratings: DataFrame) -> DataFrame:
    """Append ``reason``: the first failed check of a row, NULL for a valid row.

    Checks in order: ``missing_id`` (NULL user or film), ``bad_rating`` (not one of 0.5, 1.0,
    ... 5.0), ``bad_timestamp`` (neither a real ``YYYY-MM-DD HH:MM:SS`` time nor epoch seconds).
    """
    value = rating_value("rating")
    return ratings.withColumn(
        "reason",
        F.when(F.col("userId").isNull() | F.col("movieId").isNull(), F.lit("missing_id"))
        .when(~F.coalesce(is_half_star(value), F.lit(False)), F.lit("bad_rating"))
        .when(event_time("timestamp").isNull(), F.lit("bad_timestamp")),
    )


def invalid_rating_rows(ratings: DataFrame) -> DataFrame:
    """Ratings rows that fail validation, with the first reason."""
    return rating_checks(ratings).where(F.col("reason").isNotNull())


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Rows passing validation, typed: ``userId, movieId, rating double, rated_at timestamp``."""
    return (
        rating_checks(ratings)
        .where(F.col("reason").isNull())
        .select(
            "userId",
            "movieId",
            rating_value("rating").alias("rating"),
            event_time("timestamp").alias("rated_at"),
        )
    )


def split_ratings(ratings: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write failing rows to a quarantine table and passing rows, typed, to a clean table.

    The checks are computed once and the checked rows are checkpointed, so both writes read
    the same rows even if an executor is lost in between.
    """
    checkpoint_root(ratings.sparkSession)
    checked = rating_checks(ratings).checkpoint()
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    (
        checked.where(F.col("reason").isNull())
        .select(
            "userId",
            "movieId",
            rating_value("rating").alias("rating"),
            event_time("timestamp").alias("rated_at"),
        )
        .write.mode("overwrite")
        .parquet(clean_path)
    )


def qualifying_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with both ids, a numeric value and a time: ``userId, movieId, rating, rated_at``."""
    return (
        ratings.select(
            "userId",
            "movieId",
            rating_value("rating").alias("rating"),
            event_time("timestamp").alias("rated_at"),
        )
        .where(
            F.col("userId").isNotNull()
            & F.col("movieId").isNotNull()
            & F.col("rating").isNotNull()
            & F.col("rated_at").isNotNull()
        )
    )


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """The latest-timed row per (user, film), the highest value among rows tied on that time.

    ``rows`` has ``userId, movieId, rating, rated_at``. The arg-max is a plain aggregate of a
    (time, value) struct, so it combines map-side and is the same whichever order rows arrive.
    """
    return (
        rows.groupBy("userId", "movieId")
        .agg(F.max(F.struct("rated_at", "rating")).alias("_latest"))
        .select("userId", "movieId", F.col("_latest.rating").alias("rating"), F.col("_latest.rated_at").alias("rated_at"))
    )


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each film, repeats and superseded re-ratings removed."""
    return latest_per_pair(qualifying_ratings(ratings))


def merge_latest(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of qualifying rows into a current-ratings snapshot.

    A key takes the batch's latest row when it is later than its own; new keys are added and
    keys absent from the batch stay. Merging the same batch again changes nothing.
    """
    cols = ["userId", "movieId", "rating", "rated_at"]
    return latest_per_pair(snapshot.select(cols).unionByName(batch.select(cols)))


def rating_baseline(ratings: DataFrame, film_damping: float = 25.0, user_damping: float = 10.0) -> DataFrame:
    """Predict each (user, film) rating as ``mu + b_u + b_m`` with damped offsets.

    Training rows have both ids and a value from 0.5 to 5.0; ``residual`` is the mean value of
    the pair's rows minus the prediction. Film and user offsets are per-key aggregates joined
    back by key, so no group is ever gathered in one place.
    """
    train = (
        ratings.select("userId", "movieId", rating_value("rating").alias("value"))
        .where(F.col("userId").isNotNull() & F.col("movieId").isNotNull() & in_star_range(F.col("value")))
    )
    pairs = train.groupBy("userId", "movieId").agg(
        F.sum("value").alias("pair_sum"), F.count(F.lit(1)).alias("pair_n")
    )
    mu = pairs.agg(F.sum("pair_sum") / F.sum("pair_n")).scalar()
    pairs = pairs.withColumn("mu", mu)
    film = (
        pairs.groupBy("movieId")
        .agg(
            (F.sum(F.col("pair_sum") - F.col("pair_n") * F.col("mu")) / (F.lit(film_damping) + F.sum("pair_n"))).alias(
                "b_m"
            )
        )
    )
    with_film = pairs.join(film, "movieId")
    user = with_film.groupBy("userId").agg(
        (
            F.sum(F.col("pair_sum") - F.col("pair_n") * (F.col("mu") + F.col("b_m")))
            / (F.lit(user_damping) + F.sum("pair_n"))
        ).alias("b_u")
    )
    return (
        with_film.join(user, "userId")
        .select(
            "userId",
            "movieId",
            (F.col("mu") + F.col("b_u") + F.col("b_m")).alias("prediction"),
            (F.col("pair_sum") / F.col("pair_n")).alias("_mean"),
        )
        .select("userId", "movieId", "prediction", (F.col("_mean") - F.col("prediction")).alias("residual"))
    )


# Reference SQL (DuckDB) over the tables registered as views under their own names.

RATINGS_PER_USER_SQL = """
SELECT userId, count(rating) AS count_movies
FROM ratings GROUP BY userId
ORDER BY count_movies DESC, userId ASC NULLS FIRST
"""

BEST_FILMS_SQL = f"""
SELECT movieId, avg({RATING_VALUE}) AS avg_rating, count(rating) AS count_movies
FROM ratings GROUP BY movieId
HAVING avg({RATING_VALUE}) > 4.5
ORDER BY {NUMERIC_MOVIE_ID} DESC NULLS LAST, movieId DESC NULLS LAST
"""

BEST_FILMS_DEDUP_SQL = f"""
WITH t AS (SELECT DISTINCT movieId, userId, {RATING_VALUE} AS v FROM ratings WHERE {RATING_VALUE} IS NOT NULL)
SELECT movieId, avg(v) AS avg_rating, count(*) AS count_movies
FROM t GROUP BY movieId HAVING avg(v) > 4.5
ORDER BY {NUMERIC_MOVIE_ID} DESC NULLS LAST, movieId DESC NULLS LAST
"""

FILM_RATING_SUMMARY_SQL = f"""
WITH s AS (SELECT movieId, avg({RATING_VALUE}) AS m, count(rating) AS c FROM ratings GROUP BY movieId)
SELECT coalesce(s.movieId, mv.movieId) AS movieId, coalesce(s.m, 0.0) AS avg_rating,
       s.c AS count_users, mv.title, mv.genres
FROM s FULL OUTER JOIN movies mv ON s.movieId = mv.movieId
ORDER BY avg_rating DESC, count_users DESC NULLS FIRST, movieId ASC NULLS FIRST
"""

BEST_FILMS_BY_GENRE_SQL = f"""
WITH j AS (SELECT r.movieId, {RATING_VALUE} AS v, r.rating, unnest(string_split(m.genres, '|')) AS genres
           FROM ratings r JOIN movies m ON r.movieId = m.movieId WHERE m.genres IS NOT NULL)
SELECT movieId, genres, avg(v) AS avg_rating, count(rating) AS count_movies
FROM j GROUP BY movieId, genres HAVING avg(v) > 4.5
ORDER BY {NUMERIC_MOVIE_ID} DESC NULLS LAST, movieId DESC NULLS LAST
"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS ratings, count(DISTINCT userId) AS users
FROM ratings r WHERE movieId IS NULL OR movieId NOT IN (SELECT movieId FROM movies)
GROUP BY movieId
"""

UNRATED_FILMS_SQL = f"""
SELECT movieId, title, genres FROM movies
WHERE movieId NOT IN (SELECT movieId FROM ratings WHERE {RATING_VALUE} IS NOT NULL AND movieId IS NOT NULL)
"""

RATING_VALUE_HISTOGRAM_SQL = f"""
SELECT {RATING_VALUE} AS rating, count(*) AS rows FROM ratings
GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

TAGS_WITHOUT_RATING_SQL = """
SELECT t.userId, t.movieId, count(*) AS tags FROM tags t
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.userId = t.userId AND r.movieId = t.movieId)
GROUP BY t.userId, t.movieId
"""

GENRE_RATING_SUMMARY_SQL = f"""
WITH g AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
     r AS (SELECT userId, movieId, {RATING_VALUE} AS v FROM ratings)
SELECT genre, count(*) AS ratings, count(DISTINCT r.userId) AS users,
       count(DISTINCT r.movieId) AS films, avg(v) AS avg_rating
FROM r JOIN g ON r.movieId = g.movieId WHERE v IS NOT NULL GROUP BY genre
"""

TOP_FILMS_PER_GENRE_SQL = f"""
WITH s AS (SELECT movieId, count(*) AS ratings, avg(v) AS avg_rating
           FROM (SELECT movieId, {RATING_VALUE} AS v FROM ratings) WHERE v IS NOT NULL
           GROUP BY movieId HAVING count(*) >= 50),
     g AS (SELECT DISTINCT movieId, title, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
     k AS (SELECT genre, s.movieId, title, avg_rating, ratings,
                  row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, ratings DESC,
                                     TRY_CAST(s.movieId AS DECIMAL(38,0)), s.movieId) AS rank
           FROM s JOIN g ON s.movieId = g.movieId)
SELECT genre, CAST(rank AS INTEGER) AS rank, movieId, title, avg_rating, ratings FROM k WHERE rank <= 10
"""
