"""Content-based recommendation from genre profiles.

Let ``c(m, g)`` count genre ``g`` in film ``m``'s genre list and ``r(f)`` be the rating of a
resolved favourite ``f``::

    weight(g) = sum_f r(f) * c(f, g)      total = sum_f r(f)
    score(m)  = sum_g c(m, g) * weight(g) / total

Everything is computed in long form (one row per film and listed genre), so no pivot and no
genre-named columns are needed. The favourites profile has one weight per genre of the
favourite films, a size fixed by the favourites list, so it is applied to every film as a
small map inside a scalar subquery instead of a join on the low-cardinality genre key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeat.functions import distinct_genres, genre_list, in_star_range, rating_value
from reelbeat.functions.sql_text import RATING_VALUE


def resolve_favourites(favourites: DataFrame, movies: DataFrame) -> DataFrame:
    """Film ids of favourite titles by exact title: ``title, rating, movieId``.

    Unknown titles drop and a title held by several films gives one row each.
    """
    return (
        movies.select("title", "movieId")
        .join(favourites.select("title", "rating"), "title")
        .select("title", "rating", "movieId")
    )


def _favourite_films(favourites: DataFrame, movies: DataFrame) -> DataFrame:
    """Resolved favourites whose film has genres: ``movieId, rating, genres``."""
    return (
        resolve_favourites(favourites, movies)
        .join(movies.select("movieId", "genres"), "movieId")
        .where(F.col("genres").isNotNull())
    )


def favourite_weights(favourites: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, weight`` for the genres of the favourite films (weight = sum of r(f) c(f, g))."""
    return (
        _favourite_films(favourites, movies)
        .select("rating", F.explode(genre_list("genres")).alias("genre"))
        .groupBy("genre")
        .agg(F.sum("rating").alias("weight"))
    )


def favourite_total(favourites: DataFrame, movies: DataFrame):
    """Scalar column: the sum of ratings of matched favourites whose film has genres."""
    return _favourite_films(favourites, movies).agg(F.sum("rating")).scalar()


def taste_profile(favourites: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per catalogue genre: ``genre, weight`` (0 when no favourite has it), ``total``."""
    genres = (
        movies.where(F.col("genres").isNotNull())
        .select(F.explode(distinct_genres("genres")).alias("genre"))
        .distinct()
    )
    weights = favourite_weights(favourites, movies)
    return genres.join(weights, "genre", "left").select(
        "genre",
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        favourite_total(favourites, movies).cast("double").alias("total"),
    )


def taste_profile_wide(favourites: DataFrame, movies: DataFrame, genres: list[str]) -> DataFrame:
    """The profile as one row: a weight column per genre, then ``rating`` holding the total."""
    long = taste_profile(favourites, movies)
    wide = long.groupBy().pivot("genre", sorted(genres)).agg(F.first("weight")).fillna(0.0)
    return wide.withColumn("rating", favourite_total(favourites, movies).cast("double"))


def score_films(favourites: DataFrame, movies: DataFrame) -> DataFrame:
    """``movieId, title, genres, recommendation`` for every film with genres.

    ``recommendation`` is NULL when no favourite matched or their ratings sum to 0.
    """
    weights = favourite_weights(favourites, movies).agg(
        F.map_from_entries(F.collect_list(F.struct("genre", "weight")))
    ).scalar()
    total = favourite_total(favourites, movies)
    films = movies.where(F.col("genres").isNotNull()).select(
        "movieId", "title", "genres", weights.alias("_weights"), total.alias("_total")
    )
    raw = F.aggregate(
        genre_list("genres"),
        F.lit(0.0),
        lambda acc, g: acc + F.coalesce(F.element_at(F.col("_weights"), g), F.lit(0.0)),
    )
    return films.select(
        "movieId",
        "title",
        "genres",
        F.when(F.col("_total") != 0, raw / F.col("_total")).alias("recommendation"),
    )


def recommend(
    favourites: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    scored_only: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Score every film against the favourites and list it with its mean rating.

    Output ``recommendation, title, genres, avg_rating`` ordered by recommendation (NULL
    first), mean rating, then film id. Films rated but without genres (or missing from the
    catalogue) appear with NULL recommendation, title and genres unless ``scored_only``.
    """
    means = (
        ratings.select("movieId", rating_value("rating").alias("value"))
        .groupBy("movieId")
        .agg(F.avg("value").alias("_mean"))
    )
    scored = score_films(favourites, movies)
    how = "left" if scored_only else "full"
    joined = scored.join(means, "movieId", how).select(
        "movieId",
        "recommendation",
        "title",
        "genres",
        F.coalesce("_mean", F.lit(0.0)).alias("avg_rating"),
    )
    ordered = joined.orderBy(
        F.col("recommendation").desc_nulls_first(),
        F.col("avg_rating").desc(),
        F.col("movieId").asc_nulls_first(),
    )
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select("recommendation", "title", "genres", "avg_rating")


def with_total(genres: str) -> F.Column:
    """A genre list with a NULL at its end, under which sums per genre also give the sum over all films."""
    return F.concat(genres, F.array(F.lit(None).cast("string")))


def user_taste_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every user's genre profile from their own ratings: ``userId, genre, weight`` (> 0).

    Used rows have a user, a value from 0.5 to 5.0 and a catalogued film with genres;
    weight(u, g) = sum of value * c(m, g) / sum of value over the user's used rows. Each row is
    counted once for every listed genre and once, without a genre, for the user's total.
    """
    genres = movies.where(F.col("genres").isNotNull()).select("movieId", genre_list("genres").alias("genres"))
    used = (
        ratings.select("userId", "movieId", rating_value("rating").alias("value"))
        .where(F.col("userId").isNotNull() & in_star_range(F.col("value")))
        .join(genres, "movieId")
    )
    sums = (
        used.select("userId", "value", F.explode(with_total("genres")).alias("genre"))
        .groupBy("userId", "genre")
        .agg(F.sum("value").alias("w"))
    )
    total = F.max(F.when(F.col("genre").isNull(), F.col("w"))).over(Window.partitionBy("userId"))
    return (
        sums.select("userId", "genre", (F.col("w") / total).alias("weight"))
        .where(F.col("genre").isNotNull() & (F.col("weight") > 0))
    )


# Reference SQL (DuckDB) over the tables registered as views under their own names.

RESOLVE_FAVOURITES_SQL = """
SELECT f.title, f.rating, m.movieId FROM favourites f JOIN movies m ON f.title = m.title
"""

TASTE_PROFILE_SQL = """
WITH fav AS (SELECT f.rating, m.genres FROM favourites f JOIN movies m ON f.title = m.title
             WHERE m.genres IS NOT NULL),
     w AS (SELECT genre, sum(rating) AS weight FROM (SELECT rating, unnest(string_split(genres, '|')) AS genre FROM fav)
           GROUP BY genre),
     g AS (SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT g.genre, coalesce(w.weight, 0.0) AS weight, (SELECT CAST(sum(rating) AS DOUBLE) FROM fav) AS total
FROM g LEFT JOIN w ON g.genre = w.genre
"""

FAVOURITES_RECOMMENDATION_SQL = f"""
WITH fav AS (SELECT f.rating, m.genres FROM favourites f JOIN movies m ON f.title = m.title
             WHERE m.genres IS NOT NULL),
     w AS (SELECT genre, sum(rating) AS weight FROM (SELECT rating, unnest(string_split(genres, '|')) AS genre FROM fav)
           GROUP BY genre),
     tot AS (SELECT sum(rating) AS total FROM fav),
     fg AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
     sc AS (SELECT fg.movieId, sum(coalesce(w.weight, 0.0)) AS raw FROM fg LEFT JOIN w ON fg.genre = w.genre GROUP BY fg.movieId),
     rec AS (SELECT m.movieId, m.title, m.genres,
                    CASE WHEN tot.total <> 0 THEN sc.raw / tot.total END AS recommendation
             FROM movies m JOIN sc ON m.movieId = sc.movieId, tot),
     mean AS (SELECT movieId, avg({RATING_VALUE}) AS m FROM ratings GROUP BY movieId)
SELECT rec.recommendation, rec.title, rec.genres, coalesce(mean.m, 0.0) AS avg_rating
FROM rec FULL OUTER JOIN mean ON rec.movieId = mean.movieId
ORDER BY recommendation DESC NULLS FIRST, avg_rating DESC, coalesce(rec.movieId, mean.movieId) ASC NULLS FIRST
"""
