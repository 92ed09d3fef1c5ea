"""Film catalogue operators: title and genre rules, per-year counts, genre matrix and pairs.

All take and return DataFrames and work with ``DataFrame.transform``. None collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbeat.functions import distinct_genres, genre_list, numeric_id, strip_title, title_year
from reelbeat.functions.sql_text import TITLE_YEAR


def extract_year(movies: DataFrame) -> DataFrame:
    """Append ``year``: the four digits of a final ``(dddd)`` in the title ('' without one)."""
    return movies.withColumn("year", title_year("title"))


def strip_title_year(movies: DataFrame) -> DataFrame:
    """Cut each title at its first ``(`` and trim it, dropping year and alternative titles."""
    return movies.withColumn("title", strip_title("title"))


def split_genres(movies: DataFrame) -> DataFrame:
    """Replace the pipe-separated ``genres`` text with an array, in place."""
    return movies.withColumn("genres", genre_list("genres"))


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per film and listed genre; a genre listed twice gives two rows."""
    return movies.withColumn("genres", F.explode(genre_list("genres")))


def genre_matrix(movies: DataFrame, genres: list[str] | None = None) -> DataFrame:
    """The film-by-genre count matrix in long form: ``movieId, genre, count``.

    One row per film with non-NULL genres and per genre of the vocabulary; ``count`` is how
    often the genre is listed for the film (0 when absent, 2 when listed twice). The
    vocabulary is found from the catalogue unless given.
    """
    listed = genre_list("genres")
    if genres is None:
        found = movies.select(F.explode(listed).alias("genre")).agg(F.array_sort(F.collect_set("genre")))
        vocabulary = found.scalar()
    else:
        vocabulary = F.array(*[F.lit(g) for g in sorted(set(genres))])
    return (
        movies.where(F.col("genres").isNotNull())
        .select("movieId", listed.alias("_listed"))
        .select("movieId", "_listed", F.explode(vocabulary).alias("genre"))
        .select(
            "movieId",
            "genre",
            F.size(F.filter("_listed", lambda x: x == F.col("genre"))).cast("long").alias("count"),
        )
    )


def genre_matrix_wide(movies: DataFrame, genres: list[str] | None = None) -> DataFrame:
    """The same matrix with one count column per genre, in sorted order, zero-filled."""
    return (
        movies.where(F.col("genres").isNotNull())
        .select("movieId", F.explode(genre_list("genres")).alias("genre"))
        .groupBy("movieId")
        .pivot("genre", sorted(set(genres)) if genres is not None else None)
        .count()
        .fillna(0)
    )


def genre_counts(movies: DataFrame) -> DataFrame:
    """Sparse form of the matrix: ``movieId, genre, count`` for listed genres only."""
    return (
        movies.where(F.col("genres").isNotNull())
        .select("movieId", F.explode(genre_list("genres")).alias("genre"))
        .groupBy("movieId", "genre")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def film_ids(*tables: DataFrame) -> DataFrame:
    """The distinct ``movieId`` values of several tables together; NULL is one value."""
    ids = None
    for t in tables:
        part = t.select("movieId")
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def count_films(*tables: DataFrame) -> DataFrame:
    """One row: the number of distinct ``movieId`` values across the tables, NULL counting once."""
    return film_ids(*tables).agg(F.count(F.lit(1)).alias("count_movies"))


def films_per_year(movies: DataFrame) -> DataFrame:
    """Catalogue rows per title year, year descending as text ('' after years, NULL last)."""
    return (
        movies.select(title_year("title").alias("year"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("year").desc_nulls_last())
    )


def distinct_films_per_year(movies: DataFrame, *activity: DataFrame) -> DataFrame:
    """Distinct films per title year over the catalogue and activity tables.

    A film missing from the catalogue, or with no year in its title, falls under ''.
    """
    ids = film_ids(movies, *activity)
    years = movies.select("movieId", title_year("title").alias("year"))
    return (
        ids.join(years, "movieId", "left")
        .select(F.coalesce("year", F.lit("")).alias("year"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("year").desc())
    )


def _pairs(arr):
    """Every (smaller, larger) pair of a sorted array of distinct values."""
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")),
            ),
        )
    )


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """For each pair of genres listed together, the number of films listing both.

    Pairs are formed inside each film's own (bounded) genre list, so no join is needed and the
    aggregation combines map-side before the shuffle.
    """
    sorted_genres = F.array_sort(distinct_genres("genres"))
    return (
        movies.where(F.col("genres").isNotNull())
        .select(F.explode(_pairs(sorted_genres)).alias("p"))
        .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("films"))
    )


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Titles held by two or more films, with their ids in ascending numeric order."""
    keyed = F.struct(numeric_id("movieId").alias("n"), F.col("movieId").alias("id"))
    return (
        movies.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("films"), F.sort_array(F.collect_list(keyed)).alias("_ids"))
        .where(F.col("films") >= 2)
        .select("title", "films", F.transform("_ids", lambda s: s["id"]).alias("movie_ids"))
    )


# Reference SQL (DuckDB) over the tables registered as views under their own names.

EXTRACT_TITLE_YEAR_SQL = f"SELECT movieId, title, genres, {TITLE_YEAR} AS year FROM movies"

STRIP_TITLE_YEAR_SQL = """
SELECT movieId, trim(split_part(title, '(', 1), ' ') AS title, genres FROM movies
"""

EXPLODE_GENRES_SQL = """
SELECT movieId, title, unnest(string_split(genres, '|')) AS genres FROM movies WHERE genres IS NOT NULL
"""

COUNT_FILMS_SQL = """
SELECT count(*) AS count_movies FROM (
  SELECT movieId FROM movies UNION SELECT movieId FROM ratings UNION SELECT movieId FROM tags)
"""

FILMS_PER_YEAR_SQL = f"""
SELECT {TITLE_YEAR} AS year, count(*) AS count FROM movies GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""

DISTINCT_FILMS_PER_YEAR_SQL = f"""
WITH ids AS (SELECT movieId FROM movies UNION SELECT movieId FROM ratings UNION SELECT movieId FROM tags)
SELECT coalesce({TITLE_YEAR.replace('title', 'm.title')}, '') AS year, count(*) AS count
FROM ids LEFT JOIN movies m ON ids.movieId = m.movieId GROUP BY 1 ORDER BY 1 DESC
"""

GENRE_COOCCURRENCE_SQL = """
WITH g AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS films
FROM g a JOIN g b ON a.movieId = b.movieId AND a.genre < b.genre
GROUP BY 1, 2
"""

GENRE_MATRIX_SQL = """
WITH g AS (SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
     f AS (SELECT movieId, string_split(genres, '|') AS listed FROM movies WHERE genres IS NOT NULL)
SELECT movieId, genre, CAST(len(list_filter(listed, lambda x: x = genre)) AS BIGINT) AS count
FROM f, g
"""
