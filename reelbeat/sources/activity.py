"""The wide activity table: ratings and tags joined per (user, film), then the film catalogue.

The export is a header-less CSV folder of 8 text columns. Loading it back parses real CSV
quoting (commas and semicolons inside values survive) and types the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbeat.functions import genre_list, rating_value, title_year
from reelbeat.schemas import ACTIVITY
from reelbeat.sources.formats import read_csv, write_csv

ACTIVITY_COLUMNS = [f.name for f in ACTIVITY.fields]


def build_activity(ratings: DataFrame, tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Full outer join of ratings and tags on (userId, movieId), then of the catalogue.

    A rating repeats once per tag of its pair; a rating with no tag, a tag with no rating and
    a film with neither each give one row with the missing side NULL. NULL keys match nothing.

    The catalogue side is joined as a left join plus the films with no activity, instead of a
    full outer join: a left join lets adaptive execution split a very popular film's rows over
    several tasks (it cannot for a full outer join), and the catalogue can be broadcast when
    it turns out small.
    """
    r = ratings.select(
        F.col("userId").alias("r_user"),
        F.col("movieId").alias("r_movie"),
        "rating",
        F.col("timestamp").alias("timestampRating"),
    )
    t = tags.select(
        F.col("userId").alias("t_user"),
        F.col("movieId").alias("t_movie"),
        "tag",
        F.col("timestamp").alias("timestampTag"),
    )
    pairs = r.join(
        t, (F.col("r_user") == F.col("t_user")) & (F.col("r_movie") == F.col("t_movie")), "full"
    ).select(
        F.coalesce("r_user", "t_user").alias("userId"),
        F.coalesce("r_movie", "t_movie").alias("movieId"),
        "rating",
        "timestampRating",
        "tag",
        "timestampTag",
    )
    catalogue = movies.select("movieId", "title", "genres")
    with_films = pairs.join(catalogue, "movieId", "left")
    active_ids = ratings.select("movieId").unionByName(tags.select("movieId")).distinct()
    idle_films = catalogue.join(active_ids, "movieId", "left_anti")
    idle_rows = idle_films.select(
        F.lit(None).cast("string").alias("userId"),
        "movieId",
        "title",
        "genres",
        *[F.lit(None).cast("string").alias(c) for c in ("rating", "timestampRating", "tag", "timestampTag")],
    )
    return with_films.select(*ACTIVITY_COLUMNS).unionByName(idle_rows.select(*ACTIVITY_COLUMNS))


def export_activity(activity: DataFrame, path: str) -> None:
    """Write the 8 activity columns as a header-less CSV folder, replacing earlier output."""
    write_csv(activity.select(*ACTIVITY_COLUMNS), path, header=False)


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """The exported activity CSV read back with its 8-column text schema."""
    return read_csv(spark, path, ACTIVITY, header=False, multi_line=True)


def type_activity(activity: DataFrame) -> DataFrame:
    """Typed activity records: adds ``year``, splits ``genres``, reads ``rating`` as a number.

    ``year`` is '' when the title has no final ``(dddd)`` or is NULL; ``rating`` is NULL when
    its text is not a finite number.
    """
    return activity.select(
        "userId",
        "movieId",
        "title",
        F.coalesce(title_year("title"), F.lit("")).alias("year"),
        genre_list("genres").alias("genres"),
        rating_value("rating").alias("rating"),
        "timestampRating",
        "tag",
        "timestampTag",
    )


def load_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read an activity export and type it; no row is dropped."""
    return type_activity(read_activity(spark, path))
