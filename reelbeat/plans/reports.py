"""End-to-end reports, each usable as a query and as a standalone job.

A report's query form takes ``(spark, data_dir)`` and returns its main DataFrame. Its job form
(``run_*``) reads an input folder of stored tables and writes every output of the report under
an output folder. Run a job from the command line with::

    python -m reelbeat.plans.reports <report> --input DATA_DIR --output OUT_DIR

where ``<report>`` is one of the names in :data:`REPORTS`.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbeat import schemas, tables
from reelbeat.operators import audience, catalogue, ratings, recommend, tags, tracks
from reelbeat.session import build_session, checkpoint_root, work_dir
from reelbeat.sources import activity, formats, track_lines


# ---------------------------------------------------------------- activity export and reload


def _export(spark: SparkSession, data_dir: str, path: str) -> None:
    wide = activity.build_activity(
        tables.ratings(spark, data_dir), tables.tags(spark, data_dir), tables.movies(spark, data_dir)
    )
    activity.export_activity(wide, path)


def export_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity table, exported as header-less CSV and read back as text."""
    path = work_dir(spark, "export_activity")
    _export(spark, data_dir, path)
    return activity.read_activity(spark, path)


def load_activity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity records loaded from a fresh export of the tables."""
    path = work_dir(spark, "load_activity_export")
    _export(spark, data_dir, path)
    return activity.load_activity(spark, path)


def activity_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(film, genre) pairs averaging above 4.5 in the exported activity, tag fan-out undone."""
    return ratings.best_films_by_genre_dedup(load_activity_export(spark, data_dir))


def run_activity_genre_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    _export(spark, data_dir, f"{out_dir}/activity")
    report = ratings.best_films_by_genre_dedup(activity.load_activity(spark, f"{out_dir}/activity"))
    formats.write_parquet(report, f"{out_dir}/best_films_by_genre")
    return {"best_films_by_genre": f"{out_dir}/best_films_by_genre"}


# ---------------------------------------------------------------- catalogue report


def _text_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    movies = spark.read.schema(schemas.MOVIES).parquet(tables.table_path(data_dir, "movies"))
    rated = spark.read.schema(schemas.RATINGS).parquet(tables.table_path(data_dir, "ratings"))
    return movies, rated


def film_catalogue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(film, genre) pairs of catalogued films whose ratings average above 4.5."""
    movies, rated = _text_tables(spark, data_dir)
    return ratings.best_films_by_genre(rated, movies)


def run_film_catalogue_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    movies, rated = _text_tables(spark, data_dir)
    films = catalogue.count_films(movies).first()["count_movies"]
    formats.write_parquet(ratings.best_films_by_genre(rated, movies), f"{out_dir}/best_films_by_genre")
    return {"catalogue_films": films, "best_films_by_genre": f"{out_dir}/best_films_by_genre"}


# ---------------------------------------------------------------- favourites recommender


def favourites_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film scored against the favourites, with title, genres and mean rating."""
    return recommend.recommend(
        tables.favourites(spark, data_dir), tables.movies(spark, data_dir), tables.ratings(spark, data_dir)
    )


def run_favourites_recommendation(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Recommender with its side reports: resolved favourites, genre matrix, taste profile,
    ratings per user, film rating summary, film tag sets and the activity export."""
    movies = tables.movies(spark, data_dir)
    rated = tables.ratings(spark, data_dir)
    tagged = tables.tags(spark, data_dir)
    favs = tables.favourites(spark, data_dir)
    outputs = {
        "favourites": recommend.resolve_favourites(favs, movies),
        "genre_matrix": catalogue.genre_matrix(movies),
        "taste_profile": recommend.taste_profile(favs, movies),
        "recommendations": recommend.recommend(favs, movies, rated),
        "ratings_per_user": ratings.ratings_per_user(rated),
        "film_rating_summary": ratings.film_rating_summary(rated, movies),
        "film_tag_sets": tags.film_tag_sets(tagged, movies),
    }
    written = {}
    for name, df in outputs.items():
        formats.write_parquet(df, f"{out_dir}/{name}")
        written[name] = f"{out_dir}/{name}"
    activity.export_activity(activity.build_activity(rated, tagged, movies), f"{out_dir}/activity")
    written["activity"] = f"{out_dir}/activity"
    return written


# ---------------------------------------------------------------- track reports


def track_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows among each artists value's five most danceable, with the high-valence flag."""
    return tracks.track_feature_flags(tables.tracks(spark, data_dir))


def run_track_feature_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    rows = tables.tracks(spark, data_dir)
    outputs = {
        "danceable_flags": tracks.track_feature_flags(rows),
        "yearly_energy_stats": tracks.yearly_energy_stats(rows),
        "audio_correlation_matrix": tracks.correlation_matrix(rows),
        "high_valence_tracks": tracks.high_valence_tracks(rows),
        "top_artists_by_popularity": tracks.top_artists_by_popularity(rows),
    }
    for name, df in outputs.items():
        formats.write_parquet(df, f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in outputs}


def _lines_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_lines.load_tracks(tables.track_lines(spark, data_dir))


def track_lines_artist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Danceable artists among the tracks loaded from the raw delivered lines."""
    return tracks.danceable_artists(_lines_tracks(spark, data_dir))


def run_track_lines_artist_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    lines = tables.track_lines(spark, data_dir)
    cleaned = track_lines.clean_track_lines(lines)
    track_lines.write_clean_lines(cleaned, f"{out_dir}/clean_lines")
    counts = track_lines.ingest_track_lines(lines, f"{out_dir}/tracks", f"{out_dir}/rejected")
    loaded = formats.read_parquet(spark, f"{out_dir}/tracks")
    outputs = {
        "danceable_artists": tracks.danceable_artists(loaded),
        "tracks_per_year": tracks.tracks_per_year(loaded),
        "top_tracks_per_year": tracks.top_tracks_per_year(loaded),
        "tracks_by_vowel_initial": tracks.tracks_by_vowel_initial(loaded),
    }
    for name, df in outputs.items():
        formats.write_parquet(df, f"{out_dir}/{name}")
    return {**counts, **{name: f"{out_dir}/{name}" for name in outputs}}


# ---------------------------------------------------------------- raw track line jobs


def ingest_raw_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines loaded into a typed Parquet track table (rejects quarantined); read back."""
    root = work_dir(spark, "ingest_raw_tracks")
    track_lines.ingest_track_lines(tables.track_lines(spark, data_dir), f"{root}/tracks", f"{root}/rejected")
    return formats.read_parquet(spark, f"{root}/tracks")


def run_ingest_raw_tracks(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    counts = track_lines.ingest_track_lines(
        tables.track_lines(spark, data_dir), f"{out_dir}/tracks", f"{out_dir}/rejected"
    )
    return {**counts, "tracks": f"{out_dir}/tracks", "quarantine": f"{out_dir}/rejected"}


def run_clean_track_lines(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    checkpoint_root(spark)
    cleaned = track_lines.clean_track_lines(tables.track_lines(spark, data_dir)).checkpoint()
    track_lines.write_clean_lines(cleaned, f"{out_dir}/clean_lines")
    invalid = cleaned.where(~F.col("is_valid")).select("line_no", "raw_line")
    formats.write_parquet(invalid, f"{out_dir}/invalid_lines")
    return {"invalid_lines": invalid.count(), "clean_lines": f"{out_dir}/clean_lines"}


def run_export_activity(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    _export(spark, data_dir, f"{out_dir}/activity")
    return {"activity": f"{out_dir}/activity"}


def taste_profile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, how well earlier ratings predict later preferences; written with the overall accuracy."""
    root = work_dir(spark, "taste_profile_backtest")
    run_taste_profile_backtest(spark, data_dir, root)
    return formats.read_parquet(spark, f"{root}/users")


def run_taste_profile_backtest(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    users = audience.taste_profile_backtest(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))
    formats.write_parquet(users, f"{out_dir}/users")
    overall = audience.overall_accuracy(formats.read_parquet(spark, f"{out_dir}/users"))
    formats.write_json(overall, f"{out_dir}/overall")
    return {**overall.first().asDict(), "users": f"{out_dir}/users"}


REPORTS = {
    "activity_genre_report": run_activity_genre_report,
    "clean_track_lines": run_clean_track_lines,
    "export_activity": run_export_activity,
    "favourites_recommendation": run_favourites_recommendation,
    "film_catalogue_report": run_film_catalogue_report,
    "ingest_raw_tracks": run_ingest_raw_tracks,
    "taste_profile_backtest": run_taste_profile_backtest,
    "track_feature_report": run_track_feature_report,
    "track_lines_artist_report": run_track_lines_artist_report,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one report over a folder of stored tables.")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("--input", required=True, help="folder holding the stored tables")
    parser.add_argument("--output", required=True, help="folder to write the report's outputs")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"reelbeat-{args.report}")
    summary = REPORTS[args.report](spark, args.input, args.output.rstrip("/"))
    print(json.dumps(summary, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
