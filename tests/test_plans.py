"""Physical plans: no Python evaluation in the hot path, pruned scans, map-side top-n."""

from __future__ import annotations

from reelbeat.plans import films, reports
from reelbeat.plans import tracks as track_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_reports_stay_in_the_jvm_and_prune_columns(spark, sf001):
    for job in (films.best_films, films.film_rating_summary, reports.film_catalogue_report, films.genre_rating_summary):
        plan = _plan(job(spark, sf001))
        assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan
        assert "timestamp:string" not in plan.split("FileScan parquet")[1].split("ReadSchema")[1].split("\n")[0]


def test_top_tracks_per_year_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(track_jobs.top_tracks_per_year(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_correlation_matrix_scans_tracks_once(spark, sf001):
    plan = _plan(track_jobs.audio_correlation_matrix(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_film_ratings_are_aggregated_before_the_catalogue_join(spark, sf001):
    plan = _plan(reports.film_catalogue_report(spark, sf001))
    join_at = plan.find("Join")
    assert "HashAggregate" in plan[join_at:], "ratings should reach the join already aggregated"
