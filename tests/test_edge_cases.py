"""Cases with hand-worked answers that once went wrong: odd track lines, tied times, constant columns.

All input rows are made up for the tests.
"""

from __future__ import annotations

import glob
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from reelbeat.functions.values import event_time
from reelbeat.operators import catalogue, graph, sessions, tracks
from reelbeat.plans import reports
from reelbeat.schemas import TRACK_COLUMNS
from reelbeat.sources import activity, track_lines

GOOD = ["0.1", "['A']", "0.5", "1000", "0.4", "0", "id1", "0", "5", "0.1", "-5.0", "1", "Name", "50", "2001", "0.05", "120.0", "0.9", "2001"]


def line(**changed: str) -> str:
    return ",".join(changed.get(c, v) for c, v in zip(TRACK_COLUMNS, GOOD, strict=True))


@pytest.mark.parametrize(
    ("text", "status"),
    [
        (line(acousticness=""), "loaded"),
        (line(acousticness="", artists=""), "loaded"),
        (line(name='"' + "long, " * 20_000 + '"'), "loaded"),
        (line() + "\r", "loaded"),
        (line(popularity="+5"), "bad_value"),
        (line(popularity="-5"), "loaded"),
        (",".join(TRACK_COLUMNS), "header"),
        (",".join(TRACK_COLUMNS[:7]), "header"),
        (line() + ",,", "field_count"),
        ("", "field_count"),
    ],
)
def test_track_line_status(spark, text, status):
    lines = spark.createDataFrame([(1, text)], "line_no long, line string")
    assert track_lines.parse_track_lines(lines).first()["status"] == status


def test_empty_first_field_keeps_the_second(spark):
    lines = spark.createDataFrame([(1, line(acousticness=""))], "line_no long, line string")
    row = track_lines.load_tracks(lines).first()
    assert (row["acousticness"], row["artists"], row["year"]) == (None, "['A']", "2001")


def test_only_one_carriage_return_is_ignored(spark):
    lines = spark.createDataFrame([(1, line() + "\r\r")], "line_no long, line string")
    assert track_lines.load_tracks(lines).first()["year"] == "2001\r"


def test_all_digits_are_epoch_seconds(spark):
    texts = ["0001100099243", "1100099243", "99999999999999999999999", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    assert [r[0] for r in df.select(F.unix_seconds(event_time())).collect()] == [1100099243, 1100099243, None, None]


def test_sessions_with_tied_times(spark):
    rows = [("u", str(i), "5", f"2001-01-01 {hour}:00:00") for i in range(40) for hour in ("10", "12")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "userId string, movieId string, rating string, timestamp string")
    found = sessions.rating_sessions(df).select(F.unix_seconds("session_start"), F.unix_seconds("session_end"), "ratings").collect()
    at = [int(datetime(2001, 1, 1, h, tzinfo=timezone.utc).timestamp()) for h in (10, 12)]
    assert sorted(map(tuple, found)) == [(at[0], at[0], 40), (at[1], at[1], 40)]


def test_correlations_of_constant_and_null_columns(spark):
    rows = [(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, 6.0, 7.0), (None, 9.0, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = {r["data"]: r for r in tracks.correlation_matrix(df, ["a", "b", "c"], nulls="pairwise").collect()}
    assert out["a"]["b"] == pytest.approx(1.0) and out["b"]["a"] == out["a"]["b"]
    assert out["a"]["c"] is None and out["c"]["c"] is None and out["a"]["a"] == 1.0


def test_correlation_by_decade_with_a_constant_feature(spark):
    rows = [(str(i), "1991", float(i), float(-2 * i), 0.5, float(i)) for i in range(4)] + [("n", "1991", None, 5.0, 0.5, None)]
    df = spark.createDataFrame(rows, "id string, year string, energy double, loudness double, danceability double, valence double")
    row = tracks.feature_correlation_by_decade(df).first()
    assert row["energy_loudness"] == pytest.approx(-1.0) and row["danceability_valence"] is None


def test_components_of_a_long_chain_in_random_order(spark):
    names = list(range(3000))
    random.Random(5).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:], strict=False)), "src long, dst long")
    nodes = spark.range(3001).withColumnRenamed("id", "node")
    found = {r["component"]: r["n"] for r in graph.connected_components(nodes, edges).groupBy("component").agg(F.count("*").alias("n")).collect()}
    assert found == {0: 3000, 3000: 1}


def test_genre_matrix_without_a_genre_limit(spark):
    films = spark.createDataFrame([("1", "|".join(f"g{i}" for i in range(10_500))), ("2", "g1|g1"), ("3", None)], "movieId string, genres string")
    matrix = catalogue.genre_matrix(films)
    assert matrix.count() == 21_000
    assert matrix.where("count = 2").collect()[0]["genre"] == "g1"


def test_wide_genre_matrix(spark):
    films = spark.createDataFrame([("1", "a|b"), ("2", "b|b")], "movieId string, genres string")
    assert sorted(map(tuple, catalogue.genre_matrix_wide(films).collect())) == [("1", 1, 1), ("2", 0, 2)]


def test_activity_keeps_line_breaks_and_joins_once(spark, tmp_path):
    ratings = spark.createDataFrame([("1", "10", "4", "t")], "userId string, movieId string, rating string, timestamp string")
    tagged = spark.createDataFrame([("1", "10", "two\nlines", "t"), ("2", "11", "x", "t")], "userId string, movieId string, tag string, timestamp string")
    films = spark.createDataFrame([("10", "A", "g"), ("12", "B", "g")], "movieId string, title string, genres string")
    built = activity.build_activity(ratings, tagged, films)
    assert built._jdf.queryExecution().optimizedPlan().toString().count("Join FullOuter") == 1
    activity.export_activity(built, str(tmp_path / "a"))
    again = activity.read_activity(spark, str(tmp_path / "a"))
    rows = [sorted(tuple(v or "" for v in r) for r in df.collect()) for df in (again, built)]
    assert rows[0] == rows[1]


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_reports_write_what_they_name(spark, sf001, tmp_path, name):
    summary = reports.REPORTS[name](spark, sf001, str(tmp_path / name))
    paths = [v for v in summary.values() if isinstance(v, str)]
    assert paths and all(glob.glob(f"{p}/part-*") or glob.glob(f"{p}/*/part-*") for p in paths)
    if name == "ingest_raw_tracks":
        assert summary["loaded"] == spark.read.parquet(summary["tracks"]).count()
        assert summary["rejected"] == spark.read.parquet(summary["quarantine"]).count()


def test_artist_years(spark):
    rows = [("a", "['X', 'X', \"Y's\"]", "2001", 10), ("a", "['X', 'X', \"Y's\"]", "2001", 10), ("b", "['X']", "2001", None), ("c", "['X']", "n/a", 5), ("d", "[]", "2001", 5)]
    df = spark.createDataFrame(rows, "id string, artists string, year string, popularity int")
    found = tracks.artist_yearly_popularity(df).collect()
    assert sorted(map(tuple, found)) == [("X", 2001, 2, 10.0), ("Y's", 2001, 1, 10.0)]
