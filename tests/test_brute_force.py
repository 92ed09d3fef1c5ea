"""Queries without reference SQL, checked against plain Python over the odd-rows tables."""

from __future__ import annotations

import csv
import math
from collections import defaultdict

import duckdb
import numpy as np

from reelbeat.plans import films
from reelbeat.plans import tracks as track_jobs


def _df(path: str, sql: str):
    return duckdb.sql(sql.replace("FROM T", f"FROM read_parquet('{path}')", 1)).df()


def test_sessions_match_sequential_scan(spark, odd):
    got = sorted(
        (r.userId, r.session_start.isoformat(), r.session_end.isoformat(), r.ratings, r.films)
        for r in films.user_rating_sessions(spark, odd).collect()
    )
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/ratings.parquet").select(
        "userId", "movieId", __import__("reelbeat.functions", fromlist=["event_time"]).event_time("timestamp").alias("t")
    ).where("userId IS NOT NULL AND t IS NOT NULL").collect()]
    by_user = defaultdict(list)
    for u, m, t in rows:
        by_user[u].append((t, m))
    want = []
    for u, items in by_user.items():
        items.sort(key=lambda x: x[0])
        start = prev = None
        movies, count = set(), 0
        for t, m in items:
            if prev is not None and (t - prev).total_seconds() > 1800:
                want.append((u, start.isoformat(), prev.isoformat(), count, len(movies)))
                start, movies, count = None, set(), 0
            if start is None:
                start = t
            count += 1
            if m is not None:
                movies.add(m)
            prev = t
        want.append((u, start.isoformat(), prev.isoformat(), count, len(movies)))
    assert got == sorted(want)


def test_latest_rating_per_pair(spark, odd):
    got = {(r.userId, r.movieId): (r.rating, r.rated_at) for r in films.latest_rating_per_pair(spark, odd).collect()}
    from reelbeat.operators.ratings import qualifying_ratings

    best = {}
    for r in qualifying_ratings(spark.read.parquet(f"{odd}/ratings.parquet")).collect():
        key = (r.userId, r.movieId)
        if key not in best or (r.rated_at, r.rating) > (best[key][1], best[key][0]):
            best[key] = (r.rating, r.rated_at)
    assert got == best


def test_approx_distinct_users_within_bounds(spark, odd):
    got = {r.movieId: r.users for r in films.approx_distinct_users_per_film(spark, odd).collect()}
    exact = dict(
        _df(
            f"{odd}/ratings.parquet",
            "SELECT movieId, count(DISTINCT userId) FROM T WHERE movieId IS NOT NULL GROUP BY movieId",
        ).itertuples(index=False)
    )
    assert set(got) == set(exact)
    errs = [abs(got[m] - e) / max(e, 1) for m, e in exact.items()]
    assert max(errs) <= 0.2
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_rating_quantiles_are_nearest_rank(spark, odd):
    got = {r.genre: (r.ratings, r.p50, r.p90) for r in films.approx_rating_quantiles_per_genre(spark, odd).collect()}
    from reelbeat.functions.sql_text import RATING_VALUE

    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM read_parquet('{odd}/ratings.parquet')")
    con.execute(f"CREATE VIEW movies AS SELECT * FROM read_parquet('{odd}/movies.parquet')")
    vals = con.execute(
        f"""SELECT genre, list_sort(list(v)) FROM (
              SELECT g.genre, {RATING_VALUE} AS v FROM ratings r JOIN (
                SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL) g
              ON r.movieId = g.movieId) WHERE v IS NOT NULL GROUP BY genre"""
    ).fetchall()
    for genre, values in vals:
        n = len(values)
        assert got[genre][0] == n
        for q, est in ((0.5, got[genre][1]), (0.9, got[genre][2])):
            assert est == values[math.ceil(q * n) - 1]


def test_track_lines_parse_like_python_csv(spark, odd):
    from reelbeat.schemas import TRACK_COLUMNS

    got = {r.line_no: r for r in track_jobs.clean_track_lines(spark, odd).collect()}
    loaded = {r.line_no for r in track_jobs.loaded_track_lines(spark, odd).collect()}
    rejected = {r.line_no: r.reason for r in track_jobs.rejected_track_lines(spark, odd).collect()}
    ints = {"duration_ms", "explicit", "key", "mode", "popularity"}
    texts = {"artists", "id", "name", "release_date", "year"}
    for line_no, line in _df(f"{odd}/track_lines.parquet", "SELECT line_no, line FROM T").itertuples(index=False):
        text = line[:-1] if line.endswith("\r") else line
        try:
            fields = next(csv.reader([text], strict=True)) if text else [""]
        except csv.Error:
            fields = None
        header = fields is not None and len(fields) == 19 and fields[0] == "acousticness"
        ok = fields is not None and len(fields) == 19 and not header
        if ok:
            for name, value in zip(TRACK_COLUMNS, fields):
                if value == "" or name in texts:
                    continue
                try:
                    int(value) if name in ints else float(value)
                except ValueError:
                    ok = False
        assert got[line_no].is_valid == ok, line
        assert (line_no in loaded) == ok, line
        if not ok and not header:
            assert rejected[line_no] == ("field_count" if fields is None or len(fields) != 19 else "bad_value")
        if ok:
            assert "," not in "".join(v for v in next(csv.reader([got[line_no].clean_line])))
