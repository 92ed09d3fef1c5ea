"""Audience overlap, retention, genre drift, the taste backtest and catalogue merges against plain Python.

All input rows are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timezone
from itertools import combinations

import numpy as np
import pytest

from reelbeat import schemas, tables
from reelbeat.operators import  shifts, tracks
from reelbeat.sources import activity, track_lines

GENRES = {"1": "Drama|War", "2": "Drama|Drama|Comedy", "3": "Comedy", "4": None, "5": "War", "6": "", "7": "Drama"}


def made_up_ratings(seed: int, rows: int) -> list[tuple]:
    draw = random.Random(seed)
    films = [*GENRES, *map(str, range(8, 30)), None]
    out = []
    for _ in range(rows):
        user = draw.choice([None, "u1", *map(str, range(25))])
        time = f"{draw.randint(2007, 2012)}-{draw.randint(1, 12):02d}-{draw.randint(1, 28):02d} 10:00:00"
        time = draw.choice([time, time, time, str(draw.randint(1_200_000_000, 1_300_000_000)), "2009-02-30 10:00:00", None])
        film = draw.choice(films) if user != "u1" else draw.choice(films[:-1])
        out.append((user, film, draw.choice(["0.5", " 4.0", "5", "3.5", "n/a", "10", None]), time))
    return out + out[:20]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_ratings(1, 1500)


@pytest.fixture(scope="module")
def rated(spark, rows):
    return spark.createDataFrame(rows, "userId string, movieId string, rating string, timestamp string")


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame([(m, "t", g) for m, g in GENRES.items()], "movieId string, title string, genres string")


def when(text: str | None) -> datetime | None:
    if text is None:
        return None
    if text.isdigit():
        return datetime.fromtimestamp(int(text), timezone.utc)
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def stars(text: str | None) -> float | None:
    try:
        value = float(text or "")
    except ValueError:
        return None
    return value if 0.5 <= value <= 5 else None


def test_delivery_replaces_whole_records(spark, data_root):
    folder = f"{data_root}/sf0.001"
    stored, lines = tables.tracks(spark, folder), tables.track_lines(spark, folder)
    some = stored.where("id is not null").limit(2).collect()
    fields = [f"0.5,['New'],,1000,0.5,0,{some[0]['id']},0,1,0.1,-5.0,1,First,5,2020,0.1,100,0.5,2020"]
    fields += [fields[0].replace("First", "Second"), fields[0].replace(some[0]["id"], "")]
    made_up = spark.createDataFrame([(10**9 + i, line) for i, line in enumerate(fields)], "line_no long, line string")
    delivery = lines.select("line_no", "line").unionByName(made_up)
    merged = track_lines.merge_delivery(stored, delivery)
    by_id = {r["id"]: r for r in merged.collect()}
    loaded = sorted(track_lines.load_tracks(delivery).where("id is not null").collect(), key=lambda r: r["line_no"])
    expected = {r["id"]: tuple(r[c] for c in merged.columns) for r in [*stored.collect(), *loaded]}
    assert merged.count() == len(by_id) and {i: tuple(r) for i, r in by_id.items()} == expected
    assert by_id[some[0]["id"]]["name"] == "Second" and by_id[some[0]["id"]]["danceability"] is None
    again = track_lines.merge_delivery(merged, delivery)
    assert {r["id"]: tuple(r) for r in again.collect()} == expected
    left_out = {r["line_no"]: r["reason"] for r in track_lines.unmergeable_lines(delivery).collect()}
    assert left_out[10**9 + 2] == track_lines.NO_ID and len(left_out) + len(loaded) + 1 >= delivery.count()


def test_correlations_read_missing_values_as_zero(spark):
    values = [(0.5, 120.0, 10, None), (None, 90.0, 30, 0.2), (0.9, None, 20, 0.4), (0.1, 60.0, None, 0.9), (0.3, 100.0, 5, 0.1)]
    names = ["valence", "tempo", "popularity", "liveness"]
    found = tracks.correlation_matrix(spark.createDataFrame(values, "valence double, tempo double, popularity int, liveness double")).collect()
    expected = np.corrcoef(np.array([[0 if v is None else v for v in row] for row in values], float).T)
    assert [r["data"] for r in found] == names
    assert np.array([[r[c] for c in names] for r in found]) == pytest.approx(expected)


def test_typed_activity_records(spark):
    raw = [
        ("1", "2", "Heat (1995) ", "Crime|Drama", " 4.0", "t1", "slow", "t2"),
        ("1", "3", None, None, "n/a", None, None, None),
        (None, "4", "No year", "", None, None, None, None),
    ]
    typed = activity.type_activity(spark.createDataFrame(raw, schemas.ACTIVITY)).collect()
    assert [(r["year"], r["genres"], r["rating"]) for r in typed] == [("1995", ["Crime", "Drama"], 4.0), ("", None, None), ("", [""], None)]
    assert [r["title"] for r in typed] == [r[2] for r in raw] and typed[0]["timestampTag"] == "t2"


def test_rating_shifts(spark):
    draw = random.Random(6)
    rows = []
    for film in range(12):
        months = sorted(draw.sample(range(24_100, 24_130), draw.randint(1, 9)))
        for at, month in enumerate(months):
            level = [1.0, 4.5, 4.5, 2.0][(at // 3 + film) % 4]
            rows += [(str(film), str(level + draw.choice([0, 0.5])), f"{month // 12}-{month % 12 + 1:02d}-05 00:00:00") for _ in range(draw.randint(1, 6))]
    by_month = defaultdict(lambda: defaultdict(list))
    for film, value, time in rows:
        by_month[film][time[:7]].append(float(value))
    expected = set()
    for film, months in by_month.items():
        names = sorted(months)
        options = []
        for n in range(len(names)):
            for cuts in combinations(range(1, len(names)), n):
                parts = [[v for m in names[a:b] for v in months[m]] for a, b in zip((0, *cuts), (*cuts, len(names)), strict=True)]
                options.append((round(sum(np.var(p) * len(p) for p in parts) + 2.0 * len(parts), 8), len(parts), cuts, parts))
        _, _, cuts, parts = min(options)
        spans = list(zip((0, *cuts), (*cuts, len(names)), strict=True))
        expected |= {(film, i, names[a], names[b - 1], len(p), round(sum(p) / len(p), 9)) for i, ((a, b), p) in enumerate(zip(spans, parts, strict=True), 1)}
    rated = spark.createDataFrame([*rows, ("0", "n/a", rows[0][2]), (None, "5", rows[0][2])], "movieId string, rating string, timestamp string")
    found = {(*tuple(r)[:5], round(r["avg_rating"], 9)) for r in shifts.film_rating_shifts(rated, penalty=2.0).collect()}
    assert found == expected and len(found) > 12
