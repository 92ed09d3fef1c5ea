"""Tag sentiment, yearly reviews, canonical releases and delivery drift against plain Python.

All input rows are made up for the tests.
"""

from __future__ import annotations

import math
import random

import pytest

from reelbeat import schemas
from reelbeat.operators import releases

GENRES = {"1": "Drama|War", "2": "Drama|Drama|Comedy", "3": "Comedy", "4": None, "5": "War"}


@pytest.fixture(scope="module")
def events() -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(4)

    def time() -> str | None:
        return draw.choice([None, "soon", *[f"{draw.randint(2010, 2012)}-{draw.randint(1, 4):02d}-{draw.randint(1, 9):02d} 23:59:59"] * 12])

    users, films = [*map(str, range(15)), None], [*GENRES, "6", "7"]
    rated = [(draw.choice(users), draw.choice(films), draw.choice(["0.5", "4", " 3.5", "5.0", "9", "x", None]), time()) for _ in range(700)]
    tagged = [(draw.choice(users[:-1]), draw.choice(films), draw.choice(["Slow", " slow\t", "FUN", "fun", "odd", " ", None]), time()) for _ in range(300)]
    return rated + rated[:30], tagged + tagged[:30]


@pytest.fixture(scope="module")
def tables(spark, events):
    rated, tagged = events
    return spark.createDataFrame(rated, schemas.RATINGS), spark.createDataFrame(tagged, schemas.TAGS)


def usable(rated: list[tuple]) -> list[tuple]:
    """Rows with a user, a number and a time."""
    return [(u, f, float(v), t) for u, f, v, t in rated if u is not None and v not in (None, "x") and t not in (None, "soon")]


def test_canonical_releases(spark):
    rows = [
        ("a", "['Maß']", "Song ", 5), ("b", "['MASS']", "song", 7), ("c", '["mass"]', "SONG", 7), ("c", '["mass"]', "SONG", 7),
        ("d", "['Mass']", "Song 2", None), ("e", "['Mass']", "song 2", 0), ("f", "['X']", "y", None), ("B", "['x']", "Y", None),
        ("g", "[]", "Song", 9), ("h", "[]", "Song", 1), ("i", None, "Song", 1), ("j", "['Mass']", "  ", 1), ("k", "['Mass']", None, 1),
    ]
    found = releases.canonical_tracks(spark.createDataFrame(rows, "id string, artists string, name string, popularity int")).collect()
    expected = {"a": ("b", 3), "b": ("b", 3), "c": ("b", 3), "d": ("e", 2), "e": ("e", 2), "f": ("B", 2), "B": ("B", 2)} | {i: (i, 1) for i in "ghijk"}
    assert len(found) == len(expected) and {r["id"]: tuple(r)[1:] for r in found} == expected


def track(track_id: str, tempo: float | None, key: int | None = 1) -> tuple:
    values = {"id": track_id, "tempo": tempo, "key": key, "year": "2000"}
    return tuple(values.get(c) for c in schemas.TRACK_COLUMNS)


def test_delivery_drift(spark):
    draw = random.Random(8)
    stored = [track(f"s{i}", draw.choice([None, math.nan, math.inf, *map(float, range(60, 90))]), draw.choice([None, 1, 2])) for i in range(300)]
    sent = [(f"d{i % 150}", draw.choice(["", *map(str, range(70, 110))])) for i in range(200)]
    lines = [(i, ",".join({"id": t, "tempo": v, "key": "1", "year": "2001"}.get(c, "") for c in schemas.TRACK_COLUMNS)) for i, (t, v) in enumerate(sent)]
    lines += [(1000, lines[0][1].replace("d0", "")), (1001, "not,a,record")]
    catalogue = spark.createDataFrame(stored + stored[:40], schemas.TRACKS)
    found = {r["feature"]: r for r in releases.delivery_drift_report(catalogue, spark.createDataFrame(lines, schemas.TRACK_LINES)).collect()}
    tempo = schemas.TRACK_COLUMNS.index("tempo")
    old = [r[tempo] for r in stored if r[tempo] is not None and math.isfinite(r[tempo])]
    new = [float(v) for v in dict(sent).values() if v]
    gap = max(abs(sum(v <= x for v in new) / len(new) - sum(v <= x for v in old) / len(old)) for x in old + new)
    assert tuple(found["tempo"])[1:] == pytest.approx((1 - len(new) / 150, 1 - len(old) / 300, sum(new) / len(new), sum(old) / len(old), gap))
    assert len(found) == 14 and tuple(found["energy"])[1:] == (1.0, 1.0, None, None, None)


def test_drift_of_equal_and_empty_sides(spark):
    catalogue = spark.createDataFrame([track(t, 100.0, k) for t, k in (("a", 1), ("b", 2))], schemas.TRACKS)
    fields = [",".join({"id": t, "tempo": "100", "key": k}.get(c, "") for c in schemas.TRACK_COLUMNS) for t, k in (("c", "1"), ("d", "2"), ("e", "1"), ("f", "2"))]
    delivery = spark.createDataFrame(list(enumerate(fields)), schemas.TRACK_LINES)
    same = {r["feature"]: r["distance"] for r in releases.delivery_drift_report(catalogue, delivery).collect()}
    assert same["tempo"] == same["key"] == 0
    none = {r["feature"]: tuple(r)[1:] for r in releases.delivery_drift_report(catalogue, delivery.limit(0)).collect()}
    assert none["key"] == (None, 0.0, None, 1.5, None)
    nothing = releases.delivery_drift_report(catalogue.limit(0), delivery.limit(0)).collect()
    assert len(nothing) == 14 and {tuple(r)[1:] for r in nothing} == {(None,) * 5}
