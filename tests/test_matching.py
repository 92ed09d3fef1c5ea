"""Mistyped titles, artist influence and streamed sessions against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import permutations

import numpy as np
import pytest

from reelbeat import schemas
from reelbeat.operators import graph, titles
from reelbeat.streaming import jobs


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("allowed", [0, 1, 2, 3])
def test_mistyped_titles(spark, allowed):
    draw = random.Random(allowed)
    words = ["Night", "Sea", "Łódź", "A", "Glass", "𝔄b", ""]
    films = [(str(i), " ".join(draw.choices(words, k=draw.randint(1, 3))) + draw.choice(["", f" ({draw.randint(1990, 1994)})"])) for i in range(120)]
    typed = [None, "", " ", "x", "nothing like it", films[0][1].upper() + " "]
    for _, title in films:
        text = list(title)
        for _ in range(draw.randint(0, 4)):
            at = draw.randint(0, len(text))
            text[at : at + draw.randint(0, 1)] = draw.choice(["", "e", "𝔄"])
        typed.append("".join(text))
    expected = set()
    for text in {t for t in typed if t is not None}:
        found = {(m, title): edits(text.strip().lower(), title.strip().lower()) for m, title in films}
        least = min(found.values())
        expected |= {(text, m, title, d) for (m, title), d in found.items() if d == least <= allowed}
    movies = spark.createDataFrame([*films, films[3], ("n", None)], "movieId string, title string")
    got = titles.match_titles(spark.createDataFrame([(t,) for t in typed], "title string"), movies, allowed).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_artist_influence(spark):
    draw = random.Random(5)
    tracks = [(str(i), draw.choices("abcdefghijkl", [9, *[1] * 11], k=draw.randint(1, 4))) for i in range(40)]
    tracks += [("two", ["y", "z"]), ("alone", ["solo"]), ("alone twice", ["solo", "solo"])]
    shared = Counter(p for _, names in tracks for p in permutations(sorted(set(names)), 2))
    artists = sorted({a for a, _ in shared})
    w = np.array([[shared[a, b] for b in artists] for a in artists], float)
    exact = np.linalg.solve(np.eye(len(artists)) - 0.85 * w / w.sum(axis=0), np.full(len(artists), 0.15 / len(artists)))
    rows = [(i, str(names)) for i, names in tracks]
    got = {r.artist: r for r in graph.artist_influence(spark.createDataFrame([*rows, *rows[:9], ("none", "[]"), ("null", None)], "id string, artists string")).collect()}
    assert sorted(got) == artists
    assert np.allclose([got[a].influence for a in artists], exact, rtol=1e-7, atol=0)
    assert [got[a].partners for a in artists] == (w > 0).sum(axis=1).tolist()
    assert graph.artist_influence(spark.createDataFrame([("1", "['solo']")], "id string, artists string")).count() == 0


def test_sessions_from_two_streams_in_any_order(spark, tmp_path):
    draw = random.Random(7)
    start = datetime(2010, 1, 1, 20, tzinfo=timezone.utc)
    events = []
    for _ in range(500):
        time = start + timedelta(minutes=draw.choice([0, 30, 60, 1440]) + draw.randint(0, 900) * draw.choice([1, 5]))
        text = draw.choice([time.strftime("%Y-%m-%d %H:%M:%S"), str(int(time.timestamp()))])
        events.append((draw.choice(["1", "2", "3", None]), draw.choice(["7", "8", "9", None]), draw.choice([text] * 9 + ["soon"]), time, draw.random() < 0.7))
    by_user = defaultdict(list)
    for user, film, text, time, rated in events:
        if user and text != "soon":
            by_user[user].append((time, film, rated))
    expected = set()
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r[0])
        cuts = [i for i in range(1, len(rows)) if rows[i][0] - rows[i - 1][0] > timedelta(minutes=30)]
        for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True):
            part = rows[a:b]
            rated = sum(r[2] for r in part)
            expected.add((user, int(part[0][0].timestamp()), int(part[-1][0].timestamp()), rated, len(part) - rated, len({r[1] for r in part} - {None})))
    for half in (events[:250], events[250:]):
        ratings = [(u, m, "4", t) for u, m, t, _, rated in half if rated]
        tags = [(u, m, "x", t) for u, m, t, _, rated in half if not rated]
        for name, rows, schema in (("ratings", ratings, schemas.RATINGS), ("tags", tags, schemas.TAGS)):
            spark.createDataFrame(rows, schema).repartition(3).write.mode("append").parquet(f"{tmp_path}/{name}")
        streams = [spark.readStream.schema(s).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{n}") for n, s in (("ratings", schemas.RATINGS), ("tags", schemas.TAGS))]
        jobs.user_sessions_stream(*streams, f"{tmp_path}/results", f"{tmp_path}/checkpoint").awaitTermination()
    got = jobs.read_user_sessions(spark, f"{tmp_path}/results").selectExpr("userId", "unix_seconds(session_start)", "unix_seconds(session_end)", "ratings", "tags", "films").collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
