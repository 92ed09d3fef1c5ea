"""Steps whose intermediate rows must not grow faster than the tables, and never pass through one place."""

from __future__ import annotations

import numpy as np
import pandas as pd

from reelbeat import tables
from reelbeat.operators import graph, recommend, sessions, sketches, titles


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_title_keys_are_not_broadcast(spark):
    forms = spark.createDataFrame([("night sea (1990)",), ("glass (1991)",)], "form string")
    near = titles._at_distance(forms, forms, 2)
    assert "BroadcastHashJoin" not in plan_of(near)
    assert {tuple(r) for r in near.collect()} == {(f.form, f.form) for f in forms.collect()}


def test_influence_is_not_broadcast(spark):
    links = spark.createDataFrame([("a", "b", 0.5)], "artist string, partner string, share double")
    state = spark.createDataFrame([("b", 0.5, 0.0)], "artist string, now double, before double")
    given = graph._received(links, state)
    assert "BroadcastHashJoin" not in plan_of(given) and [tuple(r) for r in given.collect()] == [("a", 0.25)]


def test_taste_profiles_meet_the_catalogue_once(spark, odd):
    assert plan_of(recommend.user_taste_profiles(tables.ratings(spark, odd), tables.movies(spark, odd))).count("Join ") == 1


def test_sessions_of_a_day_are_one_row_each(spark):
    events = spark.sql("select 'u' as userId, string(id) as movieId, timestamp_seconds(id * 60) as t, 1 as rated from range(20)")
    parts = sessions.session_parts(events).collect()
    assert [(p.session, p.last, p.ratings, p.tags, len(p.films)) for p in parts] == [(0, 19 * 60, 20, 0, 20)]


def test_sessions_need_no_join(spark, odd):
    assert "Join" not in plan_of(sessions.rating_sessions(tables.ratings(spark, odd)))


def test_sketches_of_films_with_few_users_are_small(spark):
    rated = spark.createDataFrame([("1", "7"), ("2", "7"), ("2", "7"), (None, "8")], "userId string, movieId string")
    users = sketches.distinct_users_per_film(rated)
    assert {tuple(r) for r in users.collect()} == {("7", 2), ("8", 0)} and "hll_sketch_agg" in plan_of(users)
