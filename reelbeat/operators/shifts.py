"""When the audience's opinion of a film changed: its rating history as periods of steady level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbeat.functions import event_time, in_star_range, rating_value, utc_date

# Divisions whose costs are closer than this cost the same.
SAME_COST = 1e-9


def steady_periods(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """The first month of each period in the cheapest division of months with these rating totals.

    A period costs the squared distance of its ratings from their mean, plus ``penalty``. Of equally
    cheap divisions the one with fewer periods wins, then the one whose periods begin earlier. The
    best division from each month on is found from the last month back.
    """
    months = len(counts)
    n, s, q = (np.concatenate(([0.0], np.cumsum(x))) for x in (counts, sums, squares))
    cost, periods, following = np.zeros(months + 1), np.zeros(months + 1, int), np.zeros(months + 1, int)
    for start in range(months - 1, -1, -1):
        ends = np.arange(start + 1, months + 1)
        spread = np.maximum(q[ends] - q[start] - (s[ends] - s[start]) ** 2 / (n[ends] - n[start]), 0.0)
        costs = spread + penalty + cost[ends]
        equal = ends[costs < costs.min() + SAME_COST]
        following[start] = equal[np.argmin(periods[equal])]
        cost[start], periods[start] = costs[following[start] - start - 1], periods[following[start]] + 1
    starts = [0]
    while following[starts[-1]] < months:
        starts.append(int(following[starts[-1]]))
    return starts


def film_rating_shifts(ratings: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Periods of steady rating level per film: ``movieId, period, first_month, last_month, ratings, avg_rating``.

    Ratings are added up per film and month first, so that a film is one short list of months however
    often it was rated.
    """
    day, value = utc_date(event_time("timestamp")), rating_value("rating")
    rated = ratings.select("movieId", (F.year(day) * 12 + F.month(day) - 1).alias("month"), value.alias("value"))
    used = rated.where(F.col("movieId").isNotNull() & F.col("month").isNotNull() & in_star_range(F.col("value")))
    monthly = used.groupBy("movieId", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.sum(F.col("value") * F.col("value")).alias("squares")
    )
    films = monthly.groupBy("movieId").agg(F.array_sort(F.collect_list(F.struct("month", "n", "total", "squares"))).alias("months"))

    @F.pandas_udf("array<int>")
    def starts(counts: pd.Series, sums: pd.Series, squares: pd.Series) -> pd.Series:
        return pd.Series([steady_periods(*x, penalty) for x in zip(counts, sums, squares, strict=True)], dtype=object)

    divided = films.withColumn("starts", starts("months.n", "months.total", "months.squares"))
    numbered = divided.select("movieId", "months", "starts", F.posexplode("starts").alias("at", "start"))
    parts = numbered.selectExpr(
        "movieId", "at + 1 as period", "slice(months, start + 1, coalesce(get(starts, at + 1), size(months)) - start) as part"
    )

    def month_name(month):
        return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)

    ratings_in = F.expr("aggregate(part.n, 0L, (a, x) -> a + x)")
    return parts.select(
        "movieId",
        "period",
        month_name(F.col("part")[0]["month"]).alias("first_month"),
        month_name(F.element_at("part", -1)["month"]).alias("last_month"),
        ratings_in.alias("ratings"),
        (F.expr("aggregate(part.total, 0D, (a, x) -> a + x)") / ratings_in).alias("avg_rating"),
    )
