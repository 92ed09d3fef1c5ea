"""Music track operators: flags, per-year and per-artist statistics, rankings and correlations.

``tracks`` may hold repeated identical records of one ``id``. Operators that are defined over
distinct tracks reduce by ``id`` first; the others count every row, as their docstrings say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeat.functions import artist_initial, artist_key, artist_names, decade, year_number
from reelbeat.schemas import AUDIO_FEATURES, TRACK_COLUMNS

# Valence above which a track counts as very positive.
HIGH_VALENCE = 0.85
# Thresholds of the danceable-artist report: mean danceability and number of tracks, both strict.
DANCEABLE_MEAN = 0.9
DANCEABLE_MIN_TRACKS = 5
VOWELS = ["A", "E", "I", "O", "U"]
# Features of the correlation matrix, in row and column order.
CORRELATION_FEATURES = ["valence", "tempo", "popularity", "liveness"]
# Features of the per-decade sound profile.
PROFILE_FEATURES = ["danceability", "energy", "valence", "acousticness", "tempo"]


def flag_high_valence(tracks: DataFrame, threshold: float = HIGH_VALENCE) -> DataFrame:
    """Append ``i_need_it`` = valence strictly above ``threshold``; false for NULL valence."""
    return tracks.withColumn("i_need_it", F.coalesce(F.col("valence") > threshold, F.lit(False)))


def high_valence_tracks(tracks: DataFrame, threshold: float = HIGH_VALENCE) -> DataFrame:
    """Flagged tracks only, by year ascending as text."""
    return (
        flag_high_valence(tracks, threshold)
        .where(F.col("i_need_it"))
        .orderBy(F.col("year").asc_nulls_first())
    )


def yearly_feature_stats(tracks: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Min, max, sample stddev and mean of each feature per year, in long form.

    All statistics are computed in one aggregation pass over the wide rows; only the small
    per-year result is reshaped into one row per (year, feature).
    """
    feats = list(features or AUDIO_FEATURES)
    aggs = []
    for f in feats:
        aggs += [
            F.min(f).cast("double").alias(f"{f}__min"),
            F.max(f).cast("double").alias(f"{f}__max"),
            F.stddev_samp(f).alias(f"{f}__stddev"),
            F.avg(f).alias(f"{f}__mean"),
        ]
    wide = tracks.groupBy("year").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"{f}__min").alias("min"),
                F.col(f"{f}__max").alias("max"),
                F.col(f"{f}__stddev").alias("stddev"),
                F.col(f"{f}__mean").alias("mean"),
            )
            for f in feats
        ]
    )
    return wide.select("year", F.inline(rows))


def yearly_energy_stats(tracks: DataFrame, feature: str = "energy") -> DataFrame:
    """Min, max, sample stddev and mean of one feature per year, year ascending."""
    return (
        tracks.groupBy("year")
        .agg(
            F.min(feature).alias(f"min_{feature}"),
            F.max(feature).alias(f"max_{feature}"),
            F.stddev_samp(feature).alias(f"stddev_{feature}"),
            F.avg(feature).alias(f"avg_{feature}"),
        )
        .orderBy(F.col("year").asc_nulls_first())
    )


def _pair_corr(x: str, y: str):
    """Pearson correlation over rows that have both values; NULL when either is constant there."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
    varies = (F.min(xv) < F.max(xv)) & (F.min(yv) < F.max(yv))
    return F.when(varies, F.try_divide(F.covar_pop(xv, yv), F.stddev_pop(xv) * F.stddev_pop(yv)))


def correlation_matrix(
    tracks: DataFrame, features: list[str] | None = None, nulls: str = "zero"
) -> DataFrame:
    """Pearson correlation matrix of ``features`` in one aggregation pass.

    ``nulls="zero"`` reads NULL as 0 over all rows; ``nulls="pairwise"`` drops a pair when
    either value is NULL. A cell is NULL when either feature is constant; the diagonal of a
    non-constant feature is exactly 1 and the matrix is exactly symmetric. Output: ``data``
    (the row feature) and one column per feature.
    """
    feats = list(features or CORRELATION_FEATURES)
    src = tracks.select(*[F.col(f).cast("double").alias(f) for f in feats])
    if nulls == "zero":
        src = src.fillna(0.0, subset=feats)
    aggs = []
    for f in feats:
        aggs.append((F.min(f) < F.max(f)).alias(f"{f}__varies"))
    for i, a in enumerate(feats):
        for b in feats[i + 1:]:
            aggs.append(_pair_corr(a, b).alias(f"{a}__{b}"))
    stats = src.agg(*aggs)

    def cell(a: str, b: str):
        varies = F.coalesce(F.col(f"{a}__varies"), F.lit(False)) & F.coalesce(F.col(f"{b}__varies"), F.lit(False))
        if a == b:
            value = F.lit(1.0)
        else:
            i, j = feats.index(a), feats.index(b)
            value = F.col(f"{a}__{b}") if i < j else F.col(f"{b}__{a}")
        return F.when(varies, value).cast("double")

    rows = F.array(
        *[F.struct(F.lit(a).alias("data"), *[cell(a, b).alias(b) for b in feats]) for a in feats]
    )
    return stats.select(F.inline(rows))


def tracks_per_year(tracks: DataFrame) -> DataFrame:
    """Track rows per year text, repeats included."""
    return tracks.groupBy("year").agg(F.count(F.lit(1)).alias("count"))


def artist_initial_counts(tracks: DataFrame) -> DataFrame:
    """Track rows per upper-cased initial of the cleaned artists text."""
    return (
        tracks.select(artist_initial("artists").alias("initial"))
        .where(F.col("initial").isNotNull())
        .groupBy("initial")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def tracks_by_vowel_initial(tracks: DataFrame) -> DataFrame:
    """Track rows whose first credited artist starts with A, E, I, O or U, per vowel."""
    return artist_initial_counts(tracks).where(F.col("initial").isin(VOWELS))


def danceable_artists(
    tracks: DataFrame, min_mean: float = DANCEABLE_MEAN, min_tracks: int = DANCEABLE_MIN_TRACKS
) -> DataFrame:
    """Artist keys with more than ``min_tracks`` rows whose mean danceability exceeds ``min_mean``.

    The key is the artists text without quotes and brackets, upper-cased, so case variants
    merge; a collaboration is its own key.
    """
    return (
        tracks.where(F.col("artists").isNotNull() & F.col("danceability").isNotNull())
        .groupBy(artist_key("artists").alias("artist"))
        .agg(F.avg("danceability").alias("average"), F.count(F.lit(1)).alias("count"))
        .where((F.col("average") > min_mean) & (F.col("count") > min_tracks))
        .orderBy(F.col("average").desc(), F.col("artist").asc())
    )


def danceability_rank(tracks: DataFrame) -> DataFrame:
    """Append ``rank``: the competition rank of each row by danceability within its artists.

    Groups are the raw artists text (NULL one group); order is danceability descending with
    NULL first, and equal values tie. Instead of sorting every group's rows in one task, rows
    are counted per (artists, danceability) value, the rank of each value is a running sum
    over that much smaller table, and the ranks are joined back to the rows. A very large
    artist group therefore never has to fit in one task.
    """
    per_value = tracks.groupBy("artists", "danceability").agg(F.count(F.lit(1)).alias("_n"))
    w = (
        Window.partitionBy("artists")
        .orderBy(F.col("danceability").desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranks = per_value.select(
        F.col("artists").alias("_artists"),
        F.col("danceability").alias("_danceability"),
        (F.sum("_n").over(w) - F.col("_n") + 1).cast("int").alias("rank"),
    )
    joined = tracks.join(
        ranks,
        tracks["artists"].eqNullSafe(ranks["_artists"])
        & tracks["danceability"].eqNullSafe(ranks["_danceability"]),
    )
    return joined.drop("_artists", "_danceability")


def flag_top_danceable(tracks: DataFrame, top: int = 5) -> DataFrame:
    """Every row with ``rank`` by danceability within its artists and ``to_dance`` = rank <= top."""
    ranked = danceability_rank(tracks)
    return ranked.select(*tracks.columns, "rank", (F.col("rank") <= top).alias("to_dance"))


def track_feature_flags(tracks: DataFrame, top: int = 5) -> DataFrame:
    """Rows among each artists value's top-ranked danceable tracks, with both flags.

    Output: the track columns, ``i_need_it``, ``rank``, ``to_dance`` (always true here).
    """
    flagged = flag_top_danceable(flag_high_valence(tracks), top)
    return flagged.where(F.col("to_dance")).select(
        *TRACK_COLUMNS, "i_need_it", "rank", "to_dance"
    )


def top_tracks_per_year(tracks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most popular rows of each integer year (NULL popularity last, ties by id).

    The filter on ``row_number`` lets Spark keep only ``n`` rows per year in each task before
    the shuffle, so a year with many tracks costs no more than a small one.
    """
    w = Window.partitionBy("year_n").orderBy(
        F.col("popularity").desc_nulls_last(), F.col("id").asc_nulls_last()
    )
    return (
        tracks.select(year_number("year").alias("year_n"), "popularity", "name", "artists", "id")
        .where(F.col("year_n").isNotNull())
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= n)
        .orderBy("year_n", "_pos")
        .select(F.col("year_n").alias("year"), "popularity", "name", "artists")
    )


def most_popular_track_per_year(tracks: DataFrame) -> DataFrame:
    """The single most popular row of each integer year."""
    return top_tracks_per_year(tracks, 1)


def top_artists_by_popularity(tracks: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` raw artists values with the highest mean popularity (NULL means first)."""
    return (
        tracks.groupBy("artists")
        .agg(F.avg("popularity").alias("avg_popularity"))
        .orderBy(F.col("avg_popularity").desc_nulls_first(), F.col("artists").asc_nulls_first())
        .limit(n)
    )


def dedupe_tracks(tracks: DataFrame) -> DataFrame:
    """One row per track id; repeated records of an id are identical copies."""
    return tracks.dropDuplicates(["id"])


def explicit_share_per_year(tracks: DataFrame) -> DataFrame:
    """Per year: distinct tracks, explicit ones and their share."""
    per_track = tracks.groupBy("year", "id").agg(F.max(F.col("explicit") == 1).alias("_explicit"))
    return (
        per_track.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.count(F.when(F.col("_explicit"), 1)).alias("explicit_tracks"),
        )
        .withColumn("share", F.col("explicit_tracks") / F.col("tracks"))
    )


def artist_track_stats(tracks: DataFrame) -> DataFrame:
    """Per credited name, across solo tracks and collaborations: tracks, mean popularity, years."""
    credited = dedupe_tracks(tracks).select(
        "id",
        "popularity",
        year_number("year").alias("year_n"),
        F.explode(F.array_distinct(artist_names("artists"))).alias("artist"),
    )
    return credited.groupBy("artist").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg("popularity").alias("avg_popularity"),
        F.min("year_n").alias("first_year"),
        F.max("year_n").alias("last_year"),
    )


def artist_yearly_popularity(tracks: DataFrame) -> DataFrame:
    """Per credited name and year: distinct tracks and their mean popularity. Tracks without a year drop."""
    credited = dedupe_tracks(tracks).select(
        year_number("year").alias("year"), "popularity", F.explode(F.array_distinct(artist_names("artists"))).alias("artist")
    )
    return (
        credited.where(F.col("year").isNotNull())
        .groupBy("artist", "year")
        .agg(F.count(F.lit(1)).alias("tracks"), F.avg("popularity").alias("avg_popularity"))
    )


def release_date_year_mismatch(tracks: DataFrame) -> DataFrame:
    """Distinct tracks whose release date does not start with their year."""
    return (
        tracks.where(
            F.col("release_date").isNotNull()
            & ~F.substring("release_date", 1, 4).eqNullSafe(F.col("year"))
        )
        .select("id", "release_date", "year")
        .dropDuplicates(["id"])
    )


def decade_feature_profile(tracks: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per decade of distinct tracks: the number of tracks and the mean of each feature."""
    feats = list(features or PROFILE_FEATURES)
    return (
        dedupe_tracks(tracks)
        .select(decade("year").alias("decade"), *feats)
        .where(F.col("decade").isNotNull())
        .groupBy("decade")
        .agg(F.count(F.lit(1)).alias("tracks"), *[F.avg(f).alias(f) for f in feats])
    )


def feature_correlation_by_decade(tracks: DataFrame) -> DataFrame:
    """Per decade of distinct tracks: correlation of energy with loudness, danceability with valence."""
    return (
        dedupe_tracks(tracks)
        .withColumn("decade", decade("year"))
        .where(F.col("decade").isNotNull())
        .groupBy("decade")
        .agg(
            _pair_corr("energy", "loudness").alias("energy_loudness"),
            _pair_corr("danceability", "valence").alias("danceability_valence"),
        )
    )


# Reference SQL (DuckDB) over the tables registered as views under their own names.

TRACKS_PER_YEAR_SQL = "SELECT year, count(*) AS count FROM tracks GROUP BY year"

HIGH_VALENCE_TRACKS_SQL = """
SELECT *, true AS i_need_it FROM tracks WHERE valence > 0.85 ORDER BY year ASC NULLS FIRST
"""

YEARLY_ENERGY_STATS_SQL = """
SELECT year, min(energy) AS min_energy, max(energy) AS max_energy,
       stddev_samp(energy) AS stddev_energy, avg(energy) AS avg_energy
FROM tracks GROUP BY year ORDER BY year ASC NULLS FIRST
"""

TOP_ARTISTS_BY_POPULARITY_SQL = """
SELECT artists, avg(popularity) AS avg_popularity FROM tracks GROUP BY artists
ORDER BY avg_popularity DESC NULLS FIRST, artists ASC NULLS FIRST LIMIT 20
"""

EXPLICIT_SHARE_PER_YEAR_SQL = """
WITH t AS (SELECT DISTINCT year, id, explicit FROM tracks)
SELECT year, count(*) AS tracks, count(*) FILTER (WHERE explicit = 1) AS explicit_tracks,
       count(*) FILTER (WHERE explicit = 1) / count(*) AS share
FROM t GROUP BY year
"""

RELEASE_DATE_YEAR_MISMATCH_SQL = """
SELECT DISTINCT id, release_date, year FROM tracks
WHERE release_date IS NOT NULL AND substr(release_date, 1, 4) IS DISTINCT FROM year
"""

TOP_TRACKS_PER_YEAR_SQL = """
WITH t AS (SELECT CAST(year AS INTEGER) AS y, popularity, name, artists, id FROM tracks
           WHERE regexp_matches(year, '^[+-]?[0-9]+$')),
     r AS (SELECT *, row_number() OVER (PARTITION BY y ORDER BY popularity DESC NULLS LAST, id ASC NULLS LAST) AS pos FROM t)
SELECT y AS year, popularity, name, artists FROM r WHERE pos <= 10 ORDER BY y, pos
"""

MOST_POPULAR_TRACK_PER_YEAR_SQL = TOP_TRACKS_PER_YEAR_SQL.replace("pos <= 10", "pos <= 1")

FLAG_TOP_DANCEABLE_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY artists ORDER BY danceability DESC NULLS FIRST) AS INTEGER) AS rank,
       rank() OVER (PARTITION BY artists ORDER BY danceability DESC NULLS FIRST) <= 5 AS to_dance
FROM tracks
"""

DECADE_FEATURE_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT id, year, danceability, energy, valence, acousticness, tempo FROM tracks
           WHERE regexp_matches(year, '^[+-]?[0-9]+$'))
SELECT CAST(floor(CAST(year AS INTEGER) / 10) * 10 AS INTEGER) AS decade, count(*) AS tracks,
       avg(danceability) AS danceability, avg(energy) AS energy, avg(valence) AS valence,
       avg(acousticness) AS acousticness, avg(tempo) AS tempo
FROM t GROUP BY 1
"""
