"""Comparing track records: releases of one song, and a delivery against the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeat.functions import artist_key, strip_space
from reelbeat.operators.tracks import dedupe_tracks
from reelbeat.schemas import TRACKS
from reelbeat.session import checkpoint_root
from reelbeat.sources.track_lines import load_tracks

# All numeric columns of a track.
NUMBERS = [f.name for f in TRACKS.fields if f.dataType.typeName() != "string"]


def canonical_tracks(tracks: DataFrame) -> DataFrame:
    """``id, canonical_id, releases`` of every track id: the release that stands for its song.

    Tracks with the same artists and name, whatever their case, are releases of one song; the most
    popular one stands for it, among equals the one with the smallest id. A track without artists
    or name is a song of its own.
    """
    checkpoint_root(tracks.sparkSession)
    keyed = dedupe_tracks(tracks).select("id", "popularity", artist_key("artists").alias("artist"), F.upper(strip_space("name")).alias("name"))
    best = F.min(F.struct(F.col("popularity").isNull().alias("unknown"), (-F.col("popularity").cast("long")).alias("order"), "id"))
    songs = keyed.where("artist != '' and name != ''").groupBy("artist", "name").agg(best["id"].alias("canonical_id"), F.count(F.lit(1)).alias("releases"))
    # Stored first: Spark splits the rows of a song with very many releases only if both sides come straight from a shuffle.
    return keyed.join(songs.checkpoint(), ["artist", "name"], "left").select(
        "id", F.coalesce("canonical_id", "id").alias("canonical_id"), F.coalesce("releases", F.lit(1)).alias("releases")
    )


def _largest_gap(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``feature, distance``: the largest difference between the shares of delivered and stored values up to any value.

    ``counts`` is split by value into ranges, so that a feature with very many values is added up in
    many tasks; each range starts from the sums of those before it.
    """
    ranges = counts.where("value is not null").repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    sides = ["delivered", "stored"]
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("feature", "range").agg(*(F.sum(s).alias(s) for s in sides))
    starts = sums.select("feature", "range", *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sides))
    so_far = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranges.select("feature", "range", *(F.sum(s).over(so_far).alias(s) for s in sides))
    delivered, stored = (F.try_divide(F.col(f"{s}_before") + F.col(s), F.col(f"{s}_values")) for s in sides)
    known = totals.select("feature", "delivered_values", "stored_values")
    return running.join(starts, ["feature", "range"]).join(known, "feature").groupBy("feature").agg(F.max(F.abs(delivered - stored)).alias("distance"))


def delivery_drift_report(catalogue: DataFrame, lines: DataFrame) -> DataFrame:
    """How the numbers of delivered raw track lines differ from the stored ones, one row per feature.

    Gives the share of missing values and the mean on either side, and the Kolmogorov-Smirnov
    ``distance`` between both distributions (0: equal, 1: apart). NULL, NaN and infinite numbers are
    missing. Of several delivered records of one id the last line counts; a side without values has
    NULL means and distance.
    """
    spark = catalogue.sparkSession
    checkpoint_root(spark)
    delivered = load_tracks(lines).where("id is not null").groupBy("id").agg(F.max_by(F.struct(*NUMBERS), "line_no").alias("record"))
    records = delivered.select("record.*", F.lit(1).alias("new")).unionByName(dedupe_tracks(catalogue).select(*NUMBERS, F.lit(0).alias("new")))
    values = records.select("new", *(F.col(c).cast("double").alias(c) for c in NUMBERS)).unpivot("new", NUMBERS, "feature", "value")
    finite = F.when(F.abs("value") < float("inf"), F.col("value"))
    counts = values.groupBy("feature", finite.alias("value")).agg(F.sum("new").alias("delivered"), F.sum(1 - F.col("new")).alias("stored")).checkpoint()
    totals = counts.groupBy("feature").agg(
        *(F.sum(s).alias(f"{s}_records") for s in ("delivered", "stored")),
        *(F.sum(F.when(F.col("value").isNull(), 0).otherwise(F.col(s))).alias(f"{s}_values") for s in ("delivered", "stored")),
        *(F.sum(F.col("value") * F.col(s)).alias(f"{s}_sum") for s in ("delivered", "stored")),
    )
    missing = [F.try_divide(F.col(f"{s}_records") - F.col(f"{s}_values"), f"{s}_records").alias(f"{s}_missing") for s in ("delivered", "stored")]
    means = [F.try_divide(f"{s}_sum", f"{s}_values").alias(f"{s}_mean") for s in ("delivered", "stored")]
    features = spark.createDataFrame([(c,) for c in NUMBERS], "feature string")
    return features.join(totals, "feature", "left").join(_largest_gap(counts, totals), "feature", "left").select("feature", *missing, *means, "distance")
