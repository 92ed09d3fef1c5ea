"""Declared schemas of the film, rating, tag, favourite, activity and track tables.

Film tables are all text, as their CSV deliveries declare them: ids, ratings and timestamps are
parsed by the operators that need them, never by the readers, so no row is lost on load.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


MOVIES = _text("movieId", "title", "genres")
RATINGS = _text("userId", "movieId", "rating", "timestamp")
TAGS = _text("userId", "movieId", "tag", "timestamp")
FAVOURITES = StructType([StructField("title", StringType()), StructField("rating", DoubleType())])

# The wide activity export: ratings and tags joined per (user, film), then the catalogue.
ACTIVITY = _text(
    "userId", "movieId", "title", "genres", "rating", "timestampRating", "tag", "timestampTag"
)
ACTIVITY_TYPED = StructType(
    [
        StructField("userId", StringType()),
        StructField("movieId", StringType()),
        StructField("title", StringType()),
        StructField("year", StringType()),
        StructField("genres", ArrayType(StringType())),
        StructField("rating", DoubleType()),
        StructField("timestampRating", StringType()),
        StructField("tag", StringType()),
        StructField("timestampTag", StringType()),
    ]
)

# The 19 track columns in delivery order.
TRACKS = StructType(
    [
        StructField("acousticness", DoubleType()),
        StructField("artists", StringType()),
        StructField("danceability", DoubleType()),
        StructField("duration_ms", LongType()),
        StructField("energy", DoubleType()),
        StructField("explicit", IntegerType()),
        StructField("id", StringType()),
        StructField("instrumentalness", DoubleType()),
        StructField("key", IntegerType()),
        StructField("liveness", DoubleType()),
        StructField("loudness", DoubleType()),
        StructField("mode", IntegerType()),
        StructField("name", StringType()),
        StructField("popularity", IntegerType()),
        StructField("release_date", StringType()),
        StructField("speechiness", DoubleType()),
        StructField("tempo", DoubleType()),
        StructField("valence", DoubleType()),
        StructField("year", StringType()),
    ]
)
TRACK_COLUMNS = [f.name for f in TRACKS.fields]
# Audio features held as numbers in [0, 1] (tempo and loudness have their own units).
AUDIO_FEATURES = [
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
]

TRACK_LINES = StructType([StructField("line_no", LongType()), StructField("line", StringType())])
