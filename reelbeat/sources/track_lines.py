"""Loading delivered raw track lines: validation, typing, quarantine and clean rewriting.

Each raw line is one CSV record of the 19 track columns (see :mod:`reelbeat.functions.csvline`
for the dialect). A line is *loaded* when it has exactly 19 fields, is not the header (first
field ``acousticness``), and every numeric field is empty or a valid number of its type. Every
other line except the header is *rejected* with a reason, so each record line is accounted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from reelbeat.functions.csvline import (
    field_values,
    is_decimal_text,
    is_integer_text,
    quote_if_needed,
    record_text,
)
from reelbeat.schemas import TRACK_COLUMNS, TRACKS
from reelbeat.session import checkpoint_root

HEADER_FIRST_FIELD = "acousticness"
LOADED, HEADER, FIELD_COUNT, BAD_VALUE = "loaded", "header", "field_count", "bad_value"
# Why a loaded record cannot enter the catalogue.
NO_ID = "no_id"


def _typed(value, data_type):
    empty = value == ""
    if isinstance(data_type, (IntegerType, LongType)):
        ok = is_integer_text(value)
    elif isinstance(data_type, DoubleType):
        ok = is_decimal_text(value)
    else:
        return F.when(~empty, value)
    cast = value.try_cast(data_type)
    return F.when(empty, F.lit(None).cast(data_type)).when(ok, cast), empty | (ok & cast.isNotNull())


def parse_track_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into ``line_no, line, status, values`` and the 19 typed columns.

    ``status`` is ``loaded``, ``header``, ``field_count`` or ``bad_value``; typed columns are
    NULL unless the line is loaded. Empty fields become NULL; text keeps its unquoted value.
    """
    values = field_values(record_text(F.col("line")))
    parsed = lines.select("line_no", "line", values.alias("values"))
    typed, checks = [], []
    for i, field in enumerate(TRACKS.fields):
        v = F.col("values")[i]
        out = _typed(v, field.dataType)
        if isinstance(out, tuple):
            typed.append((field.name, out[0]))
            checks.append(out[1])
        else:
            typed.append((field.name, out))
    # Also of a header that was cut short.
    first_field = F.trim(F.substring_index(record_text(F.col("line")), ",", 1), F.lit('"'))
    n_fields = F.coalesce(F.size("values"), F.lit(-1))
    all_ok = F.lit(True)
    for c in checks:
        all_ok = all_ok & F.coalesce(c, F.lit(False))
    status = (
        F.when(first_field == HEADER_FIRST_FIELD, F.lit(HEADER))
        .when(n_fields != len(TRACK_COLUMNS), F.lit(FIELD_COUNT))
        .when(all_ok, F.lit(LOADED))
        .otherwise(F.lit(BAD_VALUE))
    )
    with_status = parsed.withColumn("status", status)
    loaded = F.col("status") == LOADED
    return with_status.select(
        "line_no",
        "line",
        "status",
        "values",
        *[F.when(loaded, expr).alias(name) for name, expr in typed],
    )


def loaded_tracks(parsed: DataFrame) -> DataFrame:
    """Loaded lines as ``line_no`` plus the 19 typed track columns."""
    return parsed.where(F.col("status") == LOADED).select("line_no", *TRACK_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are neither loaded nor the header: ``line_no, line, reason``."""
    return parsed.where(F.col("status").isin(FIELD_COUNT, BAD_VALUE)).select(
        "line_no", "line", F.col("status").alias("reason")
    )


def load_tracks(lines: DataFrame) -> DataFrame:
    """Typed tracks from raw lines: ``line_no`` and the 19 columns of every loaded line."""
    return loaded_tracks(parse_track_lines(lines))


def reject_track_lines(lines: DataFrame) -> DataFrame:
    """The raw lines that cannot be loaded, with the reason."""
    return rejected_lines(parse_track_lines(lines))


def clean_track_lines(lines: DataFrame) -> DataFrame:
    """Each raw line with ``is_valid`` and a clean 19-field rewrite without commas in fields.

    For a loaded line, ``clean_line`` joins its unquoted values with commas after turning
    commas inside values into semicolons; a value holding a double quote is enclosed in quotes
    with inner quotes doubled. Any other line is passed through unchanged.
    """
    parsed = parse_track_lines(lines)
    valid = F.col("status") == LOADED
    cleaned = F.array_join(
        F.transform("values", lambda v: quote_if_needed(F.translate(v, ",", ";"))), ","
    )
    return parsed.select(
        "line_no",
        F.col("line").alias("raw_line"),
        valid.alias("is_valid"),
        F.when(valid, cleaned).otherwise(F.col("line")).alias("clean_line"),
    )


def write_clean_lines(cleaned: DataFrame, path: str) -> None:
    """Write clean lines as a text folder in ``line_no`` order, replacing earlier output.

    A range-partitioned sort keeps part files in line order, so reading the parts by name
    gives the lines in their original order.
    """
    cleaned.orderBy("line_no").select("clean_line").write.mode("overwrite").text(path)


def ingest_track_lines(lines: DataFrame, tracks_path: str, quarantine_path: str) -> dict[str, int]:
    """Load raw lines into a Parquet track table and a quarantine folder of rejected lines.

    The parse is checkpointed once so both writes and the counts read the same rows. Returns
    the number of ``loaded`` and ``rejected`` lines.
    """
    checkpoint_root(lines.sparkSession)
    parsed = parse_track_lines(lines).checkpoint()
    loaded_tracks(parsed).write.mode("overwrite").parquet(tracks_path)
    rejected_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    counts = {r["status"]: r["n"] for r in parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {
        "loaded": counts.get(LOADED, 0),
        "rejected": counts.get(FIELD_COUNT, 0) + counts.get(BAD_VALUE, 0),
    }


def merge_delivery(catalogue: DataFrame, lines: DataFrame) -> DataFrame:
    """The track catalogue with the records of delivered raw lines: one row per track id.

    A delivered record replaces the stored one as a whole, NULL fields included; of several records
    of one id the last line counts. Merging the same delivery again changes nothing.
    """
    record = F.struct(*TRACK_COLUMNS).alias("record")
    stored = catalogue.select(F.lit(-1).cast("long").alias("line_no"), record)
    delivered = load_tracks(lines).where("id is not null").select(F.col("line_no").cast("long").alias("line_no"), record)
    newest = stored.unionByName(delivered).groupBy("record.id").agg(F.max_by("record", "line_no").alias("record"))
    return newest.select("record.*")


def unmergeable_lines(lines: DataFrame) -> DataFrame:
    """Lines that :func:`merge_delivery` leaves out: ``line_no, line, reason``; the header is no record."""
    parsed = parse_track_lines(lines)
    nameless = parsed.where((F.col("status") == LOADED) & F.col("id").isNull()).select("line_no", "line", F.lit(NO_ID).alias("reason"))
    return rejected_lines(parsed).unionByName(nameless)
