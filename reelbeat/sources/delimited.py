"""Splitting raw text lines into token lists, with no meaning given to quotes.

This is the line-oriented reader of ad hoc delimited files: cut each line at every match of a
separator pattern and drop empty tokens at the end, as the JVM's ``String.split`` does. It is
kept for files that are not real CSV; real CSV goes through :mod:`reelbeat.sources.formats`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def split_tokens(line: Column, separator: str = ",", keep_trailing: bool = False) -> Column:
    """The tokens of a line cut at every match of ``separator`` (a regular expression).

    Empty tokens at the end are removed unless ``keep_trailing``; a line without any match
    stays one token, so an empty line gives ``[""]``.
    """
    parts = F.split(line, separator, -1)
    if keep_trailing:
        return parts
    # 1-based position, in the reversed list, of the last non-empty token (0 when none).
    last = F.array_position(F.transform(F.reverse(parts), lambda t: t != ""), True)
    trimmed = F.when(last == 0, F.array().cast("array<string>")).otherwise(
        F.slice(parts, 1, F.size(parts) - last + 1)
    )
    return F.when(F.size(parts) <= 1, parts).otherwise(trimmed)


def tokenize_lines(
    lines: DataFrame,
    separator: str = ",",
    transform: Callable[[Column], Column] | None = None,
    line_column: str = "line",
    keep_trailing: bool = False,
) -> DataFrame:
    """Replace ``line_column`` of ``lines`` with its ``tokens``; other columns are kept."""
    line = F.col(line_column)
    if transform is not None:
        line = transform(line)
    return lines.withColumn("tokens", split_tokens(line, separator, keep_trailing)).drop(line_column)


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    transform: Callable[[Column], Column] | None = None,
    keep_trailing: bool = False,
) -> DataFrame:
    """Text files (a folder or glob) as one ``tokens`` array per line."""
    return tokenize_lines(spark.read.text(path), separator, transform, "value", keep_trailing)
