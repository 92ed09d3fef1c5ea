"""Column expressions that turn the raw text of the film and track tables into values.

Every function here takes and returns a ``Column`` built only from Spark built-ins, so the
expressions stay inside whole-stage code generation and can be pushed into any plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction, or a bare fraction; white space around it.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# A final "(dddd)" in a title, with only spaces allowed after the closing parenthesis.
TITLE_YEAR_PATTERN = r"\((\d{4})\) *$"
# Wall-clock timestamps as the rating and tag tables write them.
CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
EPOCH_PATTERN = r"^\d+$"
# The last whole second that a timestamp can hold.
LAST_SECOND = 9_223_372_036_854
# Characters removed from an artists list literal before taking its key or initial.
ARTIST_NOISE = "\"'[]{}"
# A quoted artist name inside the artists list literal: a single- or a double-quoted run.
ARTIST_NAME_PATTERN = r"'([^']*)'|\"([^\"]*)\""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def rating_value(c: Column | str = "rating") -> Column:
    """The numeric value of rating text, or NULL.

    The text is read as a finite decimal number once surrounding white space is removed, so
    ``' 4.0'`` and ``'4.50'`` have values while ``'4,5'``, ``'NaN'``, ``'five'`` and ``''`` do not.
    Out-of-range numbers such as ``10`` keep their value; callers that need the 0.5 to 5.0 scale
    filter on it.
    """
    text = _col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def in_star_range(value: Column) -> Column:
    """True for values on the 0.5 to 5.0 rating scale."""
    return value.between(0.5, 5.0)


def is_half_star(value: Column) -> Column:
    """True for one of the ten legal ratings 0.5, 1.0, ... 5.0."""
    return in_star_range(value) & ((value * 2) == F.floor(value * 2))


def event_time(c: Column | str = "timestamp") -> Column:
    """The instant named by timestamp text, or NULL.

    Accepted forms are ``YYYY-MM-DD HH:MM:SS`` naming a real UTC wall-clock time and epoch
    seconds written as digits only. The result does not depend on the session time zone.
    """
    text = _col(c)
    clock = F.concat(text, F.lit("Z")).try_cast("timestamp")
    seconds = text.try_cast("long")
    epoch = F.timestamp_seconds(F.when(seconds <= LAST_SECOND, seconds))
    return (
        F.when(text.rlike(CLOCK_PATTERN), clock)
        .when(text.rlike(EPOCH_PATTERN), epoch)
    )


def utc_date(t: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(t)) / 86400).cast("int"))


def title_year(c: Column | str = "title") -> Column:
    """The four digits of a final ``(dddd)`` in a title; ``''`` without one, NULL for NULL."""
    return F.regexp_extract(_col(c), TITLE_YEAR_PATTERN, 1)


def strip_title(c: Column | str = "title") -> Column:
    """The part of a title before its first ``(``, trimmed of spaces."""
    return F.trim(F.substring_index(_col(c), "(", 1))


def genre_list(c: Column | str = "genres") -> Column:
    """Pipe-separated genres text as an array, repeats and order kept; NULL stays NULL."""
    return F.split(_col(c), r"\|", -1)


def distinct_genres(c: Column | str = "genres") -> Column:
    """The distinct genres of a genres text."""
    return F.array_distinct(genre_list(c))


def tag_form(c: Column | str = "tag") -> Column:
    """A tag's normal form: trimmed of surrounding white space and lower-cased.

    Empty results become NULL so that one ``isNotNull`` filter drops both NULL and blank tags.
    """
    form = F.lower(strip_space(c))
    return F.when(F.length(form) > 0, form)


def artist_key(c: Column | str = "artists") -> Column:
    """The artists text without quote, bracket and brace characters, upper-cased."""
    return F.upper(F.translate(_col(c), ARTIST_NOISE, ""))


def artist_initial(c: Column | str = "artists") -> Column:
    """The upper-cased first character of the cleaned artists text; NULL when nothing is left."""
    cleaned = F.translate(_col(c), ARTIST_NOISE, "")
    return F.when(F.length(cleaned) > 0, F.upper(F.substring(cleaned, 1, 1)))


def artist_names(c: Column | str = "artists") -> Column:
    """The names credited in an artists list literal, in order.

    Names are the contents of each single- or double-quoted run. ``[]``, NULL and text without
    quoted runs credit nobody (an empty array, or NULL for NULL).
    """
    runs = F.regexp_extract_all(_col(c), F.lit(ARTIST_NAME_PATTERN), 0)
    return F.transform(runs, lambda r: F.substring(r, 2, F.length(r) - 2))


def year_number(c: Column | str = "year") -> Column:
    """Year text read as an integer, NULL when it is not one."""
    text = _col(c)
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))


def decade(c: Column | str = "year") -> Column:
    """The integer year rounded down to a multiple of ten."""
    return (F.floor(year_number(c) / 10) * 10).cast("int")


def numeric_id(c: Column | str) -> Column:
    """An id held as text, read as a number for ordering; NULL when it is not one."""
    return _col(c).try_cast("decimal(38,0)")
