"""Column expressions that read one text line as one CSV record.

The dialect is the one track deliveries use: comma separator, fields optionally enclosed in
double quotes, a double quote inside an enclosed field written twice, and one trailing carriage
return ignored. A line is a well-formed record when the whole line is a comma-joined sequence of
such fields; anything else (an unterminated quote, a quote inside a bare field, text after a
closing quote) is not a record.

Parsing stays in JVM regular expressions, so a billion-line delivery is split across tasks like
any other column expression and no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: an enclosed field with doubled inner quotes, or a bare field without quotes.
# Possessive repetition keeps fields of any length off the regular-expression stack.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
# A whole line that is a well-formed record.
RECORD_PATTERN = rf"^(?:{FIELD})(?:,(?:{FIELD}))*+\z"
# Each field with the separator before it (one is put before the line); group 1 is the raw field.
FIELD_PATTERN = rf",({FIELD})"
# Integer and decimal shapes accepted in numeric fields (decimals may use scientific notation).
INTEGER_PATTERN = r"^-?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def record_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_record(text: Column) -> Column:
    """True when the text parses as one CSV record."""
    return F.coalesce(text.rlike(RECORD_PATTERN), F.lit(False))


def raw_fields(text: Column) -> Column:
    """The raw (still quoted) fields of a well-formed record, NULL for a malformed line."""
    return F.when(is_record(text), F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1))


def unquote(field: Column) -> Column:
    """The value of one raw field: enclosing quotes removed and doubled quotes undone."""
    enclosed = field.startswith('"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_values(text: Column) -> Column:
    """The unquoted values of a well-formed record, NULL for a malformed line."""
    return F.transform(raw_fields(text), unquote)


def is_integer_text(value: Column) -> Column:
    return value.rlike(INTEGER_PATTERN)


def is_decimal_text(value: Column) -> Column:
    return value.rlike(DECIMAL_PATTERN)


def quote_if_needed(value: Column) -> Column:
    """A value written as a CSV field: enclosed, with inner quotes doubled, when it holds a quote."""
    needs = value.contains('"')
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(value)
