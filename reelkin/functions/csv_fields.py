"""Strict field parsers for ratings CSV exports. Malformed fields yield null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export format: header, characters to trim from fields, and accepted numeric patterns.
HEADER = ("userId", "movieId", "rating", "timestamp")
TRIM_CHARS = ' \r"'
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def get_field(fields: Column, index: int) -> Column:
    """Return the trimmed field at zero-based `index`, or null if the line has too few fields."""
    return F.btrim(F.get(fields, index), F.lit(TRIM_CHARS))


def parse_integer(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a long. Values that overflow 64 bits yield null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("long"))


def parse_decimal(field: Column) -> Column:
    """Parse ASCII digits with an optional fractional part as a double."""
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
