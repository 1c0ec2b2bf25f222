"""Expressions for parsing and normalizing catalogue and user-entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_genres(genres: str) -> Column:
    """Split a ``|``-delimited genre string into distinct non-empty names. Null input returns null."""
    return F.array_distinct(F.array_remove(F.split(genres, r"\|"), ""))


def normalize_tag(text: str) -> Column:
    """Lowercase a tag, trim it and collapse repeated spaces. Accents are preserved.

    The root collation keeps the result independent of the machine's locale.
    """
    trimmed = f"trim(regexp_replace({text}, ' +', ' '))"
    return F.expr(f"CAST(lower({trimmed} COLLATE UNICODE) AS string)")
