"""Validation and parsing of decimal user IDs in adjacency text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A user ID is an optional sign and ASCII digits, and must fit in signed 64 bits.
ID_PATTERN = r"^[+-]?[0-9]+\z"


def is_valid_id(text: Column) -> Column:
    """True when ``text`` is an ASCII ``[+-]?[0-9]+`` inside the BIGINT range.

    The regex guard comes first because Spark's cast also accepts surrounding
    spaces; ``try_cast`` rejects values beyond 64 bits.
    """
    return F.coalesce(text.rlike(ID_PATTERN) & text.try_cast("bigint").isNotNull(), F.lit(False))


def split_dropping_trailing_empty(text: Column, sep: str) -> Column:
    """Split at a literal one-character separator, dropping trailing empty fields.

    Mirrors ``String.split(sep)``: ``"5\\t1,2\\t"`` gives two fields and a text
    made only of separators gives none. ``\\z`` is used instead of ``$``,
    which in Java also matches before a final line terminator.
    """
    stripped = F.regexp_replace(text, f"[{sep}]+\\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, sep, -1)
    )
