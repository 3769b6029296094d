"""Parsing ``user<TAB>friend,friend,...`` adjacency text into typed lists.

Rules, following the line format of the classic friend-recommendation job:

* A line splits at tabs with trailing empty fields dropped. The first field
  (empty when missing) is the owner's ID and is always checked.
* Friends are read only when exactly two fields remain; a line with one
  field, or with three or more, has no friends.
* The friend field splits at commas, trailing empty pieces dropped; every
  piece must be a valid ID (so ``1,,2``, ``,1`` and ``1, 2`` are malformed).
* A valid ID is ASCII ``[+-]?[0-9]+`` within signed 64 bits; ``+5`` and
  ``007`` are valid, a trailing CR or a decimal point is not.

:func:`check_adjacency` adds the parse and a ``reason`` column;
:func:`parse_adjacency_strict` fails the job on the first malformed line;
:func:`split_valid_and_quarantine` sets malformed lines aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinword.functions.ids import is_valid_id, split_dropping_trailing_empty

BAD_USER_ID = "bad_user_id"
BAD_FRIEND_ID = "bad_friend_id"


# A whole friend field: comma-separated IDs, then any trailing commas
# (possessive quantifiers, so long lists never backtrack).
_FRIEND_FIELD = r"^(?:[+-]?[0-9]++(?:,[+-]?[0-9]++)*+)?+,*+\z"
# Only a run of 19 or more digits can fall outside the BIGINT range.
_LONG_DIGITS = r"[0-9]{19}"


def _parsed_columns(line: Column) -> tuple[Column, Column, Column]:
    fields = split_dropping_trailing_empty(line, "\t")
    user_field = F.coalesce(F.get(fields, 0), F.lit(""))
    friend_field = F.when(F.size(fields) == 2, F.get(fields, 1))
    pieces = F.coalesce(
        split_dropping_trailing_empty(friend_field, ","), F.array().cast("array<string>")
    )
    in_range = ~friend_field.rlike(_LONG_DIGITS) | F.forall(pieces, lambda p: p.try_cast("bigint").isNotNull())
    friends_ok = friend_field.isNull() | (friend_field.rlike(_FRIEND_FIELD) & in_range)
    reason = (
        F.when(~is_valid_id(user_field), F.lit(BAD_USER_ID))
        .when(~friends_ok, F.lit(BAD_FRIEND_ID))
    )
    return user_field, pieces, reason


def check_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``user_id``, ``friends`` and ``reason`` (NULL for a valid line).

    ``user_id`` and ``friends`` are NULL on malformed lines. The parse is one
    struct produced by a generator, which acts as a barrier: later filters on
    ``reason`` cannot be pushed below it, so each line is split and checked
    once instead of once per use.
    """
    user_field, pieces, reason = _parsed_columns(F.col(line_col))
    parsed = lines.select(
        "*",
        F.inline(F.array(F.struct(user_field.alias("_user"), pieces.alias("_pieces"), reason.alias("reason")))),
    )
    ok = F.col("reason").isNull()
    return parsed.select(
        *lines.columns,
        F.when(ok, F.col("_user").cast("bigint")).alias("user_id"),
        F.when(ok, F.col("_pieces").cast("array<bigint>")).alias("friends"),
        "reason",
    )


def parse_adjacency_strict(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every line, failing the query on any malformed ID.

    The check sits in a filter that calls ``raise_error``, so Catalyst cannot
    prune it away even when later steps use only some of the columns.
    """
    checked = check_adjacency(lines.select(*keep, line_col), line_col)
    guard = F.when(
        F.col("reason").isNull(), F.lit(True)
    ).otherwise(
        F.raise_error(F.concat(F.lit("malformed adjacency line ("), F.col("reason"), F.lit("): "), F.col(line_col)))
    )
    return checked.where(guard).select(*keep, "user_id", "friends")


def split_valid_and_quarantine(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``user_id, friends``, malformed rows with ``line, reason``)."""
    checked = check_adjacency(lines.select(*keep, line_col), line_col)
    valid = checked.where(F.col("reason").isNull()).select(*keep, "user_id", "friends")
    bad = checked.where(F.col("reason").isNotNull()).select(*keep, line_col, "reason")
    return valid, bad
