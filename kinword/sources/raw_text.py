"""Turning raw file bytes into text lines, as a text-file reader does.

The rules: a leading UTF-8 byte-order mark is dropped; LF, CR and CRLF each
end a line; the last line needs no terminator (so a file ending in one gives
no extra empty line, and an empty file gives no lines); blank lines are kept;
each maximal invalid UTF-8 subsequence becomes one U+FFFD.

Everything is a Spark SQL expression over the binary column: the bytes are
reinterpreted as a string without copying, repaired with ``make_valid_utf8``
(which follows the maximal-subpart rule) and split with a regex. Invalid
bytes never swallow an ASCII byte, so splitting after repair gives the same
lines as splitting the raw bytes first.

Counting invalid sequences per line needs to tell a decoded U+FFFD from one
that was in the file. Before repair, existing U+FFFD and U+0001 characters
are escaped at the byte level (``replace`` works on bytes), the count is
taken from the repaired text, and the escapes are undone per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "﻿"
REPLACEMENT = "�"
LINE_TERMINATOR = r"\r\n|\r|\n"

# Escape characters used while counting decoding errors.
_ESC = "\u0001"
_ESC_SELF = "\u0001\u0002"
_ESC_FFFD = "\u0001\u0003"


def _text_body(text: Column) -> Column:
    """Drop a leading BOM and one final line terminator."""
    no_bom = F.regexp_replace(text, f"^{BOM}", "")
    return F.regexp_replace(no_bom, r"(?:\r\n|\r|\n)\z", "")


def _split_lines(body: Column, raw_len: Column) -> Column:
    return F.when(raw_len == 0, F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_TERMINATOR, -1)
    )


def decoded_lines(raw: Column) -> Column:
    """array<string> of the lines of a binary file body."""
    text = F.make_valid_utf8(raw.cast("string"))
    body = _text_body(text)
    # An empty file, or one holding only a BOM, gives no lines.
    return _split_lines(body, F.length(F.regexp_replace(text, f"^{BOM}", "")))


def scan_lines(files: DataFrame, raw_col: str = "raw", keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per line: the ``keep`` columns, ``line_no`` (from 1) and ``line``."""
    exploded = files.select(
        *keep, F.posexplode(decoded_lines(F.col(raw_col))).alias("pos", "line")
    )
    return exploded.select(*keep, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def scan_lines_with_errors(
    files: DataFrame, raw_col: str = "raw", keep: tuple[str, ...] = ("file_id",)
) -> DataFrame:
    """Like :func:`scan_lines`, plus ``bad_sequences``: the invalid UTF-8
    subsequences that were replaced in each line."""
    raw_text = F.col(raw_col).cast("string")
    escaped = F.replace(F.replace(raw_text, F.lit(_ESC), F.lit(_ESC_SELF)), F.lit(REPLACEMENT), F.lit(_ESC_FFFD))
    repaired = F.make_valid_utf8(escaped)
    body = _text_body(repaired)
    lines = _split_lines(body, F.length(F.regexp_replace(repaired, f"^{BOM}", "")))
    exploded = files.select(*keep, F.posexplode(lines).alias("pos", "escaped_line"))
    esc_line = F.col("escaped_line")
    bad = F.length(esc_line) - F.length(F.replace(esc_line, F.lit(REPLACEMENT), F.lit("")))
    restored = F.replace(F.replace(esc_line, F.lit(_ESC_FFFD), F.lit(REPLACEMENT)), F.lit(_ESC_SELF), F.lit(_ESC))
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        bad.cast("bigint").alias("bad_sequences"),
        restored.alias("line"),
    )


def read_text_lines(spark, path: str) -> DataFrame:
    """Read text files at ``path`` (file, folder or glob) as ``input_name, line``.

    Spark's text reader splits large files across tasks, ends lines at LF, CR
    and CRLF and skips a byte-order mark at the start of a file; invalid
    UTF-8 is repaired to U+FFFD here.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("input_name"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )
