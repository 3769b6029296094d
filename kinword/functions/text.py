"""Tokenizer and text-normalization expressions.

Two tokenizers are offered, matching the two classic word-count programs:

* whitespace tokens: maximal runs of characters other than the five
  delimiters space, tab, LF, CR and form feed. Vertical tab, no-break space
  and every other character stay inside a token, so ``\\s`` (which also
  matches vertical tab) must not be used.
* single-space tokens: a split at every U+0020 that keeps leading and inner
  empty tokens and drops trailing ones, like Java's ``String.split(" ")``.

Both are plain Spark SQL expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# The five token delimiters of whitespace tokenization: space, tab, LF, CR, form feed.
TOKEN_DELIMITERS = " \t\n\r\f"
WHITESPACE_TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(line: Column | str) -> Column:
    """array<string> of whitespace tokens; NULL for a NULL line."""
    return F.regexp_extract_all(_col(line), F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def space_tokens(line: Column | str) -> Column:
    """array<string> of single-space tokens; NULL for a NULL line.

    An empty line gives one empty token, a line of spaces gives none, and
    otherwise trailing spaces are dropped before splitting at every space.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def has_tokens(line: Column | str) -> Column:
    """True when the line holds at least one whitespace token."""
    return _col(line).rlike(r"[^ \t\n\r\f]")


# Strip characters of Unicode general category P (punctuation) or S (symbol)
# from both ends of a word.
_EDGE_PUNCT = regex.compile(r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$")


def normalize_word_py(word: str) -> str:
    """NFKC, full locale-independent lower-casing, then edge punctuation off."""
    return _EDGE_PUNCT.sub("", unicodedata.normalize("NFKC", word).lower())


@F.pandas_udf(T.StringType())
def normalize_word(words: pd.Series) -> pd.Series:
    """Vectorized wrapper of :func:`normalize_word_py` (Arrow batches).

    Callers apply it to distinct words only, so its cost follows the
    vocabulary, not the token count.
    """
    return words.map(lambda w: None if w is None else normalize_word_py(w))


# Ship this module's Python code to the workers with each task, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
