"""Finding licence notices in documents.

One Aho-Corasick automaton finds notice phrases and identifier tags in a
single pass over the words of a text. The expression after a tag
(``MIT OR (Apache-2.0 AND GPL-2.0-only WITH Classpath-exception-2.0)``) is
parsed with the shunting-yard method and gives the labels of all its licences
and one score: how freely the text may be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinword.llm.text import documents_of, map_batches, plain_words, text_bytes
from kinword.sources.tables import read_table, with_parallelism

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Further notices, which only add labels.
MORE_PHRASES = {
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "public domain": "public-domain",
    "cc0": "public-domain",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
}
TAG = "spdx license identifier"

#: How freely text under a licence may be used, by the start of its label.
FREEDOM = {
    "public-domain": 1.0,
    "cc0": 1.0,
    "unlicense": 1.0,
    "mit": 0.9,
    "isc": 0.9,
    "bsd": 0.9,
    "apache": 0.9,
    "cc-by-nc": 0.1,
    "cc-by-nd": 0.1,
    "cc-by-sa": 0.5,
    "cc-by": 0.8,
    "mpl": 0.6,
    "lgpl": 0.5,
    "gpl": 0.3,
    "agpl": 0.2,
    "proprietary": 0.0,
}
UNKNOWN_FREEDOM = 0.4

_TAG_LINE = re.compile(rb"spdx[\x00-\x2f\x3a-\x60\x7b-\x7f]+license[\x00-\x2f\x3a-\x60\x7b-\x7f]+identifier[ \t]*:?[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[ \t]*(\(|\)|[a-z0-9][a-z0-9.+-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}


def freedom(label: str) -> float:
    """The score of the longest listed start of ``label``."""
    starts = [k for k in FREEDOM if label.startswith(k)]
    return FREEDOM[max(starts, key=len)] if starts else UNKNOWN_FREEDOM


def _apply(operator: str, values: list) -> bool:
    if len(values) < 2:
        return False
    (right, b), (left, a) = values.pop(), values.pop()
    if operator == "with":
        # An exception loosens its licence and is no licence itself.
        values.append((left, (1 + a) / 2))
    else:
        values.append((left | right, max(a, b) if operator == "or" else min(a, b)))
    return True


def evaluate_expression(text: str) -> tuple[set[str], float] | None:
    """Labels and score of a lower-case licence expression.

    ``or`` leaves the choice (the freer side counts), ``and`` binds both (the
    stricter one counts), ``with`` adds an exception. Reading stops at the
    first character that no expression holds, or where two licences follow one
    another. None if what was read is not a whole expression.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []
    at, operand_next = 0, True
    while match := _TOKEN.match(text, at):
        token = match[1]
        if token == "(":
            if not operand_next:
                break
            waiting.append(token)
        elif token == ")":
            if "(" not in waiting:
                break
            if operand_next:
                return None
            while (top := waiting.pop()) != "(":
                if not _apply(top, values):
                    return None
        elif token in _BINDS:
            if operand_next:
                return None
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                if not _apply(waiting.pop(), values):
                    return None
            waiting.append(token)
            operand_next = True
        else:
            if not operand_next:
                break
            values.append(({token}, freedom(token)))
            operand_next = False
        at = match.end()
    if operand_next or "(" in waiting:
        return None
    while waiting:
        if not _apply(waiting.pop(), values):
            return None
    return values[0] if len(values) == 1 else None


def build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in (MORE_PHRASES | BASE_PHRASES | {TAG: ""}).items():
        automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, label, phrase in BASE_PHRASES))
    automaton.make_automaton()
    return automaton


_automaton = build_automaton()


def _longest(places: list[tuple[int, int, str]]) -> set[str]:
    """Labels of the phrases (first word, number of words) that lie in no other."""
    labels, done = set(), 0
    for first, words, label in sorted(places, key=lambda p: (p[0], -p[1])):
        if first + words > done:
            labels.add(label)
            done = first + words
    return labels - {""}


def scan_text(text: bytes) -> dict:
    """All that :func:`scan_licenses` reports of one text."""
    words = plain_words(text)
    line = b" " + b" ".join(words) + b" "
    found = list(_automaton.iter(line.decode("latin-1"))) if words else []
    out = {"n_words": len(words), "n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "expressions": [], "score": 0.0}
    if not found:
        return out
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = np.searchsorted(spaces, [end for end, _ in found]) - [n for _, (n, _, _) in found]
    base = [(int(start), label) for start, (_, (_, label, counted)) in zip(starts, found) if counted]
    if base:
        out |= {"n_base": len(base), "first_word": min(base)[0], "last_word": max(base)[0]}
    # "cc by" within "cc by nc" says nothing of its own; base labels always stay.
    whole = _longest([(int(start), n, label) for start, (_, (n, label, _)) in zip(starts, found)])
    labels = whole | {label for _, label in base}
    scores = [freedom(label) for label in whole]
    if any(not label for _, (_, label, _) in found):
        for match in _TAG_LINE.finditer(text.lower()):
            expression = match[1].decode("utf-8", "replace").strip()
            parsed = evaluate_expression(expression)
            out["expressions"].append(expression)
            if parsed:
                labels |= parsed[0]
                scores.append(parsed[1])
    out["base_labels"] = ",".join(sorted({label for _, label in base}))
    out["labels"] = ",".join(sorted(labels))
    # Several notices bind together, so the strictest counts.
    out["score"] = min(scores, default=0.0)
    return out


_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("expressions", pa.list_(pa.string())),
        ("score", pa.float64()),
    ]
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every row of ``docs`` (``doc_id``, ``text``).

    ``n_base``, ``first_word`` and ``last_word`` tell how often and at which
    words (from 0) the base phrases stand; ``labels`` holds the sorted labels
    of all notices and tagged expressions; ``expressions`` the tagged
    expressions as they stand, lower-cased, also those that do not parse.
    ``score`` runs from 0 (no licence found, or no free use) to 1. A null text
    counts as empty: no words, no labels, score 0. Rows are judged one by one,
    so repeated rows give repeated results.
    """

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = [scan_text(text) for text in text_bytes(batch.column("text"))]
        columns = [batch.column("doc_id"), *(pa.array([r[f.name] for r in rows], f.type) for f in list(_SCHEMA)[1:])]
        yield pa.RecordBatch.from_arrays(columns, schema=_SCHEMA)

    return map_batches(
        documents_of(docs),
        scan,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, expressions array<string>, score double",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels and their places in every document."""
    return scan_licenses(with_parallelism(read_table(spark, folder, "documents")))
