"""Removing byte strings that repeat anywhere in a collection of texts.

Every stretch of 100 bytes that also starts earlier, in a document with a
smaller ID or further up in the same one, is cut out. The stretches that
repeat are found with suffix arrays: shards of text that may share some are put
in suffix order by induced sorting, where equal stretches stand next to each other
with a common prefix of 100 bytes or more. A shard is sorted in memory and has a
bounded size; Spark's shuffle deals the text out to the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.llm.induced_sort import sorted_suffixes
from kinword.llm.repeats import Tokens, numbered, repeated_tokens, with_repeats
from kinword.llm.text import documents_of, map_batches, text_bytes
from kinword.sources.tables import read_table, with_parallelism

REPEAT_BYTES = 100
#: Bytes of an anchor. Longer ones meet by chance less often, shorter ones make
#: fewer segments.
ANCHOR_BYTES = 32

_byte_codes = np.random.default_rng(100).integers(0, 1 << 64, 256, np.uint64)


def later_windows(order: np.ndarray, new: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Flags of the windows that a window of smaller rank in their class precedes.

    ``order`` lists the windows class by class, ``new`` marks where classes
    begin in it.
    """
    later = np.zeros(len(rank), bool)
    if len(order):
        begins = np.flatnonzero(new)
        ranks = rank[order]
        later[order] = ranks > np.repeat(np.minimum.reduceat(ranks, begins), np.diff(np.append(begins, len(order))))
    return later


def repeated_stretches(
    text: np.ndarray, ends: np.ndarray, windows: np.ndarray, documents: np.ndarray, starts: np.ndarray, size: int = REPEAT_BYTES
) -> np.ndarray:
    """Flags of the windows of ``size`` bytes that start earlier elsewhere.

    ``text`` holds pieces of documents, of which ``ends``, ``windows``,
    ``documents`` and ``starts`` tell the end, the number of windows, the ID and
    the place in the document.
    """
    row = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    begins = np.concatenate([[0], ends[:-1]])
    window_at = np.full(len(text) + 1, -1, np.int64)
    window_at[begins[row] + offset] = np.arange(len(row))
    order, classes, number = [], [], 0
    for suffixes, common in sorted_suffixes(text, size):
        number_of = number + np.cumsum(common < size)
        number = number_of[-1]
        found = window_at[suffixes]
        order.append(found[found >= 0])
        classes.append(number_of[found >= 0])
    order, classes = np.concatenate(order), np.concatenate(classes)
    document = np.unique(documents, return_inverse=True)[1].astype(np.int64)
    return later_windows(order, np.diff(classes, prepend=-1) != 0, document[row] << 40 | starts[row] + offset)


_TOKENS = Tokens(
    codes=lambda text: _byte_codes[np.frombuffer(text, np.uint8)],
    raw=lambda text: np.frombuffer(text, np.uint8),
    window=REPEAT_BYTES,
    gram=ANCHOR_BYTES,
    within=True,
    compare=repeated_stretches,
)


def whole_characters(text: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` widened to all bytes of every UTF-8 character it touches."""
    begins = np.flatnonzero((text & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, begins), np.diff(np.append(begins, len(text))))


def cut_repeated_bytes(docs: DataFrame, characters: bool = False) -> DataFrame:
    """All columns of ``docs`` with ``kept binary`` and ``removed``, the byte
    ranges cut out of ``text``; they replace columns of those names.

    With ``characters``, a character goes if any of its bytes does, so that ``kept``
    stays valid text.

    ``docs`` needs ``doc_id`` and ``text``. Repeats are judged on the texts as
    given, not on what is left of them, and never reach from one document into
    the next. A null text counts as empty. A null ID counts as the smallest.
    IDs should be unique: equal rows are judged as one and all keep what the
    first would, and of different texts under one ID, each may keep repeats.
    """
    docs = docs.drop("kept", "removed")
    marked = with_repeats(numbered(docs), _TOKENS)
    given = numbered(docs).columns
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    names = docs.columns
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        kept, removed = [], []
        for text, keep, repeat in zip(text_bytes(batch.column("text")), batch.column("_kept"), batch.column("_repeated")):
            gone = repeated_tokens(_runs(keep), _runs(repeat), len(text), REPEAT_BYTES)
            if characters and gone.any():
                gone = whole_characters(np.frombuffer(text, np.uint8), gone)
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if edges else text)
        columns = [*(batch.column(c) for c in given), pa.array(kept, pa.binary()), pa.array(removed, span)]
        yield pa.RecordBatch.from_arrays(columns, [*names, "kept", "removed"])

    return map_batches(marked, cut, f"{types}, kept binary, removed array<struct<start:bigint,end:bigint>>")


def _runs(value: pa.ListScalar) -> np.ndarray:
    return value.values.to_numpy() if value.is_valid else np.zeros(0, np.int64)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated byte strings are cut out."""
    cut = cut_repeated_bytes(documents_of(with_parallelism(read_table(spark, folder, "documents"))))
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + length).cast("bigint").alias("n_bytes"),
        length.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
