"""Helpers shared by the text operators: words and batches of documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Digits, letters and everything beyond ASCII make words; A-Z are lower-cased
# and any other byte becomes a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def word_mask(text: bytes) -> bytes:
    """The text with every byte outside a word replaced by a space."""
    return text.translate(_WORD_BYTES)


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of characters other than space, tab, LF, VT, FF and CR."""
    return text.split()


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """UTF-8 bytes of every value of a string column; null gives no bytes.

    Values are turned into Python objects a few at a time, so a batch of long
    texts is not held twice.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    for chunk in chunks:
        for start in range(0, len(chunk), 64):
            for value in chunk.slice(start, 64).cast(pa.binary()).to_pylist():
                yield value or b""


def map_batches(
    df: DataFrame, fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` over single batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from fn(batch)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def documents_of(df: DataFrame) -> DataFrame:
    """Only the two columns that the text operators read."""
    return df.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


_built: dict[str, Any] = {}


class Shipped:
    """A broadcast value from which every worker process builds something once,
    such as an automaton from its phrases. A process keeps the latest two."""

    def __init__(self, spark: SparkSession, value: Any, build: Callable[[Any], Any]) -> None:
        self._key = uuid.uuid4().hex
        self._value = spark.sparkContext.broadcast(value)
        self._build = build

    def get(self) -> Any:
        if self._key not in _built:
            for old in list(_built)[:-1]:
                del _built[old]
            _built[self._key] = self._build(self._value.value)
        return _built[self._key]
