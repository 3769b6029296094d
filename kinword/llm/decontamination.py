"""Finding benchmark questions and answers inside training documents.

A *window* is a run of 13 words of a benchmark item (the whole item if it is
shorter). Each word inside an occurrence of a window is hit. One Aho-Corasick
automaton reads every document once. It does not hold all windows, but the items cut into
blocks of seven words: every window has a whole block inside, so a document can only hold a
window where it holds a block, and the words around the block tell which. A word is
written with three symbols, so the automaton has at most three nodes for each word of the
benchmark. Words are compared after lower-casing A-Z and dropping punctuation; the places
found are mapped back to character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.llm.text import Shipped, documents_of, map_batches, plain_words, text_bytes, word_mask
from kinword.session import cut_lineage
from kinword.sources.tables import read_table, with_parallelism

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in twenty is hit.
CONTAMINATED_SHARE = 20
#: Benchmark text that one automaton may hold: about 900 MB in every worker. Larger
#: benchmarks take several automata, one after the other; each reads the documents
#: once and writes out only its hits.
AUTOMATON_TEXT_BYTES = 20_000_000
#: Windows that are looked up at a time.
STEP = 1 << 16
#: Windows of an item that always share an automaton. Longer items are divided.
PIECE_WINDOWS = 1000

_MARKS = {
    "items": pa.list_(pa.string()),
    "n_words": pa.int64(),
    "n_hit": pa.int64(),
    "spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
}


#: Symbols of a word. Each place has 256 of its own, so that no match begins inside a word.
SYMBOLS = 3
_UNKNOWN = "\0" * SYMBOLS


def _symbols(number: int) -> str:
    return chr(256 + (number >> 16)) + chr(512 + (number >> 8 & 255)) + chr(768 + (number & 255))


class BenchmarkWindows:
    """The windows of benchmark items, given as ``(item_id, text)``."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW_WORDS) -> None:
        self.window = window
        #: Of any window, one block that starts at a multiple of its length lies inside.
        self.block = (window + 1) // 2
        self._names = [item_id for item_id, _ in items]
        self._symbols: dict[bytes, str] = {}
        self._automaton = ahocorasick.Automaton()
        short: dict[str, set[int]] = {}
        long: list[np.ndarray] = []
        owners: list[int] = []
        is_block = (True, 0, frozenset())
        for owner, (_, text) in enumerate(items):
            words = plain_words(text)
            for word in words:
                if word not in self._symbols:
                    # Zero is left for words that no item holds.
                    self._symbols[word] = _symbols(len(self._symbols) + 1)
            line = "".join([self._symbols[w] for w in words])
            if len(words) >= window:
                long.append(self._word_numbers(line))
                owners.append(owner)
                size = SYMBOLS * self.block
                for at in range(0, len(line) - size + 1, size):
                    self._automaton.add_word(line[at : at + size], is_block)
            elif words:
                short.setdefault(line, set()).add(owner)
        for line, of in short.items():
            self._automaton.add_word(line, (line in self._automaton, len(line) // SYMBOLS, frozenset(of)))
        self._automaton.make_automaton()
        keys = np.concatenate([self._keys(words, np.arange(len(words) - window + 1)) for words in long] or [self._keys(np.zeros(window, np.uint32), np.arange(0))])
        owner = np.repeat(np.array(owners, np.int32), [len(words) - window + 1 for words in long])
        order = np.argsort(keys, kind="stable")
        keys, self._owner = keys[order], owner[order]
        self._begins = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1], [True]]))
        self._windows = keys[self._begins[:-1]]

    @staticmethod
    def _word_numbers(line: str) -> np.ndarray:
        symbols = np.frombuffer(line.encode("utf-32-le"), np.uint32).reshape(-1, SYMBOLS) & 255
        return symbols[:, 0] << 16 | symbols[:, 1] << 8 | symbols[:, 2]

    def _keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The windows at ``starts`` as byte strings of equal length."""
        rows = np.lib.stride_tricks.sliding_window_view(words, self.window)[starts]
        return np.ascontiguousarray(rows).view(f"S{4 * self.window}").reshape(-1)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """A flag for every word inside an occurrence, and the items that occur."""
        n = len(words)
        hit, near = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
        if not n or not len(self._automaton):
            return np.zeros(n, bool), set()
        symbols = self._symbols.get
        line = "".join([symbols(w, _UNKNOWN) for w in words])
        found: set[int] = set()
        blocks = []
        for last, (is_block, length, owners) in self._automaton.iter(line):
            after = (last + 1) // SYMBOLS
            if is_block:
                blocks.append(after - self.block)
            if length:
                hit[after - length] += 1
                hit[after] -= 1
                found |= owners
        if blocks and n >= self.window:
            # Windows around a block start with it or up to a few words before.
            at = np.array(blocks)
            np.add.at(near, np.maximum(at - (self.window - self.block), 0), 1)
            np.add.at(near, at + 1, -1)
            starts = np.flatnonzero(np.cumsum(near[: n - self.window + 1]) > 0)
            text = self._word_numbers(line)
            for step in range(0, len(starts), STEP):
                start = starts[step : step + STEP]
                keys = self._keys(text, start)
                place = np.minimum(np.searchsorted(self._windows, keys), len(self._windows) - 1)
                same = self._windows[place] == keys
                np.add.at(hit, start[same], 1)
                np.add.at(hit, start[same] + self.window, -1)
                for window in np.unique(place[same]).tolist():
                    found.update(self._owner[self._begins[window] : self._begins[window + 1]].tolist())
        return np.cumsum(hit)[:-1] > 0, {self._names[i] for i in found} - {None}


def hit_spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the original text that runs of hit words take up."""
    inside = np.frombuffer(b" " + word_mask(text) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    runs = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    # Characters before a byte: bytes that do not continue a character.
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [
        {"start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])} for a, b in zip(runs[::2], runs[1::2])
    ]


def _item_parts(benchmark: DataFrame, window: int, limit: int) -> list[DataFrame]:
    """The benchmark in parts of about ``limit`` bytes at most, each small enough to ship.

    Pieces of a long item overlap, so that no window is cut.
    """

    def divide(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for item_id, text in zip(batch.column("item_id").to_pylist(), text_bytes(batch.column("text"))):
            words = plain_words(text)
            starts = range(0, max(1, len(words) - window + 1), PIECE_WINDOWS) if words else []
            pieces = [b" ".join(words[a : a + PIECE_WINDOWS + window - 1]).decode() for a in starts]
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(pieces), pa.string()), pa.array(pieces, pa.string())], ["item_id", "text"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    pieces = map_batches(items, divide, "item_id string, text string").distinct()
    total = pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // limit
    return [pieces.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) for part in range(parts)]


def mark_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_TEXT_BYTES
) -> DataFrame:
    """All columns of ``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans``,
    which replace columns of those names.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``. One row
    comes back for every row of ``docs``. A null or wordless text has no words and
    no hits; an item without words has no windows; windows of an item without ID
    are hit but name no item; repeated items count once per ID.

    A benchmark of more than ``automaton_bytes`` is split over several automata.
    The documents are then read once for each of them.
    """
    given = docs.drop("n_words", "n_hit", "items", "spans")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema.fields)
    schema = f"{types}, items array<string>, n_words bigint, n_hit bigint, spans array<struct<start:bigint,end:bigint>>"
    columns = given.columns

    def ship(part: DataFrame) -> Shipped:
        items = [(r["item_id"], r["text"].encode()) for r in part.collect()]
        return Shipped(docs.sparkSession, items, partial(BenchmarkWindows, window=window))

    parts = _item_parts(benchmark, window, automaton_bytes)
    if len(parts) == 1:
        shipped = ship(parts[0])

        def mark(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            windows = shipped.get()
            yield _with_marks(batch, columns, (windows.find(plain_words(text)) for text in text_bytes(batch.column("text"))))

        return map_batches(given, mark, schema)

    # Written out one by one: chained in one stage, all automata would be in memory together.
    hits = reduce(DataFrame.union, [cut_lineage(_hits(given.select("text"), ship(part))) for part in parts])
    # Numbers for names, so that no column has the name of one that is added.
    given = given.toDF(*(c if c == "text" else f"given_{i}" for i, c in enumerate(columns)))
    by_text = hits.groupBy("_digest").agg(F.collect_list("hit").alias("_hits"), F.flatten(F.collect_list("items")).alias("_names"))
    joined = given.withColumn("_digest", F.sha2(F.col("text").cast("binary"), 256)).join(by_text, "_digest", "left")
    joined = joined.select(*given.columns, "_hits", "_names")

    def merge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        def merged() -> Iterator[tuple[np.ndarray, set[str]]]:
            for text, packed, names in zip(text_bytes(batch.column("text")), batch.column("_hits"), batch.column("_names")):
                hit = np.zeros(len(plain_words(text)), bool)
                for bits in packed.as_py() or []:
                    hit |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(hit)) > 0
                yield hit, set(names.as_py() or [])

        yield _with_marks(batch, columns, merged())

    return map_batches(joined, merge, schema)


def _hits(texts: DataFrame, shipped: Shipped) -> DataFrame:
    """``_digest, hit, items`` of every different text that holds a window."""

    def find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        windows = shipped.get()
        rows = {}
        for text in text_bytes(batch.column("text")):
            hit, items = windows.find(plain_words(text))
            if hit.any():
                rows[sha256(text).hexdigest()] = np.packbits(hit).tobytes(), sorted(items)
        columns = [pa.array(rows, pa.string()), pa.array([h for h, _ in rows.values()], pa.binary())]
        names = pa.array([i for _, i in rows.values()], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([*columns, names], ["_digest", "hit", "items"])

    found = map_batches(texts, find, "_digest string, hit binary, items array<string>")
    return found.groupBy("_digest").agg(F.first("hit").alias("hit"), F.first("items").alias("items"))


def _with_marks(batch: pa.RecordBatch, given: list[str], found: Iterator[tuple[np.ndarray, set[str]]]) -> pa.RecordBatch:
    rows = []
    for text, (hit, items) in zip(text_bytes(batch.column("text")), found):
        n_hit = int(hit.sum())
        rows.append((sorted(items), len(hit), n_hit, hit_spans(text, hit) if n_hit else []))
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), _MARKS.values())] if rows else [pa.array([], t) for t in _MARKS.values()]
    return pa.RecordBatch.from_arrays([*batch.columns[: len(given)], *columns], [*given, *_MARKS])


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (F.lit(CONTAMINATED_SHARE) * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds, and which items."""
    docs = documents_of(with_parallelism(read_table(spark, folder, "documents")))
    marked = mark_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "spans",
    )
