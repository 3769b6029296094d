"""Finding every window of tokens that occurs more than once in a collection.

1. Every text is cut into segments (see :mod:`kinword.llm.segments`). Of equal
   segments only the earliest is kept on, at first within a task and then, after a
   shuffle by anchor, everywhere: all windows of the others are repeats.
2. An anchor left with a single segment is settled. The segments of the other
   anchors may still share some windows. Their tokens are fetched, shuffled by
   anchor and handed to ``compare``, which tells the repeated windows exactly.
3. An anchor with more segments than one task should hold, as at the edges of a
   passage that many texts share, is *crowded*. The windows of its segments are
   grouped by their 128-bit hashes instead, and the earliest of each group stays.
4. Each text gets back the windows that are *not* repeats, as runs.

The texts cross the network once; all else is a few bytes per segment. A text
that repeats thousands of times sends one row per task and segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinword.functions.runs import whole_runs
from kinword.llm.segments import find_segments
from kinword.llm.text import map_batches, text_bytes
from kinword.session import cut_lineage

#: Tokens that are cut into segments at a time.
GROUP_TOKENS = 1_000_000
#: Tokens of the segments that ``compare`` gets at a time. An anchor with more is
#: crowded.
SHARD_TOKENS = 1_500_000
_HIGH_16 = np.uint64(0xFFFF << 48)
#: Stands for a null ID, so that such rows are the earliest.
NO_ID = -(1 << 63)


@dataclass(frozen=True)
class Tokens:
    """How texts are read: their tokens and what counts as a repeat."""

    #: 64-bit hashes of the tokens of a text.
    codes: Callable[[bytes], np.ndarray]
    #: The tokens that ``compare`` gets, as unsigned numbers.
    raw: Callable[[bytes], np.ndarray]
    window: int
    gram: int
    #: Whether an earlier place in the same document counts.
    within: bool
    #: ``compare(tokens, ends, windows, documents, starts)`` flags the repeats among
    #: the windows of segments laid end to end, one flag per window.
    compare: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with numbers for names, but for ``doc_id`` and ``text``, so that no
    column has the name of one that is added on the way."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"given_{i}" for i, c in enumerate(docs.columns)))


def pack(start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return start.astype(np.int64) << 16 | windows


def unpack(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return runs >> 16, runs & 0xFFFF


def _segments(batches: Iterator[pa.RecordBatch], tokens: Tokens) -> Iterator[pa.RecordBatch]:
    """The earliest of equal segments in every group of texts."""

    def found(codes: list[np.ndarray], ids: list[int], offsets: list[int]) -> pa.RecordBatch:
        ends = np.cumsum([len(c) for c in codes])
        s = find_segments(np.concatenate(codes), ends, tokens.window, tokens.gram)
        document = np.array(ids, np.int64)[s.row]
        start = s.start - (ends - [len(c) for c in codes])[s.row] + np.array(offsets, np.int64)[s.row]
        anchor = (s.anchor >> np.uint64(32)).astype(np.uint32).view(np.int32)
        # 48 bits of each: the rest of the anchor leads the content, so both take no more room.
        content = (s.anchor << np.uint64(32) & _HIGH_16 | s.content >> np.uint64(16)).view(np.int64)
        order = np.lexsort((start, document, content, anchor))
        keep = order[_earliest(anchor[order], content[order], document[order], tokens.within)]
        columns = [anchor[keep], content[keep], document[keep], pack(start[keep], s.windows[keep])]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "document", "run"])

    codes, ids, offsets, held = [], [], [], 0
    for batch in batches:
        for text, document in zip(text_bytes(batch.column("text")), batch.column("_document").to_pylist()):
            every = tokens.codes(text)
            # Parts of a long text overlap, so that no window is cut.
            for offset in range(0, max(1, len(every) - tokens.window + 1), GROUP_TOKENS):
                part = every[offset : offset + GROUP_TOKENS + tokens.window - 1]
                if len(part) < tokens.window:
                    continue
                if held and held + len(part) > GROUP_TOKENS:
                    yield found(codes, ids, offsets)
                    codes, ids, offsets, held = [], [], [], 0
                codes.append(part)
                ids.append(document)
                offsets.append(offset)
                held += len(part)
    if codes:
        yield found(codes, ids, offsets)


def _earliest(anchor: np.ndarray, content: np.ndarray, document: np.ndarray, within: bool) -> np.ndarray:
    """Flags of the rows, sorted, that no equal segment comes before."""
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    if within:
        return new
    return document == document[np.flatnonzero(new)][np.cumsum(new) - 1]


def _settle(batches: Iterator[pa.RecordBatch], within: bool) -> Iterator[pa.RecordBatch]:
    """The earliest segments overall; ``open`` if their anchor has others.

    Rows come in order and are judged batch by batch, so that a segment may have any number
    of copies. A batch may end inside the rows of an anchor. Such an anchor is taken to
    be open, which costs a comparison but changes nothing.
    """
    segment = earliest = None
    for batch in batches:
        if not len(batch):
            continue
        high, content, document, run = (batch.column(c).to_numpy() for c in ("anchor", "content", "document", "run"))
        keep = _earliest(high, content, document, within)
        if segment == (high[0], content[0]):
            # The rest of a segment that an earlier batch began.
            rest = len(high) if high[-1] == high[0] and content[-1] == content[0] else np.argmax((high != high[0]) | (content != content[0]))
            keep[:rest] = False if within else document[:rest] == earliest
        else:
            rest = 0
        if rest < len(high):
            last = np.flatnonzero((high[rest:] != high[-1]) | (content[rest:] != content[-1]))
            earliest = document[rest + (last[-1] + 1 if len(last) else 0)]
        anchor = high.astype(np.int64) << 16 | content >> 48 & 0xFFFF
        cuts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]))
        many = content[cuts[1:] - 1] != content[cuts[:-1]]
        many[-1] = True
        many[0] |= segment is not None and segment[0] == high[0] and segment[1] >> 48 == content[0] >> 48
        segment = high[-1], content[-1]
        is_open = np.repeat(many, np.diff(cuts))
        columns = [pa.array(document[keep]), pa.array(run[keep]), pa.array(anchor[keep]), pa.array(is_open[keep])]
        yield pa.RecordBatch.from_arrays(columns, ["_document", "run", "anchor", "open"])


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Flags of the values that ``ordered`` holds."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _open_segments(
    batch: pa.RecordBatch, tokens: Tokens, crowded: np.ndarray, wanted: bool
) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """``anchor, document, run, tokens`` of the open segments whose anchor is
    crowded, or of those whose anchor is not."""
    has = pc.fill_null(pc.greater(pc.list_value_length(batch.column("open")), 0), False)
    batch = batch.filter(has)
    anchors = batch.column("open").flatten().field("anchor").to_numpy()
    chosen = iter((_among(anchors, crowded) == wanted).tolist())
    for text, document, segments in zip(text_bytes(batch.column("text")), batch.column("_document").to_pylist(), batch.column("open").to_pylist()):
        segments = [s for s in segments if next(chosen)]
        raw = tokens.raw(text) if segments else None
        for segment in segments:
            start, windows = segment["run"] >> 16, segment["run"] & 0xFFFF
            part = raw[start : start + windows + tokens.window - 1]
            # Another text under the same ID may be shorter.
            if len(part) == windows + tokens.window - 1:
                yield segment["anchor"], document, segment["run"], part


def _fetch(batches: Iterator[pa.RecordBatch], tokens: Tokens, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The tokens of all open segments, but for those of crowded anchors."""
    for batch in batches:
        out: list[tuple] = []
        size = 0
        for anchor, document, run, part in _open_segments(batch, tokens, crowded, False):
            out.append((anchor, document, run, part.tobytes()))
            size += part.nbytes
            if size > 4_000_000:
                yield _rows(out)
                out, size = [], 0
        if out:
            yield _rows(out)


def _hash_windows(batches: Iterator[pa.RecordBatch], tokens: Tokens, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every window of the open segments of crowded anchors, as a run of one."""

    def hashed() -> pa.RecordBatch:
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        count = np.array(counts)
        place = np.arange(len(halves)) - np.repeat(np.cumsum(count) - count, count)
        run = pack(np.repeat(np.array(starts, np.int64), count) + place, np.int64(1))
        columns = [halves[:, 0].copy(), halves[:, 1].copy(), np.repeat(np.array(documents, np.int64), count), run]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["low", "high", "_document", "run"])

    for batch in batches:
        digests, counts, documents, starts = [], [], [], []
        for _, document, run, part in _open_segments(batch, tokens, crowded, True):
            text, width = part.tobytes(), part.itemsize
            size = tokens.window * width
            digests += [xxhash.xxh3_128_digest(text[a : a + size]) for a in range(0, len(text) - size + 1, width)]
            counts.append(run & 0xFFFF)
            documents.append(document)
            starts.append(run >> 16)
            if len(digests) > 100_000:
                yield hashed()
                digests, counts, documents, starts = [], [], [], []
        if digests:
            yield hashed()


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["anchor", "_document", "run", "tokens"])


def _compare(batches: Iterator[pa.RecordBatch], tokens: Tokens, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows in the open segments."""
    width = tokens.raw(b"").itemsize

    def compared(tables: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(tables)
        document = table["_document"].to_numpy()
        start, windows = unpack(table["run"].to_numpy())
        raw = np.frombuffer(b"".join(table["tokens"].to_pylist()), f"u{width}")
        flags = tokens.compare(raw, np.cumsum(windows + tokens.window - 1), windows, document, start)
        row = np.repeat(np.arange(len(windows)), windows)
        place = np.arange(len(flags)) - np.repeat(np.cumsum(windows) - windows, windows)
        edge = np.ones(len(flags) + 1, bool)
        edge[1:-1] = (row[1:] != row[:-1]) | (flags[1:] != flags[:-1])
        cuts = np.flatnonzero(edge)
        first, length = cuts[:-1], np.diff(cuts)
        first, length = first[flags[first]], length[flags[first]]
        return pa.RecordBatch.from_arrays([pa.array(document[row[first]]), pa.array(pack(start[row[first]] + place[first], length))], ["_document", "run"])

    held, size = [], 0
    for table, cuts in whole_runs(batches, ["anchor"]):
        for a, b in _bundles(table["tokens"].combine_chunks(), cuts, width * shard_tokens):
            part = table.slice(a, b - a)
            bytes_here = pc.sum(pc.binary_length(part["tokens"])).as_py()
            if held and size + bytes_here > width * shard_tokens:
                yield compared(held)
                held, size = [], 0
            held.append(part)
            size += bytes_here
    if held:
        yield compared(held)


def _bundles(values: pa.Array, cuts: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole runs of at most ``limit`` bytes, or of one run."""
    total = np.concatenate([[0], np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False))])
    a = 0
    for previous, b in zip(cuts, cuts[1:]):
        if previous > a and total[b] - total[a] > limit:
            yield a, previous
            a = previous
    if len(cuts) > 1:
        yield a, cuts[-1]


def repeated_tokens(windows_kept: np.ndarray, windows_repeated: np.ndarray, n: int, window: int) -> np.ndarray:
    """Flags of the tokens of a text of ``n`` tokens that repeated windows cover."""
    if n < window:
        return np.zeros(n, bool)
    kept = np.zeros(n - window + 2, np.int32)
    for runs, sign in ((windows_kept, 1), (windows_repeated, -1)):
        start, length = unpack(runs)
        # Runs of another text under the same ID may reach too far.
        start = np.minimum(start, n - window + 1)
        np.add.at(kept, start, sign)
        np.add.at(kept, np.minimum(start + length, n - window + 1), -sign)
    repeated = np.flatnonzero(np.cumsum(kept[:-1]) <= 0)
    cover = np.zeros(n + 1, np.int32)
    cover[repeated] += 1
    cover[repeated + window] -= 1
    return np.cumsum(cover[:-1]) > 0


def _earliest_windows(windows: DataFrame, within: bool) -> DataFrame:
    """Of equal windows the earliest or, unless ``within``, all of the earliest document."""
    if within:
        return windows.groupBy("low", "high").agg(F.min(F.struct("_document", "run")).alias("first")).select("first.*")
    of_document = windows.groupBy("low", "high", "_document").agg(F.collect_set("run").alias("runs"))
    first = of_document.groupBy("low", "high").agg(F.min(F.struct("_document", "runs")).alias("first"))
    return first.select("first._document", F.explode("first.runs").alias("run"))


def _in_tasks(df: DataFrame, fn: Callable[..., Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` that gives freed memory back when a task ends, since workers live on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fn(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def with_repeats(docs: DataFrame, tokens: Tokens, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """``docs`` with ``_kept`` and ``_repeated``: packed runs of windows.

    A window of a text is a repeat if ``_repeated`` holds it or ``_kept`` does not.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = docs.withColumn("_document", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)))
    cut = _in_tasks(named.select("_document", "text"), lambda b: _segments(b, tokens), "anchor int, content bigint, document bigint, run bigint")
    settled = (
        cut.repartition(parts, "anchor")
        .sortWithinPartitions("anchor", "content", "document", "run")
        .mapInArrow(lambda b: _settle(b, tokens.within), "_document bigint, run bigint, anchor bigint, open boolean")
    )
    runs = cut_lineage(
        settled.groupBy("_document").agg(
            F.collect_list("run").alias("_kept"), F.collect_list(F.when(F.col("open"), F.struct("anchor", "run"))).alias("open")
        )
    )
    segments = runs.select("_document", F.explode("open").alias("segment")).select("_document", "segment.*")
    length = F.sum(F.col("run").bitwiseAND(0xFFFF) + F.lit(tokens.window - 1))
    sizes = segments.groupBy("anchor").agg(length.alias("tokens"))
    crowded = np.sort(sizes.where(F.col("tokens") > shard_tokens).select("anchor").toArrow()["anchor"].to_numpy())
    shipped = spark.sparkContext.broadcast(crowded)
    # All joins read this one exchange of the texts.
    texts = named.repartition(parts, "_document")
    kept = texts.join(runs.hint("shuffle_hash"), "_document", "left")
    fields = "anchor bigint, _document bigint, run bigint, tokens binary"
    fetched = _in_tasks(kept, lambda b: _fetch(b, tokens, shipped.value), fields)
    by_anchor = fetched.repartition(parts, "anchor").sortWithinPartitions("anchor")
    compared = _in_tasks(by_anchor, lambda b: _compare(b, tokens, shard_tokens), "_document bigint, run bigint")
    if not len(crowded):
        repeated = compared.groupBy("_document").agg(F.collect_list("run").alias("_repeated"))
        return kept.drop("open").join(repeated.hint("shuffle_hash"), "_document", "left").drop("_document")

    def in_crowd(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield batch.filter(pa.array(_among(batch.column("anchor").to_numpy(), shipped.value))).select(["_document", "run"])

    # Segments of crowded anchors are taken back whole, then their earliest windows are kept.
    windows = _in_tasks(kept, lambda b: _hash_windows(b, tokens, shipped.value), "low bigint, high bigint, _document bigint, run bigint")
    gone = compared.union(map_batches(segments, in_crowd, "_document bigint, run bigint"))
    marks = gone.withColumn("first", F.lit(False)).union(_earliest_windows(windows, tokens.within).withColumn("first", F.lit(True)))
    repeated = marks.groupBy("_document").agg(
        F.collect_list(F.when(~F.col("first"), F.col("run"))).alias("_repeated"), F.collect_list(F.when(F.col("first"), F.col("run"))).alias("_first")
    )
    joined = kept.drop("open").join(repeated.hint("shuffle_hash"), "_document", "left")
    return joined.withColumn("_kept", F.coalesce(F.concat("_kept", "_first"), "_kept")).drop("_document", "_first")
