"""Removing passages of 13 words or more that repeat across documents.

Repeats are the deep internal nodes of a suffix tree over the words: a node at
depth 13 or below stands for a passage that occurs more than once. It is a maximal
repeat if its places also differ in the word before. No tree of the whole
collection is ever built. Suffixes are split by prefixes, which grow word by word
until each group fits in memory, and every group has a subtree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.llm.repeats import Tokens, numbered, repeated_tokens, with_repeats
from kinword.llm.text import documents_of, map_batches, spaced_words, text_bytes
from kinword.sources.tables import read_table, with_parallelism

REPEAT_WORDS = 13
ANCHOR_WORDS = 4
#: Suffixes of one subtree. Each takes about 200 bytes while it is built.
SUBTREE_SUFFIXES = 250_000
#: Words that all leaves of a growing subtree read at a time.
SUBTREE_WORDS = 2_000_000


def word_codes(text: bytes) -> np.ndarray:
    words = spaced_words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def prefix_groups(words: np.ndarray, suffixes: np.ndarray, depth: int, size: int = SUBTREE_SUFFIXES, prefix: int = 0) -> Iterator[np.ndarray]:
    """Suffixes by prefix, each group of at most ``size`` or with ``depth`` words in
    common. Groups of short prefixes that fit together stay together."""
    if len(suffixes) <= size or prefix == depth:
        yield suffixes
        return
    following = words[suffixes + prefix]
    order = np.argsort(following, kind="stable")
    suffixes, following = suffixes[order], following[order]
    cuts = np.flatnonzero(np.concatenate([[True], following[1:] != following[:-1], [True]])).tolist()
    start = 0
    for previous, end in zip(cuts, cuts[1:]):
        if previous > start and end - start > size:
            yield from prefix_groups(words, suffixes[start:previous], depth, size, prefix + 1 if previous - start > size else prefix)
            start = previous
        if end - start > size:
            yield from prefix_groups(words, suffixes[start:end], depth, size, prefix + 1)
            start = end
    if start < cuts[-1]:
        yield suffixes[start:]


def suffix_subtree(words: np.ndarray, suffixes: np.ndarray, lengths: np.ndarray, room: int = SUBTREE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The subtree of some suffixes: its leaves from left to right, and the words that
    each leaf has in common with the one to its left.

    The second is the depth of the node at which the two paths part, so both
    together hold every internal node. The tree grows from its root: all leaves that
    still share their path read their next words at once, the more words the fewer
    leaves are left.
    """
    order, common = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)
    active, node, depth = order.copy(), np.zeros(len(suffixes), np.int64), 0
    while len(active) > 1:
        width = max(1, min(room // len(active), 4 + depth, int(lengths[order[active]].max()) - depth))
        leaves = order[active]
        at = depth + np.arange(width)
        inside = at < lengths[leaves][:, None]
        following = np.where(inside, words[np.where(inside, suffixes[leaves][:, None] + at, 0)], 0)
        sort = np.lexsort((*following.T[::-1], node))
        following, leaves = following[sort], leaves[sort]
        order[active] = leaves
        differs = following[1:] != following[:-1]
        parts = differs.any(1)
        shorter = np.minimum(lengths[leaves][1:], lengths[leaves][:-1])
        together = node[1:] == node[:-1]
        shared = np.minimum(depth + np.where(parts, differs.argmax(1), width), shorter)
        common[active[1:][together]] = shared[together]
        depth += width
        # Nodes with one leaf are done, and so are those whose leaves have all ended.
        begins = np.flatnonzero(np.append(True, ~together | parts))
        sizes = np.diff(np.append(begins, len(active)))
        on = (sizes > 1) & (np.maximum.reduceat(lengths[leaves], begins) > depth)
        node = np.repeat(np.arange(len(begins)), sizes)
        active, node = active[on[node]], node[on[node]]
    return order, common


def maximal_repeats(common: np.ndarray, turns: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Internal nodes of at least ``depth`` words that no word before them extends:
    for every depth the leaves below such nodes and where those of each node begin.

    ``turns`` flags the leaves whose text goes on to the left in another way than
    that of the leaf to their left.
    """
    deep = common >= depth
    chosen = np.flatnonzero(deep | np.append(deep[1:], False))
    common, turns = common[chosen], turns[chosen]
    for words in np.unique(common[common >= depth]).tolist():
        begins = np.flatnonzero(common < words)
        inner = common >= words
        maximal = np.logical_or.reduceat(common == words, begins) & np.logical_or.reduceat(turns & inner, begins)
        counts = np.diff(np.append(begins, len(common)))
        if maximal.any():
            yield words, chosen[np.repeat(maximal, counts)], np.cumsum(np.append(0, counts[maximal]))[:-1]


def repeated_passages(
    words: np.ndarray, ends: np.ndarray, windows: np.ndarray, documents: np.ndarray, starts: np.ndarray, size: int = REPEAT_WORDS
) -> np.ndarray:
    """Flags of the windows of ``size`` words that an earlier document holds too.

    ``words`` are hashes of the words of pieces of documents, laid end to end.
    """
    row = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    suffixes = np.concatenate([[0], ends[:-1]])[row] + offset
    window_at = np.full(len(words) + 1, -1, np.int64)
    window_at[suffixes] = np.arange(len(row))
    rank = np.unique(documents, return_inverse=True)[1][row]
    # One more where a repeated stretch of windows begins, one less behind its end.
    edges = np.zeros(len(row) + 1, np.int64)
    for group in prefix_groups(words, suffixes, size):
        order, common = suffix_subtree(words, group, ends[row[window_at[group]]] - group)
        leaves = group[order]
        window = window_at[leaves]
        opens, before = offset[window] == 0, words[leaves - 1]
        turns = np.append(True, (before[1:] != before[:-1]) | opens[1:] | opens[:-1])
        for depth, below, begins in maximal_repeats(common, turns, size):
            holder = rank[window[below]]
            first = np.repeat(np.minimum.reduceat(holder, begins), np.diff(np.append(begins, len(below))))
            later = window[below][holder > first]
            edges[later] += 1
            edges[later + depth - size + 1] -= 1
    return np.cumsum(edges[:-1]) > 0


_TOKENS = Tokens(codes=word_codes, raw=word_codes, window=REPEAT_WORDS, gram=ANCHOR_WORDS, within=False, compare=repeated_passages)


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with ``kept string``, ``n_words`` and ``removed``;
    they replace columns of those names.

    ``docs`` needs ``doc_id`` and ``text``. A word goes if it lies in a passage of
    13 words that also starts in a document with a smaller ID; passages are judged
    on the texts as given. ``kept`` holds the other words, joined by single spaces,
    ``removed`` the ranges of words that went. A null text has no words. A null ID
    counts as the smallest. Rows that share an ID count as one document and take
    nothing from each other.
    """
    docs = docs.drop("kept", "n_words", "removed")
    marked = with_repeats(numbered(docs), _TOKENS)
    given = numbered(docs).columns
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    names = docs.columns
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        kept, counts, removed = [], [], []
        for text, keep, repeat in zip(text_bytes(batch.column("text")), batch.column("_kept"), batch.column("_repeated")):
            words = spaced_words(text)
            runs = [v.values.to_numpy() if v.is_valid else np.zeros(0, np.int64) for v in (keep, repeat)]
            gone = repeated_tokens(*runs, len(words), REPEAT_WORDS)
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            stays = [w for a, b in zip([0, *edges[1::2]], [*edges[::2], len(words)]) for w in words[a:b]]
            kept.append(b" ".join(stays).decode())
            counts.append(len(words))
        columns = [*(batch.column(c) for c in given), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, span)]
        yield pa.RecordBatch.from_arrays(columns, [*names, "kept", "n_words", "removed"])

    return map_batches(marked, cut, f"{types}, kept string, n_words bigint, removed array<struct<start:bigint,end:bigint>>")


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages are cut out."""
    cut = cut_repeated_passages(documents_of(with_parallelism(read_table(spark, folder, "documents"))))
    return cut.select(
        "doc_id",
        "n_words",
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["start"]).alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
