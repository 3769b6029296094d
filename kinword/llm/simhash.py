"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up the word triples of a text in 64 bits; texts that share
most triples differ in few bits. Fingerprints that differ in at most three
bits are linked, and linked documents form groups.

Two such fingerprints agree in at least three of six bit ranges, so they meet in
one of the twenty groups of fingerprints that agree in three given ranges.
Inside a group a table holds the distance of every fingerprint to a set of
pivots. By the triangle inequality the distances of linked fingerprints to any
pivot differ by at most three, which discards nearly all pairs; the rest are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.functions.runs import whole_runs
from kinword.llm.text import documents_of, map_batches, text_bytes
from kinword.operators.components import component_roots
from kinword.session import cut_lineage
from kinword.sources.tables import read_table, with_parallelism

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
PIVOTS = 32
#: Words of a long text that are hashed at a time.
CHUNK_WORDS = 100_000
#: A group of more fingerprints is split by the bits in which it may differ.
GROUP_SIZE = 2048

_pivots = np.random.default_rng(64).integers(0, 1 << 64, PIVOTS, np.uint64)


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK_WORDS):
        part = words[start : min(start + CHUNK_WORDS, n) + shingle - 1]
        texts = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(part) >= shingle else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(t, HASH_SEED) for t in texts], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every row, as a signed number."""

    def hash_texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = np.array([fingerprint(text, shingle) for text in text_bytes(batch.column("text"))], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return map_batches(documents_of(docs), hash_texts, "doc_id bigint, fp bigint")


def _range_masks(parts: int = 6) -> list[int]:
    """Masks of all choices of ``parts - MOST_BITS`` out of ``parts`` bit ranges."""
    cuts = [64 * i // parts for i in range(parts + 1)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(choice) for choice in combinations(ranges, parts - MOST_BITS)]


def linked_groups(found: np.ndarray, most_bits: int = MOST_BITS) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Fingerprints with one they are linked to, directly or through others.

    ``found`` are distinct. From each fingerprint not yet reached, the search
    goes on to all that are linked to it and not yet reached either, so the
    output is never longer than the input.
    """
    table = np.bitwise_count(found[:, None] ^ _pivots).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    found, table = found[order], table[order]
    while len(found) > 1:
        root = found[0]
        frontier, rest, near = found[:1], found[1:], table[:1]
        rest_table = table[1:]
        reached = []
        while len(frontier) and len(rest):
            one, at = frontier[0], near[0]
            frontier, near = frontier[1:], near[1:]
            # The table is sorted by the first pivot: only a stretch can match.
            low, high = np.searchsorted(rest_table[:, 0], [at[0] - most_bits, at[0] + most_bits + 1])
            close = low + np.flatnonzero(np.abs(rest_table[low:high] - at).max(1, initial=0) <= most_bits)
            close = close[np.bitwise_count(rest[close] ^ one) <= most_bits]
            if len(close):
                frontier, near = np.concatenate([frontier, rest[close]]), np.concatenate([near, rest_table[close]])
                reached.append(rest[close])
                rest, rest_table = np.delete(rest, close), np.delete(rest_table, close, 0)
        if reached:
            yield np.concatenate(reached), root
        found, table = rest, rest_table


def _split_and_link(found: np.ndarray, free: int, most_bits: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """As :func:`linked_groups`, for groups of any size.

    ``free`` masks the bits in which the fingerprints may differ. Cut into one
    more part than there are differing bits, they agree in at least one part.
    """
    bits = [1 << i for i in range(64) if free >> i & 1]
    if len(found) <= GROUP_SIZE or len(bits) <= most_bits:
        yield from linked_groups(found, most_bits)
        return
    for part in range(most_bits + 1):
        mask = sum(bits[part :: most_bits + 1])
        keys = found & np.uint64(mask)
        order = np.argsort(keys, kind="stable")
        cuts = [0, *(np.flatnonzero(np.diff(keys[order])) + 1), len(found)]
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                yield from _split_and_link(found[order[a:b]], free & ~mask, most_bits)


def linked_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``u, v``: links that join all fingerprints (``fp``) of a component."""
    masks = _range_masks()
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("agreed")) for i, m in enumerate(masks)))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_runs(batches, ["choice", "agreed"]):
            found, choices = table["fp"].to_numpy().view(np.uint64), table["choice"].to_numpy()
            u, v = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            sizes = np.diff(cuts)
            pairs = cuts[:-1][sizes == 2]
            close = pairs[np.bitwise_count(found[pairs] ^ found[pairs + 1]) <= most_bits]
            u.append(found[close])
            v.append(found[close + 1])
            for k in np.flatnonzero(sizes > 2):
                free = ~masks[choices[cuts[k]]] & (1 << 64) - 1
                for reached, root in _split_and_link(found[cuts[k] : cuts[k + 1]], free, most_bits):
                    u.append(reached)
                    v.append(np.full(len(reached), root))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in (u, v)], ["u", "v"])

    placed = distinct.select("fp", F.explode(keys).alias("_k")).select("fp", "_k.choice", "_k.agreed")
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        placed.repartition(parts, "choice", "agreed")
        .sortWithinPartitions("choice", "agreed")
        .mapInArrow(link, "u bigint, v bigint")
    )


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fp, component_id``: the group of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links.
    Null and wordless texts have fingerprint 0 and are linked like all others.
    A null ID takes part but never names a group; a group without any ID has a
    null ``component_id``. ``most_bits`` may be at most three.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    marked = cut_lineage(fingerprints(docs, shingle))
    firsts = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = component_roots(linked_fingerprints(firsts.select("fp"), most_bits)).withColumnRenamed("u", "fp")
    rooted = firsts.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(names, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one that names it.

    Rows that share an ID are one document and stay or go together. Rows
    without ID always stay.
    """
    groups = near_duplicate_groups(docs, shingle, most_bits)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(with_parallelism(read_table(spark, folder, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
