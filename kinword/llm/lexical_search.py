"""Ranked lexical search: the documents that best match each of many queries.

Documents are indexed in shards, each built by the task that reads them. A shard
holds one list of postings per query term, cut into compressed blocks that
tell the highest count of the term and the shortest document inside. These give an upper
bound of what a block, and so its whole list, can add to a score.

A query goes through a shard with Block-Max MaxScore. Terms whose bounds together stay
below the score of the worst document kept so far are not essential: a document
must hold another term to matter. Only essential lists are read in full. For the
documents found there, the other lists are asked from the strongest to the weakest, and
a document whose block bounds cannot lift it far enough is dropped before any block
is decompressed. The best documents of all shards are merged in the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinword.llm.text import Shipped, documents_of, map_batches, plain_words, text_bytes
from kinword.session import write_out
from kinword.sources.tables import read_table, with_parallelism

BEST = 20
BLOCK_POSTINGS = 128
#: Documents whose scores are added up at a time.
WINDOW_DOCUMENTS = 4096
#: A shard is closed once it holds this many documents or postings.
SHARD_DOCUMENTS = 1 << 16
SHARD_POSTINGS = 1 << 21
#: Query text that is searched for at a time; more takes several searches.
QUERY_BYTES = 32 << 20

_BLOCK = pa.struct(
    [
        ("term", pa.int32()),
        ("first", pa.int32()),
        ("count", pa.int32()),
        ("most", pa.int64()),
        ("shortest", pa.int64()),
        ("end", pa.int64()),
    ]
)
_SHARD = pa.schema(
    [
        ("n_documents", pa.int64()),
        ("n_words", pa.int64()),
        ("ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("blocks", pa.list_(_BLOCK)),
        ("postings", pa.binary()),
    ]
)
_SHARD_DDL = (
    "n_documents bigint, n_words bigint, ids array<bigint>, lengths array<bigint>, blocks array<struct<"
    "term:int, first:int, count:int, most:bigint, shortest:bigint, end:bigint>>, postings binary"
)


def _packed(values: np.ndarray) -> bytes:
    """Unsigned integers in the fewest bytes that hold them all, led by that width."""
    width = next(w for w in (1, 2, 4, 8) if int(values.max()) < 1 << 8 * w)
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _unpacked(data: bytes, at: int, count: int) -> tuple[np.ndarray, int]:
    width = data[at]
    return np.frombuffer(data, f"<u{width}", count, at + 1).astype(np.int64), at + 1 + width * count


@dataclass
class _ShardWriter:
    """Documents and postings of a shard while it is filled."""

    ids: list = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    terms: list[int] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)
    held: list[int] = field(default_factory=list)

    def add(self, doc_id: int | None, text: bytes, vocabulary: dict[bytes, int]) -> None:
        words = plain_words(text)
        if not words:
            return
        found = Counter(words)
        known = found.keys() & vocabulary.keys()
        self.ids.append(doc_id)
        self.lengths.append(len(words))
        self.terms.extend(map(vocabulary.__getitem__, known))
        self.counts.extend(map(found.__getitem__, known))
        self.held.append(len(known))

    def full(self) -> bool:
        return len(self.ids) >= SHARD_DOCUMENTS or len(self.terms) >= SHARD_POSTINGS

    def finish(self) -> pa.RecordBatch:
        lengths = np.array(self.lengths, np.int64)
        terms, counts = np.array(self.terms, np.int64), np.array(self.counts, np.int64)
        docs = np.repeat(np.arange(len(lengths)), self.held)
        order = np.argsort(terms, kind="stable")
        terms, counts, docs = terms[order], counts[order], docs[order]
        blocks, packed, size = [], [], 0
        if len(terms):
            begins = np.flatnonzero(np.diff(terms, prepend=-1))
            place = np.arange(len(terms)) - np.repeat(begins, np.diff(begins, append=len(terms)))
            starts = np.flatnonzero(place % BLOCK_POSTINGS == 0)
            most, shortest = np.maximum.reduceat(counts, starts), np.minimum.reduceat(lengths[docs], starts)
            for i, (a, b) in enumerate(zip(starts, np.append(starts[1:], len(terms)))):
                packed.append(_packed(docs[a:b] - docs[a]) + _packed(counts[a:b]))
                size += len(packed[-1])
                blocks.append((terms[a], docs[a], b - a, most[i], shortest[i], size))
        columns = [pa.array(c, t.type) for c, t in zip(zip(*blocks), _BLOCK)] if blocks else [pa.array([], t.type) for t in _BLOCK]
        table = pa.StructArray.from_arrays(columns, fields=list(_BLOCK))
        row = [
            pa.array([len(lengths)]),
            pa.array([int(lengths.sum())]),
            pa.array([self.ids], pa.list_(pa.int64())),
            pa.array([self.lengths], pa.list_(pa.int64())),
            pa.ListArray.from_arrays([0, len(table)], table),
            pa.array([b"".join(packed)], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(row, schema=_SHARD)


def index_documents(docs: DataFrame, terms: Shipped) -> DataFrame:
    """Shards of ``docs`` with the postings of the given terms (numbers by term)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, shard = terms.get(), _ShardWriter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                shard.add(doc_id, text, vocabulary)
                if shard.full():
                    yield shard.finish()
                    shard = _ShardWriter()
        if shard.ids:
            yield shard.finish()

    return documents_of(docs).mapInArrow(build, _SHARD_DDL)


@dataclass(frozen=True)
class Collection:
    """Statistics of all documents, which every score depends on."""

    documents: int
    words: int
    holding: dict[int, int]

    def weight(self, term: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding[term] + 1)))

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds: more for many occurrences in a short text."""
        size = 75 + 25 * lengths * self.documents // self.words
        return 1_000_000_000 * counts // (1000 * counts + 12 * size)


class Shard:
    """One indexed shard, ready for searches."""

    def __init__(self, row: pa.RecordBatch, collection: Collection) -> None:
        self.ids = row.column("ids").flatten()
        self.named = self.ids.is_valid().to_numpy(zero_copy_only=False)
        self.ids = self.ids.fill_null(0).to_numpy()
        self.lengths = row.column("lengths").flatten().to_numpy()
        self.blocks = {f.name: column.to_numpy() for f, column in zip(_BLOCK, row.column("blocks").flatten().flatten())}
        self.data = row.column("postings")[0].as_py()
        self.collection = collection
        self.bounds = collection.impacts(self.blocks["most"], self.blocks["shortest"])
        terms = self.blocks["term"]
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self.lists = dict(zip(terms[starts].tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(terms)])))
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of a block, decompressed on first use."""
        if block not in self.open:
            count, at = int(self.blocks["count"][block]), int(self.blocks["end"][block - 1]) if block else 0
            docs, at = _unpacked(self.data, at, count)
            counts, _ = _unpacked(self.data, at, count)
            docs += self.blocks["first"][block]
            self.open[block] = docs, self.collection.impacts(counts, self.lengths[docs])
        return self.open[block]

    def read_all(self, blocks: range | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.read(int(b)) for b in blocks]
        return tuple(map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0]


@dataclass
class Best:
    """The best documents found so far; equal scores go by ID."""

    limit: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def threshold(self) -> int:
        """The score that a further document needs at least."""
        return int(self.scores[-1]) if len(self.scores) == self.limit else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.limit]
        self.scores, self.ids = scores[order], ids[order]


def search_shard(shard: Shard, query: list[tuple[int, int]], best: Best) -> None:
    """Add a shard's documents to the ``best`` of a query (terms with weights)."""
    lists = [(w, *shard.lists[t]) for t, w in query if w and t in shard.lists]
    lists = sorted((int(shard.bounds[a:b].max()) * w, w, a, b) for w, a, b in lists)
    #: What the lists up to each place can add together.
    reach = np.cumsum([0, *(bound for bound, *_ in lists)])
    first = shard.blocks["first"]
    for low in range(0, len(shard.ids) if lists else 0, WINDOW_DOCUMENTS):
        high = low + WINDOW_DOCUMENTS
        needed = best.threshold()
        optional = int(np.searchsorted(reach, needed, "left")) - 1
        if optional == len(lists):
            return
        scores = np.zeros(WINDOW_DOCUMENTS, np.int64)
        for _, weight, a, b in lists[optional:]:
            begin = a + max(0, int(np.searchsorted(first[a:b], low, "right")) - 1)
            end = a + int(np.searchsorted(first[a:b], high, "left"))
            if begin < end:
                docs, impacts = shard.read_all(range(begin, end))
                inside = slice(*np.searchsorted(docs, [low, high]))
                scores[docs[inside] - low] += weight * impacts[inside]
        found = np.flatnonzero((scores > 0) & (scores + reach[optional] >= needed))
        for place in range(optional - 1, -1, -1):
            if not len(found):
                break
            _, weight, a, b = lists[place]
            block = a + np.searchsorted(first[a:b], found + low, "right") - 1
            bound = np.where(block >= a, shard.bounds[block] * weight, 0)
            stay = scores[found] + bound + reach[place] >= needed
            found, block = found[stay], block[stay]
            asked = np.unique(block[block >= a])
            if len(asked):
                docs, impacts = shard.read_all(asked)
                at = np.minimum(np.searchsorted(docs, found + low), len(docs) - 1)
                scores[found] += np.where(docs[at] == found + low, weight * impacts[at], 0)
        found = found[(scores[found] >= needed) & shard.named[low + found]]
        if len(found):
            best.add(scores[found], shard.ids[low + found])


def _search(docs: DataFrame, items: DataFrame, limit: int) -> DataFrame:
    spark = docs.sparkSession
    queries = [(row["item_id"], Counter(plain_words((row["text"] or "").encode()))) for row in items.collect()]
    terms = sorted(set().union(*(counts for _, counts in queries)))
    number = {term: i for i, term in enumerate(terms)}
    index = write_out(index_documents(docs, Shipped(spark, number, dict)), "search-index")
    size = index.agg(F.sum("n_documents").alias("documents"), F.sum("n_words").alias("words")).first()
    block = index.select(F.explode("blocks").alias("b")).select("b.term", "b.count")
    holding = {r["term"]: r["n"] for r in block.groupBy("term").agg(F.sum("count").alias("n")).collect()}
    collection = Collection(size["documents"] or 0, size["words"] or 0, holding)
    weighted = [
        [(number[t], n * collection.weight(number[t])) for t, n in counts.items() if number[t] in holding] for _, counts in queries
    ]
    shipped = spark.sparkContext.broadcast((collection, weighted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collection, queries = shipped.value
        best = [Best(limit) for _ in queries]
        for batch in batches:
            for i in range(len(batch)):
                shard = Shard(batch.slice(i, 1), collection)
                for query, found in zip(queries, best):
                    search_shard(shard, query, found)
        for i, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(found.ids)), pa.array(found.ids), pa.array(found.scores)], ["item", "doc_id", "score"])

    found = index.mapInArrow(search, "item bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(queries)], f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, limit: int = BEST, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``limit`` best of ``docs`` (``doc_id,
    text``) for the text of every item (``item_id, text``).

    A term weighs more the fewer documents hold it, and counts more in a short
    document; a term that an item repeats counts as often. Documents that share no
    term with an item, or only terms of weight 0, are not listed for it. Equal scores
    go by ascending ``doc_id``. Null and wordless texts match nothing. Rows without
    ``doc_id`` count in the statistics but are never listed; rows that share one are listed
    one by one. Equal items are searched for once; different texts under one
    ``item_id`` are ranked separately. Items of more than ``query_bytes`` in all are
    searched for in several rounds, each reading ``docs`` once.
    """
    asked = items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = 1 + total // query_bytes
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds))
    return reduce(DataFrame.union, [_search(docs, asked.where(turn == i), limit) for i in range(rounds)])


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(with_parallelism(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
