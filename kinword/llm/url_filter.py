"""Filtering web pages by their address with a cascade of Bloom filters.

A list entry is a host, which holds for all its subdomains, with or without
the start of a path: ``example.net/en/``. The cascade answers exactly whether
a key is listed, for every key that the pages can ask for. Its first filter
holds the listed keys, the second those other keys that the first lets through,
the third the listed keys that the second lets through, and so on until none is
left. A key is judged by the first filter that does not know it. The filters
are far smaller than the keys, so they travel to the pages and no join is
needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from math import ceil, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.llm.text import map_batches
from kinword.session import cut_lineage
from kinword.sources.tables import read_table, with_parallelism

#: Verdicts for parts of the web, by host and start of the path.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
#: A host is put on the block list when one of these stands in its name,
#: between dots and hyphens.
BLOCKED_NAMES = ("ads", "bets", "casino", "pills", "spam", "torrent", "xxx")

#: Listed keys of one cascade: at about 20 bits a key, 300 MB. Longer lists take
#: several cascades, which the pages pass one after the other.
MOST_LISTED = 100_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path. Both are empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    tail = rest[end:]
    stop = min((i for i in map(tail.find, "?#") if i >= 0), default=len(tail))
    host = rest[:end].encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    return host, tail[:stop]


@dataclass(frozen=True)
class Depth:
    """The longest entries of a list: dots in hosts, slashes in paths."""

    dots: int
    slashes: int

    @classmethod
    def of(cls, entries) -> Depth:
        parts = [entry.partition("/") for entry in entries]
        return cls(max((h.count(".") for h, _, _ in parts), default=0), max(((m + p).count("/") for _, m, p in parts), default=0))

    def reaching(self, entries: DataFrame) -> Depth:
        """The same, with the entries of a table ``key string`` too."""
        count = lambda text, mark: F.max(F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit(""))))
        host = F.substring_index("key", "/", 1)
        dots, slashes = entries.agg(count(host, "."), count(F.col("key"), "/")).first()
        return Depth(max(self.dots, dots or 0), max(self.slashes, slashes or 0))


def keys_of(host: str, path: str, depth: Depth) -> list[str]:
    """Every entry that would hold for the address, the longest first.

    Entries end with their host or with a slash of the path.
    """
    if not host:
        return []
    labels = host.split(".")
    hosts = [host] + [".".join(labels[i:]) for i in range(max(1, len(labels) - depth.dots - 1), len(labels))]
    starts, at = [""], -1
    for _ in range(depth.slashes):
        at = path.find("/", at + 1)
        if at < 0:
            break
        starts.append(path[: at + 1])
    return sorted((h + p for h in hosts for p in starts), key=lambda k: (-len(k), k))


@dataclass
class BloomFilter:
    bits: np.ndarray
    hashes: int
    level: int

    @staticmethod
    def slots(key: str, size: int, hashes: int, level: int) -> list[int]:
        h = xxhash.xxh3_128_intdigest(key.encode("utf-8", "surrogatepass"), level)
        a, b = h & 0xFFFFFFFFFFFFFFFF, (h >> 64) | 1
        return [(a + i * b) % size for i in range(hashes)]

    def __contains__(self, key: str) -> bool:
        bits = self.bits
        return all(bits[s >> 6] >> np.uint64(s & 63) & np.uint64(1) for s in self.slots(key, 64 * len(bits), self.hashes, self.level))


class Cascade:
    """Exact membership for the keys it was built from."""

    def __init__(self, filters: list[BloomFilter]) -> None:
        self.filters = filters

    def __contains__(self, key: str) -> bool:
        for level, known in enumerate(self.filters):
            if key not in known:
                return level % 2 == 1
        return len(self.filters) % 2 == 1


def _encode(keys: DataFrame, count: int, error: float, level: int) -> BloomFilter:
    """A filter of ``count`` keys, put together on the cluster word by word."""
    words = ceil(max(64, -count * log(error) / log(2) ** 2) / 64)
    hashes = max(1, round(-log(error) / log(2)))

    def spread(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        slots = np.array([s for k in batch.column("key").to_pylist() for s in BloomFilter.slots(k, 64 * words, hashes, level)], np.uint64)
        bits = (np.uint64(1) << (slots & np.uint64(63))).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).astype(np.int64)), pa.array(bits)], ["word", "bits"])

    set_words = map_batches(keys.select("key"), spread, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(words, np.int64)
    bits[set_words["word"].to_numpy()] = set_words["bits"].to_numpy()
    return BloomFilter(bits.view(np.uint64), hashes, level)


def build_cascade(keys: DataFrame) -> Cascade:
    """Cascade for ``keys``: every key once, as ``key string, listed boolean``.

    The first filter lets so few other keys through that they are about as many
    as the listed ones; each later filter halves what is left. All filters
    together take a number of bits in proportion to the listed keys. Without
    listed keys nothing is listed.
    """
    count = {r["listed"]: r["count"] for r in keys.groupBy("listed").count().collect()}
    listed, others = count.get(True, 0), count.get(False, 0)
    if not listed:
        return Cascade([])
    filters: list[BloomFilter] = []
    inside, outside, left = keys.where("listed"), keys.where("not listed"), listed
    error = min(0.5, listed / (2**0.5 * max(others, 1)))
    while left:
        newest = _encode(inside, left, error, len(filters))
        filters.append(newest)
        shipped = keys.sparkSession.sparkContext.broadcast(newest)

        def passes(batch: pa.RecordBatch, shipped=shipped) -> Iterator[pa.RecordBatch]:
            yield batch.filter(pa.array([k in shipped.value for k in batch.column("key").to_pylist()], pa.bool_()))

        # Each set is a small part of the one before the last.
        inside, outside = cut_lineage(map_batches(outside.select("key"), passes, "key string")), inside
        left, error = inside.count(), 0.5
    return Cascade(filters)


def list_entries(blocked: DataFrame) -> DataFrame:
    """The ``entry`` column of a list as ``key string``, with A-Z of the host lower-cased."""
    entry = F.col("entry").cast("string")
    host = F.substring_index(entry, "/", 1)
    return blocked.select(F.concat(F.translate(host, _UPPER, _LOWER), F.substr(entry, F.length(host) + 1)).alias("key")).where("key != ''")


def judge_pages(
    pages: DataFrame,
    rules: dict[str, str] = RULES,
    blocked_names: tuple[str, ...] = BLOCKED_NAMES,
    blocked: DataFrame | None = None,
    most_listed: int = MOST_LISTED,
) -> DataFrame:
    """``page_id, url, host, path, rule, listed_key, verdict`` of every page.

    The longest rule that holds for an address decides. Where none does, a page
    is blocked when an entry of the block list holds for it, and allowed otherwise.
    On the list are the hosts of pages with one of ``blocked_names`` in their name,
    and the column ``entry`` of ``blocked``, a table of any size. An entry is a host
    or ends with a slash of the path; null, empty and other entries hold for no page.
    ``listed_key`` is the longest rule or entry that holds.

    Null addresses and those without ``://`` have an empty host and path, meet no
    entry and are allowed. Repeated pages get equal rows.
    """
    depth = Depth.of(rules)
    names = frozenset(blocked_names)
    addresses = pages.select(F.col("page_id").alias("page_id"), F.col("url").cast("string").alias("url"))
    if blocked is not None:
        blocked = list_entries(blocked)
        depth = depth.reaching(blocked)

    def ask(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found: dict[str, bool] = {}
        for url in batch.column("url").to_pylist():
            host, path = split_url(url)
            for key in keys_of(host, path, depth):
                if key not in found:
                    found[key] = key in rules
                if key == host:
                    found[key] |= not names.isdisjoint(host.replace("-", ".").split("."))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.bool_())], ["key", "listed"])

    keys = map_batches(addresses.select("url"), ask, "key string, listed boolean").withColumn("asked", F.lit(True))
    if blocked is not None:
        keys = keys.union(blocked.select("key", F.lit(True), F.lit(False)))
    # Entries that no page asks for need no place in a filter.
    keys = keys.groupBy("key").agg(F.max("listed").alias("listed"), F.max("asked").alias("asked")).where("asked").drop("asked")
    keys = cut_lineage(keys)
    parts = max(1, ceil(keys.where("listed").count() / most_listed))

    def listed_keys(batch: pa.RecordBatch, part: int, cascade: Cascade) -> Iterator[tuple[str, str, list[str]]]:
        """Host, path and the entries that hold, as far as the cascades up to ``part`` know them."""
        earlier = batch.column("held").to_pylist() if part else repeat([])
        for url, held in zip(batch.column("url").to_pylist(), earlier):
            host, path = split_url(url)
            asked = (k for k in keys_of(host, path, depth) if parts == 1 or crc32(k.encode("utf-8", "surrogatepass")) % parts == part)
            yield host, path, held + [k for k in asked if k in cascade]

    def collect(batch: pa.RecordBatch, part: int, cascade: Broadcast) -> Iterator[pa.RecordBatch]:
        held = pa.array([h for _, _, h in listed_keys(batch, part, cascade.value)], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), held], ["page_id", "url", "held"])

    def judge(batch: pa.RecordBatch, part: int, cascade: Broadcast) -> Iterator[pa.RecordBatch]:
        rows = []
        for host, path, listed in listed_keys(batch, part, cascade.value):
            listed.sort(key=lambda k: (-len(k), k))
            rule = next((key for key in listed if key in rules), None)
            rows.append((host, path, rule, listed[0] if listed else None, rules[rule] if rule else "block" if listed else "allow"))
        columns = [pa.array(c, pa.string()) for c in zip(*rows)] if rows else [pa.array([], pa.string())] * 5
        names = ["page_id", "url", "host", "path", "rule", "listed_key", "verdict"]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), *columns], names)

    given = f"page_id {addresses.schema['page_id'].dataType.simpleString()}, url string"
    for part in range(parts):
        share = keys if parts == 1 else keys.where(F.crc32("key") % parts == part)
        cascade = pages.sparkSession.sparkContext.broadcast(build_cascade(share))
        if part < parts - 1:
            # Written out before the next cascade, so that no task holds two.
            addresses = cut_lineage(map_batches(addresses, partial(collect, part=part, cascade=cascade), f"{given}, held array<string>"))
            cascade.unpersist()
    judged = partial(judge, part=parts - 1, cascade=cascade)
    return map_batches(addresses, judged, f"{given}, host string, path string, rule string, listed_key string, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by its address."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_pages(with_parallelism(pages)).drop("url")
