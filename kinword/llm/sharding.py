"""Shuffling a collection of documents into evenly filled training shards.

The shuffle goes over the data twice, and neither pass needs more memory than
one bucket. The first pass scatters the rows over buckets by a seeded hash. The
second pass permutes each bucket in memory (Fisher-Yates) and writes it.
Buckets follow one another in the final order, and the shards cut that order
into sixteen runs whose row counts differ by at most one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.llm.text import documents_of
from kinword.session import scratch_path, shuffle_partitions
from kinword.sources.tables import read_table, with_parallelism

SHARDS = 16
#: Text of one bucket; a worker holds one bucket at a time.
BUCKET_BYTES = 32 << 20
SEED = 20_240_229


def write_shuffled_shards(
    docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES
) -> None:
    """Write ``doc_id, text, slot`` under ``path``, one folder ``shard=N`` each.

    ``slot`` numbers the rows of a shard from 0 without gaps. The same rows and
    seed give the same order. Rows that repeat an ID and its text fall into one
    bucket; a bucket that outgrows its size, as many such copies would make it,
    is permuted piece by piece. Null IDs and texts are ordinary values. An
    existing ``path`` is an error.
    """
    rows = documents_of(docs)
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    bucket = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(buckets)).cast("int")
    counts = (
        rows.groupBy(bucket.alias("bucket")).count().orderBy("bucket").toArrow()
    )  # one short row per bucket
    total = sum(counts["count"].to_pylist())
    first = np.zeros(buckets + 1, np.int64)
    first[np.array(counts["bucket"], np.int64) + 1] = counts["count"]
    begins = docs.sparkSession.sparkContext.broadcast(np.cumsum(first))

    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: dict[int, int] = {}
        for number, table in _by_bucket(batches, 2 * bucket_bytes):
            start = done.get(number, 0)
            done = {number: start + len(table)}
            order = np.random.default_rng([seed, number, start]).permutation(len(table))
            at = begins.value[number] + start + np.arange(len(table))
            shard = ((at + 1) * shards - 1) // total
            # Rows are taken a few at a time to keep batches small.
            for a in range(0, len(table), 1000):
                some = table.take(pa.array(order[a : a + 1000])).combine_chunks()
                slot = at[a : a + 1000] - shard[a : a + 1000] * total // shards
                out = [some["doc_id"], some["text"], pa.array(slot), pa.array(shard[a : a + 1000].astype(np.int32))]
                yield from pa.table(out, names=["doc_id", "text", "slot", "shard"]).to_batches()

    # A task takes several buckets, one after the other; their number follows the cluster.
    parts = min(buckets, shuffle_partitions(docs.sparkSession))
    scattered = rows.withColumn("bucket", bucket).repartitionById(parts, F.col("bucket") % parts).sortWithinPartitions("bucket", "doc_id", "text")
    scattered.mapInArrow(permute, "doc_id bigint, text string, slot bigint, shard int").write.partitionBy("shard").parquet(path)


def _by_bucket(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each bucket, in pieces if they take more than ``limit`` bytes."""
    held: list[pa.RecordBatch] = []
    number = None
    for batch in batches:
        ids = batch.column("bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and (ids[a] != number or sum(x.nbytes for x in held) > limit):
                yield number, pa.Table.from_batches(held)
                held = []
            number = int(ids[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield number, pa.Table.from_batches(held)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the documents into shards and list where every row went."""
    path = scratch_path(spark, "shards")
    write_shuffled_shards(with_parallelism(read_table(spark, folder, "documents")), path)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema("doc_id bigint, text string, slot bigint, shard int").parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
