"""Streaming and incremental jobs run to completion over the named tables.

Each job treats a table as a file stream (new files appended to the table
arrive as new micro-batches), runs until everything available is processed,
and returns the resulting table. Outputs and checkpoints go to a fresh folder
under ``spark.checkpoint.dir``; calling the ``start`` functions of
:mod:`kinword.streaming` directly keeps a stream running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kinword.operators.graph import recommend, clean_lists
from kinword.session import scratch_path
from kinword.sources.tables import (
    CORPUS_LINES,
    FRIEND_LISTS,
    FRIENDSHIP_EVENTS,
    INVITE_OUTCOMES,
    LOOKUP_REQUESTS,
    SCHEMAS,
    read_table,
    read_table_stream,
)
from kinword.streaming import friendships, invites, lookups, trending, upsert, word_counts


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "stream-word-count")
    lines = read_table_stream(spark, folder, CORPUS_LINES)
    _run(word_counts.start(word_counts.running_counts(lines), f"{base}/out", f"{base}/checkpoint"))
    return word_counts.current_counts(spark, f"{base}/out", ["word"], "word string, count bigint")


def streaming_word_count_per_input(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "stream-word-count-per-input")
    lines = read_table_stream(spark, folder, CORPUS_LINES)
    _run(word_counts.start(word_counts.running_counts(lines, ("input_name",)), f"{base}/out", f"{base}/checkpoint"))
    return word_counts.current_counts(
        spark, f"{base}/out", ["input_name", "word"], "input_name string, word string, count bigint"
    )


def windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "stream-hourly-word-count")
    lines = read_table_stream(spark, folder, CORPUS_LINES)
    _run(word_counts.start(word_counts.hourly_counts(lines), f"{base}/out", f"{base}/checkpoint"))
    return word_counts.current_counts(
        spark, f"{base}/out", ["window_start", "word"], "window_start timestamp, word string, count bigint"
    )


def split_by_arrival(table: DataFrame, parts: int) -> DataFrame:
    """``table`` with ``part``, from 0: equal shares of its rows in table order."""
    columns = table.columns
    placed = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # One row per file.
    files = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = files.select("_file", before.alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    part = F.floor((F.col("_before") + F.col("_row")) * parts / F.col("_all")).cast("int")
    return placed.join(offsets, "_file").select(*columns, part.alias("part"))


def windowed_word_count_watermarked(
    spark: SparkSession, folder: str, delay: str = "2 hours", arrivals: int = 8
) -> DataFrame:
    """Hourly counts that drop rows arriving more than ``delay`` behind the
    latest writing time seen (the watermark).

    The table holds its rows in the order they arrived. They are handed to the
    stream in ``arrivals`` deliveries, since the watermark only moves between
    micro-batches.
    """
    base = scratch_path(spark, "stream-hourly-word-count-watermarked")
    split_by_arrival(read_table(spark, folder, CORPUS_LINES), arrivals).write.partitionBy("part").parquet(f"{base}/split")
    for part in range(arrivals):
        arrived = spark.read.schema(f"{SCHEMAS[CORPUS_LINES]}, part int").parquet(f"{base}/split")
        arrived.where(F.col("part") == part).drop("part").write.parquet(f"{base}/arrived/{part}")
        lines = spark.readStream.schema(SCHEMAS[CORPUS_LINES]).parquet(f"{base}/arrived/*")
        _run(word_counts.start(word_counts.hourly_counts(lines, watermark=delay), f"{base}/out", f"{base}/checkpoint"))
    return word_counts.current_counts(
        spark, f"{base}/out", ["window_start", "word"], "window_start timestamp, word string, count bigint"
    )


def trending_words_live(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred words that rise most at the moment of the latest line."""
    base = scratch_path(spark, "stream-trending-words")
    counts = trending.fading_counts(read_table_stream(spark, folder, CORPUS_LINES))
    _run(word_counts.start(counts, f"{base}/out", f"{base}/checkpoint", keys=trending.KEYS))
    return trending.trending(word_counts.current_counts(spark, f"{base}/out", trending.KEYS, trending.SCHEMA))


def word_count_upsert(spark: SparkSession, folder: str) -> DataFrame:
    table = scratch_path(spark, "word-count-table")
    return upsert.upsert_all(spark, read_table(spark, folder, CORPUS_LINES), table)


def streaming_friendship_changes(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "stream-friendships")
    events = read_table_stream(spark, folder, FRIENDSHIP_EVENTS)
    _run(friendships.start(events, f"{base}/out", f"{base}/checkpoint"))
    lists = read_table(spark, folder, FRIEND_LISTS)
    return friendships.current_lists(spark, lists, f"{base}/out")


def streaming_recommendation_lookup(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "stream-lookups")
    recs_path = f"{base}/recommendations"
    recommend(clean_lists(read_table(spark, folder, FRIEND_LISTS))).write.parquet(recs_path)
    requests = read_table_stream(spark, folder, LOOKUP_REQUESTS)
    _run(lookups.start(requests, recs_path, f"{base}/out", f"{base}/checkpoint"))
    return lookups.answers(spark, f"{base}/out")


def invites_followed_by_friendship(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted suggestions with the friendship that followed within a week."""
    base = scratch_path(spark, "stream-followed-invites")
    tables = (read_table_stream(spark, folder, name) for name in (INVITE_OUTCOMES, FRIENDSHIP_EVENTS))
    _run(invites.start(*tables, f"{base}/out", f"{base}/checkpoint"))
    return invites.followed_invites(spark, f"{base}/out")
