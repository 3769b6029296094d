"""Daily word counts merged into a standing counts table, safe to re-run.

The table is a folder of versions, ``<table>/v=<n>``, and a log of applied
batches, ``<table>/_applied/batch=<key>``, each holding the version it
produced. Applying a batch writes the next version (previous counts full
outer joined with the batch counts on the word) and then records the batch.
A batch already in the log is skipped, so re-running a day adds nothing, and
a crash between the two writes only leaves an unreferenced version that the
re-run replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.operators.text import words

NULL_BATCH = "null"
COUNTS_SCHEMA = "word string, count bigint, last_batch date"


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def applied_batches(spark: SparkSession, table: str) -> DataFrame:
    """``batch, version`` of every applied batch."""
    fs, p = _fs(spark, f"{table}/_applied")
    if not fs.exists(p):
        return spark.createDataFrame([], "batch string, version int")
    return spark.read.schema("version int, batch string").parquet(f"{table}/_applied")


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of the counts table (empty before the first batch)."""
    applied = applied_batches(spark, table).agg(F.max("version")).first()[0]
    if applied is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{table}/v={applied}")


def merge_batch(current: DataFrame, batch_counts: DataFrame, batch_date: dt.date | None) -> DataFrame:
    """Add a batch's counts to the table; the batch date becomes ``last_batch``
    of every word it holds (the NULL batch keeps the earlier date)."""
    b = batch_counts.select("word", F.col("count").alias("_add"))
    stamp = F.lit(batch_date).cast("date") if batch_date is not None else F.lit(None).cast("date")
    merged = current.join(b, "word", "full_outer")
    return merged.select(
        "word",
        (F.coalesce("count", F.lit(0)) + F.coalesce("_add", F.lit(0))).cast("bigint").alias("count"),
        F.when(F.col("_add").isNotNull() & stamp.isNotNull(), stamp).otherwise(F.col("last_batch")).alias("last_batch"),
    )


def utc_date(time_col: str) -> Column:
    """The UTC date of a timestamp, whatever the time zone of the session."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time_col)) / 86400).cast("int"))


def stage_daily_counts(spark: SparkSession, lines: DataFrame, path: str, time_col: str = "written_at") -> DataFrame:
    """Count every day's words in one pass over the lines and write them
    partitioned by day, so that applying a day reads only its own partition."""
    tokens = words(lines, keep=(time_col,)).select(utc_date(time_col).alias("day"), "word")
    tokens.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count")).write.mode("overwrite").partitionBy(
        "day"
    ).parquet(path)
    return spark.read.schema("word string, count bigint, day date").parquet(path)


def apply_staged(
    spark: SparkSession,
    staged: DataFrame,
    table: str,
    batch_date: dt.date | None,
    applied: dict[str, int] | None = None,
) -> bool:
    """Merge one day of staged counts (``None``: lines without a time) into the
    table. Returns False when the day was already applied.

    ``applied`` (batch key -> version), when given, is the caller's copy of
    the log and is updated in place, saving a read of the log per day.
    """
    key = NULL_BATCH if batch_date is None else batch_date.isoformat()
    if applied is None:
        applied = {r["batch"]: r["version"] for r in applied_batches(spark, table).collect()}
    if key in applied:
        return False
    latest = max(applied.values(), default=0)
    current = (
        spark.read.schema(COUNTS_SCHEMA).parquet(f"{table}/v={latest}")
        if latest
        else spark.createDataFrame([], COUNTS_SCHEMA)
    )
    day = staged.where(F.col("day").isNull() if batch_date is None else F.col("day") == F.lit(batch_date))
    version = latest + 1
    merge_batch(current, day.select("word", "count"), batch_date).write.mode("overwrite").parquet(f"{table}/v={version}")
    spark.createDataFrame([(version,)], "version int").write.mode("overwrite").parquet(
        f"{table}/_applied/batch={key}"
    )
    applied[key] = version
    return True


def upsert_all(spark: SparkSession, lines: DataFrame, table: str, time_col: str = "written_at") -> DataFrame:
    """Apply every batch of ``lines`` in date order and return the final table.

    The lines are tokenized and counted once (per day and word); each day is
    then merged from its staged partition.
    """
    staged = stage_daily_counts(spark, lines, f"{table}/_staged", time_col)
    days = [r[0] for r in staged.select("day").distinct().collect()]
    ordered = sorted(d for d in days if d is not None) + ([None] if any(d is None for d in days) else [])
    applied = {r["batch"]: r["version"] for r in applied_batches(spark, table).collect()}
    for day in ordered:
        apply_staged(spark, staged, table, day, applied)
    return current_table(spark, table)
