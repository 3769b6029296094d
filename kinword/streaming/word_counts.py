"""Running word counts over a stream of text lines.

The counts are Spark's own streaming aggregation (state kept in the state
store and checkpointed with the offsets). In ``update`` mode each micro-batch
emits only the words whose count changed; those rows go to an idempotent
changelog, and the current table is the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinword.operators.text import words
from kinword.streaming.changelog import batch_writer, latest_per_key, read_changelog


def running_counts(lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Streaming ``*keys, word, count`` over whitespace tokens."""
    return words(lines, keep=keys).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def hourly_counts(lines: DataFrame, time_col: str = "written_at", watermark: str | None = None) -> DataFrame:
    """Streaming ``window_start, word, count`` per tumbling UTC hour.

    Without a watermark every late row is still counted (and every window's
    state is kept). With one, rows arriving later than the watermark allows
    are dropped and closed windows leave the state store.
    """
    timed = lines.where(F.col(time_col).isNotNull())
    if watermark:
        timed = timed.withWatermark(time_col, watermark)
    tokens = words(timed, keep=(time_col,))
    return tokens.groupBy(F.window(time_col, "1 hour").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count")
    ).select(F.col("w.start").alias("window_start"), "word", "count")


def start(
    counts: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    keys: list[str] | None = None,
) -> StreamingQuery:
    """Start writing an update-mode aggregation to a changelog.

    Its keys are all columns but ``count``, unless given.
    """
    keys = keys or [c for c in counts.columns if c != "count"]
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_writer(output_path, lambda changes: latest_per_key(changes, keys)))
        .option("checkpointLocation", checkpoint_path)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, output_path: str, keys: list[str], schema: str) -> DataFrame:
    """The counts table as of the last committed micro-batch."""
    return latest_per_key(read_changelog(spark, output_path, schema), keys)
