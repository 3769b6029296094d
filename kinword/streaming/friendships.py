"""Current friend lists maintained from the change stream.

Each micro-batch is folded, without streaming state, into two idempotent
outputs: the invalid events (quarantine) and the per-batch winning decision
for every (user, friend) it touches. Because the winner of a pair is a
``max`` over its events (see :mod:`kinword.operators.events`), the max over
the per-batch winners equals the max over all events: batch boundaries,
re-deliveries and late events cannot change the result, and a batch that is
re-run after a restart rewrites the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinword.operators.events import apply_decisions, latest_decisions, quarantined_events
from kinword.streaming.changelog import batch_writer, read_changelog

DECISION_SCHEMA = (
    "user_id bigint, friend_id bigint, decision struct<event_time: timestamp, event_id: bigint, is_remove: boolean>"
)


def _winners(changes: DataFrame) -> DataFrame:
    return changes.groupBy("user_id", "friend_id").agg(F.max("decision").alias("decision"))


def start(events: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start folding the event stream into ``<output>/decisions`` and ``<output>/quarantine``."""

    write_decisions = batch_writer(f"{output_path}/decisions", _winners)

    def fold(batch: DataFrame, batch_id: int) -> None:
        write_decisions(latest_decisions(batch), batch_id)
        quarantined_events(batch).write.mode("overwrite").parquet(f"{output_path}/quarantine/batch_id={batch_id}")

    writer = events.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def decisions(spark: SparkSession, output_path: str) -> DataFrame:
    return _winners(read_changelog(spark, f"{output_path}/decisions", DECISION_SCHEMA))


def current_lists(spark: SparkSession, base_lists: DataFrame, output_path: str) -> DataFrame:
    """``user_id, friends``: the snapshot with every decision so far applied."""
    return apply_decisions(base_lists, decisions(spark, output_path))


def write_current_lists(spark: SparkSession, base_lists: DataFrame, output_path: str, table_path: str) -> None:
    """Materialize the current lists as the friend-list table (replaced)."""
    current_lists(spark, base_lists, output_path).write.mode("overwrite").parquet(table_path)
