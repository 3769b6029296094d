"""Jobs over the friendship change stream and the friend-list snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.operators import events as ev
from kinword.operators import graph, history
from kinword.session import scratch_path
from kinword.sources.tables import FRIEND_LISTS, FRIEND_LISTS_PREVIOUS, FRIENDSHIP_EVENTS, read_table
from kinword.streaming import recommendations


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FRIENDSHIP_EVENTS)


def dedup_friendship_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event_id from its first delivery, with the delivery count."""
    events = _events(spark, folder)
    return ev.first_deliveries(events.withColumn("_order", ev.scan_order()), table_order=F.col("_order"))


def write_dedup_friendship_events(spark: SparkSession, folder: str, path: str) -> None:
    """Write the de-duplicated events as a Parquet table sorted by event_id."""
    dedup_friendship_events(spark, folder).orderBy("event_id").write.mode("overwrite").parquet(path)


def late_friendship_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events first received more than an hour after they happened."""
    return ev.late_events(dedup_friendship_events(spark, folder))


def hourly_friendship_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Adds, removes, invalid events and users per UTC hour of change time."""
    events = _events(spark, folder).withColumn("_order", ev.scan_order())
    return ev.hourly_activity(events, table_order=F.col("_order"))


def apply_friendship_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Current friend lists: the snapshot with the latest valid change per
    (user, friend) applied."""
    lists = read_table(spark, folder, FRIEND_LISTS)
    return ev.apply_decisions(lists, ev.latest_decisions(_events(spark, folder)))


def upsert_friend_lists(spark: SparkSession, folder: str, path: str, quarantine_path: str | None = None) -> None:
    """Write the current lists as the friend-list table at ``path`` (replaced),
    and the invalid events, with their reason, to ``quarantine_path``."""
    if quarantine_path:
        quarantined_friendship_events(spark, folder).write.mode("overwrite").parquet(quarantine_path)
    apply_friendship_changes(spark, folder).write.mode("overwrite").parquet(path)


def recommendations_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten per user computed on the lists after all changes."""
    current = apply_friendship_changes(spark, folder)
    return graph.recommend(graph.clean_lists(current))


def recommendation_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Save the recommendations as they stood before the last day of changes, then bring
    them up to date with what arrived since: the new list of every user whose
    recommendations changed."""
    events = _events(spark, folder)
    latest = events.agg(F.max(F.unix_micros("event_time"))).first()[0] or 0
    arrived = F.unix_micros("received_at") >= latest - latest % 86_400_000_000
    state = scratch_path(spark, "saved-recommendations")
    recommendations.save(read_table(spark, folder, FRIEND_LISTS), events.where(~arrived), state)
    return recommendations.refresh(spark, state, events.where(arrived))


def friend_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Friendships in today's lists that the earlier lists and the changes since do not
    account for: lost changes, or changes that were never applied."""
    tables = (read_table(spark, folder, name) for name in (FRIEND_LISTS_PREVIOUS, FRIENDSHIP_EVENTS, FRIEND_LISTS))
    return history.audit_lists(*tables)


def quarantined_friendship_events(spark: SparkSession, folder: str) -> DataFrame:
    """Change events set aside as invalid (unknown or missing action, or no
    friend), one row per event from its first delivery, with the reason."""
    first = dedup_friendship_events(spark, folder)
    act = ev.normalized_action("action")
    reason = (
        F.when(F.col("friend_id").isNull(), F.lit("missing_friend"))
        .when(F.col("action").isNull(), F.lit("missing_action"))
        .when(~act.isin("add", "remove"), F.lit("unknown_action"))
    )
    return first.withColumn("reason", reason).where(F.col("reason").isNotNull())
