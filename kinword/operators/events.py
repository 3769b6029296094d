"""Operators over the friendship change stream (``friendship_events``).

Deliveries of one event share its ``event_id``. An event is *valid* when its
``friend_id`` is set and its action, trimmed and lower-cased, is ``add`` or
``remove``. For each (user, friend) the valid event with the latest
``event_time`` decides (ties: larger ``event_id``, then ``remove``), whatever
order events arrive in. That rule is a ``max`` over a struct, which is
commutative, associative and idempotent: re-deliveries, late events and batch
boundaries cannot change the outcome, which is what makes the streaming
version exactly-once without a deduplication state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinword.operators.graph import non_null_ids


def normalized_action(action: Column | str = "action") -> Column:
    a = F.col(action) if isinstance(action, str) else action
    return F.lower(F.trim(a))


def is_valid_event(action: Column | str = "action", friend: str = "friend_id") -> Column:
    return F.coalesce(normalized_action(action).isin("add", "remove") & F.col(friend).isNotNull(), F.lit(False))


def first_deliveries(events: DataFrame, table_order: Column | None = None) -> DataFrame:
    """One row per event_id, from its earliest delivery, with ``deliveries``.

    Ties on ``received_at`` keep the row first in table order, given by
    ``table_order`` (for a Parquet scan, see :func:`scan_order`).
    """
    order = F.struct(F.col("received_at"), table_order if table_order is not None else F.lit(0))
    row = F.struct("user_id", "friend_id", "action", "event_time", "received_at")
    picked = events.groupBy("event_id").agg(
        F.min_by(row, order).alias("_r"), F.count(F.lit(1)).alias("deliveries")
    )
    return picked.select(
        "event_id",
        F.col("_r.user_id").alias("user_id"),
        F.col("_r.friend_id").alias("friend_id"),
        F.col("_r.action").alias("action"),
        F.col("_r.event_time").alias("event_time"),
        F.col("_r.received_at").alias("first_received_at"),
        F.col("deliveries").cast("bigint"),
    )


def scan_order() -> Column:
    """Table order of a Parquet scan: (file path, row index within the file)."""
    return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def late_events(first: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """First deliveries received more than ``threshold_seconds`` after the event."""
    lateness = (
        F.unix_micros(F.col("first_received_at")) - F.unix_micros(F.col("event_time"))
    ) / F.lit(1_000_000.0)
    return first.withColumn("lateness_seconds", lateness).where(F.col("lateness_seconds") > threshold_seconds).select(
        "event_id", "user_id", "friend_id", "action", "event_time", "first_received_at", "lateness_seconds", "deliveries"
    )


def hourly_activity(events: DataFrame, table_order: Column | None = None) -> DataFrame:
    """Per UTC hour of event_time: adds, removes, invalid, users (events counted once).

    Of the deliveries of one event the earliest counts, then the first in
    ``table_order`` (see :func:`first_deliveries`).
    """
    order = F.struct(F.col("received_at"), table_order if table_order is not None else F.lit(0))
    one_per_event = events.groupBy("event_id").agg(
        F.min_by(F.struct("user_id", "friend_id", "action", "event_time"), order).alias("_e")
    ).select("_e.*")
    act = normalized_action("action")
    valid = is_valid_event()
    # Windows start at the epoch, whatever the time zone of the session.
    hour = F.window("event_time", "1 hour")["start"]
    return (
        one_per_event.select(
            hour.alias("hour_start"),
            "user_id",
            (valid & (act == "add")).cast("bigint").alias("_add"),
            (valid & (act == "remove")).cast("bigint").alias("_rem"),
            (~valid).cast("bigint").alias("_bad"),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("_add").alias("adds"),
            F.sum("_rem").alias("removes"),
            F.sum("_bad").alias("invalid"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def decision_key() -> Column:
    """Ordering of competing events for one (user, friend): later event_time,
    then larger event_id, then remove over add."""
    return F.struct(
        F.col("event_time"), F.col("event_id"), (normalized_action() == "remove").alias("is_remove")
    )


def latest_decisions(events: DataFrame) -> DataFrame:
    """``user_id, friend_id, decision`` (the winning key) over valid events."""
    return (
        events.where(is_valid_event())
        .groupBy("user_id", "friend_id")
        .agg(F.max(decision_key()).alias("decision"))
    )


def quarantined_events(events: DataFrame) -> DataFrame:
    return events.where(~is_valid_event())


def apply_decisions(lists: DataFrame, decisions: DataFrame) -> DataFrame:
    """Current lists: the union of each user's snapshot rows, overridden by the
    latest decision per (user, friend). ``user_id, friends`` (ascending).

    Everything is keyed by (user, friend) edges: the snapshot is exploded to
    edges and outer-joined with the decisions on the same keys, then one
    aggregation per user keeps the surviving edges. A user with a non-empty
    snapshot or any decision has a row, possibly with an empty list; the
    list gathered is the user's own current list.
    """
    base = lists.select("user_id", F.explode(non_null_ids(F.col("friends"))).alias("friend_id")).distinct()
    merged = base.withColumn("_base", F.lit(True)).join(decisions, ["user_id", "friend_id"], "full_outer")
    keep = F.when(F.col("decision").isNull(), F.lit(True)).otherwise(~F.col("decision.is_remove"))
    return merged.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.when(keep, F.col("friend_id")))).alias("friends")
    )
