"""Accepted friend suggestions matched with the friendships that follow them.

Suggestions and friendship events are two streams, and either may be ahead of the other by
any time. Every micro-batch adds its accepted suggestions and added friends to two
logs, then matches the new rows of each kind with all rows of the other. Of the
matches of a suggestion the earliest counts, and a minimum does not depend on the order
or number of batches. So no row is too late, repeated deliveries change nothing, and
a batch that runs again after a restart replaces its own files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinword.operators.events import is_valid_event, normalized_action
from kinword.streaming.changelog import batch_writer, read_changelog

#: How long after a suggestion a friendship is put down to it, in days.
FOLLOWED_WITHIN = 7

_INVITES = "invite_id bigint, user_id bigint, candidate_id bigint, shown_at timestamp"
_ADDED = "user_id bigint, candidate_id bigint, event_time timestamp, event_id bigint"
_MATCHES = "invite_id bigint, followed struct<event_time: timestamp, event_id: bigint>"


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.drop("batch_id").distinct()


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("invite_id").agg(F.min("followed").alias("followed"))


def _match(invites: DataFrame, added: DataFrame, days: int) -> DataFrame:
    after = F.unix_micros("event_time") - F.unix_micros("shown_at")
    joined = added.join(invites, ["user_id", "candidate_id"]).where(after.between(0, days * 86_400_000_000))
    return joined.select("invite_id", F.struct("event_time", "event_id").alias("followed"))


def start(
    outcomes: DataFrame, events: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True, days: int = FOLLOWED_WITHIN
) -> StreamingQuery:
    """Start matching ``invite_outcomes`` with ``friendship_events`` (both streams)."""
    write_invites, write_added = (batch_writer(f"{output_path}/{name}", _distinct) for name in ("invites", "added"))
    write_matches = batch_writer(f"{output_path}/matches", _earliest)

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            invites = batch.where(F.col("invite").isNotNull()).select("invite.*")
            added = batch.where(F.col("added").isNotNull()).select("added.*").distinct()
            write_invites(invites, batch_id)
            write_added(added, batch_id)
            # Only events and suggestions near those of this batch can match them.
            first_shown, last_shown, first_added, last_added = batch.agg(
                F.min("invite.shown_at"), F.max("invite.shown_at"), F.min("added.event_time"), F.max("added.event_time")
            ).first()
            week = dt.timedelta(days=days)
            near_added = read_changelog(spark, f"{output_path}/added", _ADDED).drop("batch_id")
            near_added = near_added.where(F.col("event_time").between(first_shown, last_shown + week) if first_shown else F.lit(False))
            near_invites = read_changelog(spark, f"{output_path}/invites", _INVITES).drop("batch_id")
            near_invites = near_invites.where(F.col("shown_at").between(first_added - week, last_added) if first_added else F.lit(False))
            write_matches(_earliest(_match(invites, near_added, days).unionByName(_match(near_invites, added, days))), batch_id)
        finally:
            batch.unpersist()

    accepted = outcomes.where("accepted").select(F.struct("invite_id", "user_id", "candidate_id", "shown_at").alias("invite"))
    adds = events.where(is_valid_event() & (normalized_action() == "add"))
    adds = adds.select(F.struct("user_id", F.col("friend_id").alias("candidate_id"), "event_time", "event_id").alias("added"))
    both = accepted.unionByName(adds, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def followed_invites(spark: SparkSession, output_path: str) -> DataFrame:
    """Every accepted suggestion so far with the friendship that followed, if any did:
    ``invite_id, user_id, candidate_id, shown_at, event_id, befriended_at``."""
    invites = _distinct(read_changelog(spark, f"{output_path}/invites", _INVITES))
    matches = _earliest(read_changelog(spark, f"{output_path}/matches", _MATCHES))
    return invites.join(matches, "invite_id", "left").select(
        "invite_id", "user_id", "candidate_id", "shown_at", F.col("followed.event_id").alias("event_id"), F.col("followed.event_time").alias("befriended_at")
    )
