"""Friend lists at any past moment, from an earlier snapshot and the changes since.

A *span* is a stretch of time in which a user lists a friend: from ``since`` (null: since
the snapshot) to just before ``until`` (null: still). The spans of a pair never overlap,
so counting those that hold a moment counts friends at that moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kinword.operators.events import is_valid_event, normalized_action
from kinword.operators.graph import friend_edges


def listed_spans(lists: DataFrame, events: DataFrame) -> DataFrame:
    """``user_id, friend_id, since, until`` of a snapshot and a change stream.

    At any moment the latest valid event so far decides (ties: larger ``event_id``, then
    ``remove``), and without one the snapshot. It does not matter when an event arrived.
    """
    listed = friend_edges(lists).select("user_id", "friend_id", *(F.lit(None).cast(t).alias(c) for c, t in (("since", "timestamp"), ("event_id", "bigint"))), F.lit(False).alias("removed"))
    changes = events.where(is_valid_event()).select(
        "user_id", "friend_id", F.col("event_time").alias("since"), "event_id", (normalized_action() == "remove").alias("removed")
    )
    order = Window.partitionBy("user_id", "friend_id").orderBy("since", "event_id", "removed")
    steps = listed.unionByName(changes).withColumn("until", F.lead("since").over(order))
    lasting = F.col("since").isNull() | F.col("until").isNull() | (F.col("since") < F.col("until"))
    return steps.where(~F.col("removed") & lasting).select("user_id", "friend_id", "since", "until")


def holds(moment: Column, span: str = "") -> Column:
    """Whether a span (columns or a struct ``span``) holds the moment."""
    since, until = (F.col(f"{span}{name}") for name in ("since", "until"))
    return (since.isNull() | (since <= moment)) & (until.isNull() | (moment < until))


def sizes_as_of(spans: DataFrame, asked: DataFrame) -> DataFrame:
    """``user_id, at, friends``: how many friends users listed at the ``asked`` moments
    (``user_id, at``).

    A running sum over the changes of each user, taken day by day, so that a user with
    very many changes or questions is spread over tasks.
    """
    # What the snapshot lists comes before all changes.
    first_day = F.lit(-(1 << 40))
    change = lambda at, n: F.struct(F.col(at).alias("at"), F.lit(n).alias("change"))
    ends = F.filter(F.array(change("since", 1), F.when(F.col("until").isNotNull(), change("until", -1))), lambda s: s.isNotNull())
    steps = spans.select("user_id", F.inline(ends)).groupBy("user_id", "at").agg(F.sum("change").alias("change"))
    rows = steps.unionByName(asked.select("user_id", "at", F.lit(0).cast("bigint").alias("change")).distinct())
    rows = rows.groupBy("user_id", "at").agg(F.sum("change").alias("change")).withColumn("day", F.floor(F.unix_seconds("at") / 86400))
    days = rows.groupBy("user_id", "day").agg(F.sum("change").alias("_day"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", F.coalesce("day", first_day).alias("day"), F.coalesce(F.sum("_day").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("user_id", "day").orderBy("at")
    rows = rows.select("user_id", F.coalesce("day", first_day).alias("day"), "at", F.sum("change").over(so_far).alias("_today"))
    wanted = asked.select("user_id", "at").distinct()
    counted = rows.join(days, ["user_id", "day"]).select("user_id", "at", (F.col("_before") + F.col("_today")).alias("friends"))
    return wanted.join(counted, ["user_id", "at"])


def shared_lists_as_of(spans: DataFrame, pairs: DataFrame) -> DataFrame:
    """``id, mutual_count``: how many lists held both users of ``pairs`` (``id, user_id,
    candidate_id, at``) at their moment; pairs without one have no row.

    Of the two users the one who is listed less often is followed to the lists, so a
    pair with a hub costs no more than its other user.
    """
    known = spans.groupBy("friend_id").agg(F.count(F.lit(1)).alias("n"))
    of = lambda user, n: known.select(F.col("friend_id").alias(user), F.col("n").alias(n))
    sized = pairs.join(of("user_id", "_u"), "user_id").join(of("candidate_id", "_c"), "candidate_id")
    rare = F.col("_u") <= F.col("_c")
    sized = sized.select("id", "at", F.when(rare, F.col("user_id")).otherwise(F.col("candidate_id")).alias("friend_id"), F.when(rare, F.col("candidate_id")).otherwise(F.col("user_id")).alias("_other"))
    holding = sized.join(spans, "friend_id").where(holds(F.col("at"))).select("id", "at", "user_id", F.col("_other").alias("friend_id"))
    both = holding.join(spans, ["user_id", "friend_id"]).where(holds(F.col("at")))
    return both.groupBy("id").agg(F.count(F.lit(1)).alias("mutual_count"))


def invite_features(outcomes: DataFrame, spans: DataFrame) -> DataFrame:
    """Graph features of every shown suggestion as they stood at ``shown_at``."""
    shown = outcomes.select("invite_id", "user_id", "candidate_id", F.col("shown_at").alias("at"), "accepted")
    users = shown.select(F.explode(F.array("user_id", "candidate_id")).alias("user_id"), "at")
    sizes = sizes_as_of(spans, users)
    mutual = shared_lists_as_of(spans, shown.withColumnRenamed("invite_id", "id")).withColumnRenamed("id", "invite_id")
    ways = F.array(
        F.struct("user_id", F.col("candidate_id").alias("friend_id"), F.lit(False).alias("back")),
        F.struct(F.col("candidate_id").alias("user_id"), F.col("user_id").alias("friend_id"), F.lit(True).alias("back")),
    )
    friends = shown.select("invite_id", "at", F.inline(ways)).join(spans, ["user_id", "friend_id"]).where(holds(F.col("at")))
    friends = friends.groupBy("invite_id").agg(F.max(~F.col("back")).alias("already_listed"), F.max("back").alias("listed_back"))
    size_of = lambda user, name: sizes.select(F.col("user_id").alias(user), "at", F.col("friends").alias(name))
    return (
        shown.join(size_of("user_id", "user_friends"), ["user_id", "at"])
        .join(size_of("candidate_id", "candidate_friends"), ["candidate_id", "at"])
        .join(mutual, "invite_id", "left")
        .join(friends, "invite_id", "left")
        .select(
            "invite_id",
            "user_friends",
            "candidate_friends",
            F.coalesce("mutual_count", F.lit(0)).alias("mutual_count"),
            F.coalesce("already_listed", F.lit(False)).alias("already_listed"),
            F.coalesce("listed_back", F.lit(False)).alias("listed_back"),
            "accepted",
        )
    )


def audit_lists(before: DataFrame, events: DataFrame, after: DataFrame) -> DataFrame:
    """Friendships for which a later snapshot differs from what an earlier one and the
    changes between them say, for all owners in the later one.

    ``user_id, friend_id, listed_before, listed_now`` and the ``event_id`` that decided.
    """
    taken = lambda lists, name: lists.groupBy("user_id").agg(F.max("updated_at").alias(name))
    times = taken(after, "_to").join(taken(before, "_from"), "user_id", "left")
    in_time = (F.col("_from").isNull() | (F.col("event_time") > F.col("_from"))) & (F.col("event_time") <= F.col("_to"))
    key = F.struct("event_time", "event_id", (normalized_action() == "remove").alias("removed"))
    decided = events.where(is_valid_event()).join(times, "user_id").where(in_time).groupBy("user_id", "friend_id").agg(F.max(key).alias("last"))
    flag = lambda lists, name: friend_edges(lists).withColumn(name, F.lit(True))
    pairs = ["user_id", "friend_id"]
    merged = flag(before, "listed_before").join(flag(after, "listed_now"), pairs, "full_outer").join(decided, pairs, "full_outer")
    merged = merged.join(times.select("user_id"), "user_id", "left_semi").select(
        *pairs, *(F.coalesce(c, F.lit(False)).alias(c) for c in ("listed_before", "listed_now")), "last"
    )
    expected = F.coalesce(~F.col("last.removed"), F.col("listed_before"))
    return merged.where(expected != F.col("listed_now")).select(*pairs, "listed_before", "listed_now", F.col("last.event_id").alias("event_id"))
