"""Saved friend recommendations, brought up to date from the changes of a day.

Ranking everybody's candidates again takes as long as the first time, however little
has changed. Instead, the state of the last refresh is kept in a folder:

* ``edges``: listed friends of the snapshot, and the deciding event of every pair;
* ``users``: how many friends a user lists, and how many lists hold the user with others;
* ``top``: each user's recommendations.

A refresh turns new events into listed and unlisted friends. Scores can only differ for
members of lists that changed, and for the lists' owners; their candidates are ranked
again from the saved edges. How often two users stand together is not saved: there are
many times more such pairs than friends.

Every refresh adds its own small part to each table and counts only once its last file is
written, so a refresh that was interrupted is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.operators import graph
from kinword.operators.events import apply_decisions, latest_decisions
from kinword.session import write_out

_DECISION = "decision struct<event_time: timestamp, event_id: bigint, is_remove: boolean>"
_SCHEMAS = {
    "edges": f"user_id bigint, friend_id bigint, {_DECISION}",
    "users": "user_id bigint, listed bigint, company bigint",
    "top": "user_id bigint, top array<bigint>",
}


def _refreshes(spark: SparkSession, state: str) -> int:
    """How many refreshes, the first save included, the state has taken in."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{state}/done/part=*/_SUCCESS")
    return len(done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or [])


def _read(spark: SparkSession, state: str, table: str, parts: int) -> DataFrame:
    rows = spark.read.schema(f"{_SCHEMAS[table]}, part int").parquet(f"{state}/{table}")
    return rows.where(F.col("part") < parts)


def _write(tables: dict[str, DataFrame], state: str, part: int) -> None:
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{state}/{name}/part={part}")
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame([(part,)], "number int").write.mode("overwrite").parquet(f"{state}/done/part={part}")


def _is_listed(decision: Column) -> Column:
    """Whether an edge with this deciding event, if any, is in the list."""
    return F.coalesce(~decision["is_remove"], F.lit(True))


def _decided(edges: DataFrame) -> DataFrame:
    """One row per pair with its latest decision. A pair of the snapshot without a
    decision has a null one; other pairs always have one."""
    return edges.groupBy("user_id", "friend_id").agg(F.max("decision").alias("decision"))


def _best(lists: DataFrame, k: int, users: DataFrame | None = None) -> DataFrame:
    """``user_id, recommendations`` of those who have any, from ``owner, members`` lists."""
    return graph.fold_ranked(graph.top_k_candidates(graph.scored_candidates(lists, k, users), k))


def save(lists: DataFrame, events: DataFrame, state: str, k: int = 10) -> None:
    """Compute recommendations from friend lists with all ``events`` applied, and save
    them with the state that refreshes start from. ``state`` must not exist."""
    spark = lists.sparkSession
    if _refreshes(spark, state):
        raise ValueError(f"{state} already holds saved recommendations")
    decisions = latest_decisions(events)
    snapshot = graph.friend_edges(lists).withColumn("decision", F.lit(None).cast(_DECISION.split(" ", 1)[1]))
    current = apply_decisions(lists, decisions).select(F.col("user_id").alias("owner"), F.col("friends").alias("members"))
    current = write_out(current.where(F.size("members") > 0), "current-lists")
    none = F.lit(0).cast("bigint")
    sizes = current.select(F.col("owner").alias("user_id"), F.size("members").cast("bigint").alias("listed"), none.alias("company"))
    company = current.where(F.size("members") > 1).select(F.explode("members").alias("user_id"), none.alias("listed"), F.lit(1).cast("bigint").alias("company"))
    users = write_out(_summed(sizes.unionByName(company)), "recommended-users")
    top = users.join(_best(current, k), "user_id", "left")
    top = top.select("user_id", F.coalesce("recommendations", graph.empty_ids()).alias("top"))
    _write({"edges": snapshot.unionByName(decisions), "users": users, "top": top}, state, 0)


def _summed(users: DataFrame) -> DataFrame:
    return users.groupBy("user_id").agg(F.sum("listed").alias("listed"), F.sum("company").alias("company"))


def saved_recommendations(spark: SparkSession, state: str) -> DataFrame:
    """``user_id, recommendations`` after the last complete refresh."""
    top = _latest_top(_read(spark, state, "top", _refreshes(spark, state)))
    return top.where(F.col("top").isNotNull()).select("user_id", F.col("top").alias("recommendations"))


def _latest_top(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.max_by("top", "part").alias("top"))


def _changed_friends(edges: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decisions that are new, friends that lists gain or lose by them)."""
    new = latest_decisions(events).withColumnRenamed("decision", "_new")
    known = edges.join(new, ["user_id", "friend_id"], "left_semi")
    known = _decided(known).select("user_id", "friend_id", "decision", F.lit(True).alias("_known"))
    later = new.join(known, ["user_id", "friend_id"], "left").where(F.col("decision").isNull() | (F.col("_new") > F.col("decision")))
    later = write_out(later, "new-decisions")
    was = F.coalesce("_known", F.lit(False)) & _is_listed(F.col("decision"))
    change = _is_listed(F.col("_new")).cast("int") - was.cast("int")
    changed = later.select("user_id", "friend_id", change.alias("change")).where(F.col("change") != 0)
    return later.select("user_id", "friend_id", F.col("_new").alias("decision")), changed


def _user_changes(edges: DataFrame, changed: DataFrame) -> DataFrame:
    """``user_id, listed, company``: by how much the numbers of a user change, for all
    owners and all earlier and present members of the lists that changed.

    ``edges`` has the new decisions in it.
    """
    owners = changed.select("user_id").distinct()
    members = _decided(edges.join(owners, "user_id", "left_semi")).join(changed, ["user_id", "friend_id"], "left")
    now = _is_listed(F.col("decision")).cast("int")
    members = members.select("user_id", "friend_id", now.alias("now"), (now - F.coalesce("change", F.lit(0))).alias("before"))
    members = write_out(members.where("now + before > 0"), "changed-lists")
    sizes = members.groupBy("user_id").agg(F.sum("now").alias("_now"), F.sum("before").alias("_before"))
    company = F.when(F.col("_now") > 1, F.col("now")).otherwise(0) - F.when(F.col("_before") > 1, F.col("before")).otherwise(0)
    none = F.lit(0).cast("bigint")
    by_list = members.join(sizes, "user_id").select(F.col("friend_id").alias("user_id"), none.alias("listed"), company.cast("bigint").alias("company"))
    return _summed(by_list.unionByName(sizes.select("user_id", (F.col("_now") - F.col("_before")).alias("listed"), none.alias("company"))))


def refresh(spark: SparkSession, state: str, events: DataFrame, k: int = 10) -> DataFrame:
    """Take new ``events`` into the saved recommendations at ``state``.

    Returns ``user_id, recommendations`` for every user whose recommendations changed,
    null for those who no longer have any row. Events may be late or delivered again.
    ``k`` must be that of :func:`save`.
    """
    part = _refreshes(spark, state)
    if not part:
        raise ValueError(f"{state} holds no saved recommendations")
    old = {name: _read(spark, state, name, part).drop(*([] if name == "top" else ["part"])) for name in _SCHEMAS}
    decisions, changed = _changed_friends(old["edges"], events)
    edges = old["edges"].unionByName(decisions)
    user_changes = write_out(_user_changes(edges, changed), "user-changes")
    users = user_changes.select("user_id")
    # Who has a row: owners of lists with friends, and members of lists with company.
    totals = _summed(old["users"].join(users, "user_id", "left_semi").unionByName(user_changes))
    present = totals.where((F.col("listed") > 0) | (F.col("company") > 0)).select("user_id", F.lit(True).alias("_present"))
    listed = _decided(edges).where(_is_listed(F.col("decision")))
    lists = listed.groupBy(F.col("user_id").alias("owner")).agg(F.collect_list("friend_id").alias("members"))
    top = (
        users.join(present, "user_id", "left")
        .join(_best(lists, k, users), "user_id", "left")
        .select("user_id", F.when(F.col("_present"), F.coalesce("recommendations", graph.empty_ids())).alias("top"))
    )
    saved = _latest_top(old["top"].join(users, "user_id", "left_semi")).withColumnRenamed("top", "_saved")
    different = top.join(saved, "user_id", "left").where(~F.col("top").eqNullSafe(F.col("_saved"))).select("user_id", "top")
    different = write_out(different, "changed-top")
    _write({"edges": decisions, "users": user_changes, "top": different}, state, part)
    return different.withColumnRenamed("top", "recommendations")


def compact(spark: SparkSession, state: str, new_state: str) -> None:
    """Write the state as if it had been saved just now, to a folder of its own, so
    that later refreshes read one part instead of one for each day."""
    parts = _refreshes(spark, state)
    rows = {name: _read(spark, state, name, parts) for name in _SCHEMAS}
    tables = {
        "edges": _decided(rows["edges"]),
        "users": _summed(rows["users"]).where((F.col("listed") != 0) | (F.col("company") != 0)),
        "top": _latest_top(rows["top"]).where(F.col("top").isNotNull()),
    }
    _write(tables, new_state, 0)
