"""Friend-recommendation operators ("people you may know").

Data model: a *list* is one row ``owner, members`` (an adjacency line or a
friend-list row). Lists are never merged. The score of an ordered pair
``(a, b)`` is the number of lists holding both; ``b`` is withheld from ``a``
only when a list owned by ``a`` holds ``b`` (edges are directed and never
mirrored). Candidates rank by score descending, then ID ascending, and the
first ``k`` are kept.

Plan shape (checked with ``explain``):

1. The lists are hash-spread over a fixed number of tasks. Shared lists, own
   lists and the user set all read this one exchange (Spark reuses it), so the
   input is scanned and parsed once.
2. Every list is sent whole to its members, and to its owner; a very long one is sent
   to every task, once, instead of to every member. Where a user's lists
   arrive, its candidates are counted with array operations over Arrow batches
   (:mod:`kinword.operators.shared_lists`), so no pair is shuffled.
3. Members of a user's own lists are left out there, and only its ``k`` best
   candidates go on.
4. The top ``k`` is a ``row_number`` window by user; Spark plans a partial
   ``WindowGroupLimit`` before the shuffle by user, so a user who is a
   candidate of everyone (a hub) sends at most ``k`` rows per task.
5. The fold into one list per user collects at most ``k`` rows per user.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kinword.operators.shared_lists import LONG_LIST, best_rated, best_shared, packed
from kinword.session import shuffle_partitions, write_out

# Members per block on the first side of pair generation.
PAIR_BLOCK = 256

#: Followers of one user that are joined with its list in one task.
FOLLOWER_BLOCK = 1000


def empty_ids() -> Column:
    """An empty array<bigint> literal."""
    return F.array().cast("array<bigint>")


def non_null_ids(ids: Column) -> Column:
    """The non-NULL elements of an ID array; a NULL array becomes empty."""
    return F.filter(F.coalesce(ids, empty_ids()), lambda x: x.isNotNull())


def clean_lists(lists: DataFrame, owner: str = "user_id", friends: str = "friends") -> DataFrame:
    """``owner, members``: each list's distinct non-NULL IDs, in first-seen order."""
    return lists.select(
        F.col(owner).alias("owner"), F.array_distinct(non_null_ids(F.col(friends))).alias("members")
    )


def non_nullable(c: Column) -> Column:
    """``c`` typed as non-nullable, for a column already filtered of NULLs.

    Catalyst then infers no ``isnotnull`` filters on it, so branches of a plan
    that share this input stay identical and Spark reuses its exchange
    instead of recomputing it per branch.
    """
    return F.coalesce(c, F.lit(0).cast("bigint"))


def friend_edges(lists: DataFrame, owner: str = "user_id", friends: str = "friends") -> DataFrame:
    """Distinct directed edges ``user_id, friend_id`` (no reverse edge added)."""
    exploded = lists.where(F.col(owner).isNotNull()).select(
        F.col(owner).alias("user_id"), F.explode(non_null_ids(F.col(friends))).alias("friend_id")
    )
    return exploded.select(
        non_nullable(F.col("user_id")).alias("user_id"), non_nullable(F.col("friend_id")).alias("friend_id")
    ).distinct()


def spread_lists(members: DataFrame, block: int | None = PAIR_BLOCK) -> DataFrame:
    """Non-empty lists, one row per block of ``block`` members (None: one row each),
    hash-spread over ``spark.sql.shuffle.partitions`` tasks.

    The blocks of one long list land in different tasks. The exchange has a
    fixed partition count (adaptive execution does not coalesce it, which
    would undo the spreading), and every consumer of the lists -- pairs,
    edges and the user set -- reads this one exchange, so the input is
    scanned and parsed once.
    """
    d = F.size("members")
    last = (F.ceil(d / F.lit(block)) - 1).cast("int") if block else F.lit(0)
    blocks = members.where(d >= 1).select("owner", "members", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    n = shuffle_partitions(members.sparkSession)
    return blocks.repartition(n, "owner", "block", F.xxhash64("members"))


# The consumers below read the spread lists only through generator outputs
# (outer generators, then filters on what they generate). Filters on the
# spread's own columns would be pushed below its exchange, differently in each
# consumer, and the exchange could no longer be reused: the lists would be
# scanned and parsed once per consumer.


def _users_of_spread(spread: DataFrame, min_members: int = 2) -> DataFrame:
    """Owners of non-empty lists and members of lists of ``min_members`` or more."""
    listed = F.when(F.size("members") >= min_members, F.col("members")).otherwise(empty_ids())
    users = F.when(F.col("block") == 0, F.concat(F.array(F.col("owner")), listed))
    return spread.select(F.explode_outer(users).alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def pairs_of_spread(spread: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """``user_id, candidate_id, via_id`` from :func:`spread_lists` rows."""
    first = spread.select(
        F.col("owner").alias("via_id"),
        "members",
        F.explode_outer(F.slice("members", F.col("block") * block + 1, block)).alias("user_id"),
    ).where(F.col("user_id").isNotNull())
    return first.select("user_id", F.explode_outer("members").alias("candidate_id"), "via_id").where(
        F.col("user_id") != F.col("candidate_id")
    )


def friend_pairs(members: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Every ordered pair of distinct members of each list, with its owner:
    ``user_id, candidate_id, via_id``. ``members`` must be distinct per row."""
    return pairs_of_spread(spread_lists(members, block), block)


def legacy_pairs_of_spread(spread: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Pairs of the legacy scoring, where repeated IDs inflate scores.

    ``spread`` holds lists with order and repeats kept. For each entry ``x``
    (every occurrence) and each later position ``j`` after the *first*
    position of ``x``, both ``(x, list[j])`` and ``(list[j], x)`` are
    emitted, so ``(x, x)`` is possible.
    """
    entries = spread.select(
        "owner", "members", F.explode_outer(F.slice("members", F.col("block") * block + 1, block)).alias("x")
    ).where(F.col("x").isNotNull())
    first_pos = F.array_position(F.col("members"), F.col("x"))
    later = entries.select(
        "owner", "x", F.explode_outer(F.slice("members", (first_pos + 1).cast("int"), F.size("members"))).alias("y")
    ).where(F.col("y").isNotNull())
    both = F.array(
        F.struct(F.col("x").alias("user_id"), F.col("y").alias("candidate_id")),
        F.struct(F.col("y").alias("user_id"), F.col("x").alias("candidate_id")),
    )
    return later.select(F.inline(both), F.col("owner").alias("via_id"))


def mutual_friend_counts(pairs: DataFrame) -> DataFrame:
    """``user_id, candidate_id, mutual_count``: pairs counted per ordered pair."""
    return pairs.groupBy("user_id", "candidate_id").agg(F.count(F.lit(1)).alias("mutual_count"))


def exclude_existing_friends(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop ``(user_id, candidate_id)`` rows for which ``edges`` holds the pair.

    ``edges`` has columns ``user_id, candidate_id``; the anti join uses the
    scores' own keys in the same order, so the scores are not reshuffled.
    """
    return scores.join(edges, ["user_id", "candidate_id"], "left_anti")


def top_k_candidates(candidates: DataFrame, k: int = 10, score: str = "mutual_count") -> DataFrame:
    """Each user's best ``k`` candidates with ``rank`` (1-based, hard cut in ties)."""
    w = Window.partitionBy("user_id").orderBy(F.col(score).desc(), F.col("candidate_id").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k)


def recommendation_users(members: DataFrame, min_members: int = 2) -> DataFrame:
    """Users who get a recommendation row: owners of non-empty lists and
    members of lists with at least ``min_members`` IDs."""
    owners = members.where(F.size("members") >= 1).select(F.col("owner").alias("user_id"))
    listed = members.where(F.size("members") >= min_members).select(F.explode("members").alias("user_id"))
    return owners.unionByName(listed).distinct()


def fold_ranked(top: DataFrame) -> DataFrame:
    """``user_id, recommendations``: candidate IDs in rank order (k rows at most)."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "candidate_id")))
    return top.groupBy("user_id").agg(F.transform(ordered, lambda s: s["candidate_id"]).alias("recommendations"))


def recommendation_lists(users: DataFrame, top: DataFrame) -> DataFrame:
    """One row per user of ``users``; an empty list when they have no candidate."""
    folded = fold_ranked(top)
    return users.join(folded, "user_id", "left").select(
        "user_id", F.coalesce(F.col("recommendations"), empty_ids()).alias("recommendations")
    )


def _unordered_scores(spread: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """``lo, hi, mutual_count`` for every unordered pair ``lo < hi`` of list
    members: each list gives ``d(d-1)/2`` pairs, half of the ordered ones. In a
    sorted list, the partners of a member are those that stand behind it."""
    ordered = spread.select(F.array_sort("members").alias("members"), "block")
    first = ordered.select(
        "members", "block", F.posexplode_outer(F.slice("members", F.col("block") * block + 1, block)).alias("_at", "lo")
    ).where(F.col("lo").isNotNull())
    behind = F.slice("members", F.col("block") * block + F.col("_at") + 2, F.size("members"))
    pairs = first.select("lo", F.explode_outer(behind).alias("hi")).where(F.col("hi").isNotNull())
    return pairs.groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("mutual_count"))


def _own_lists(spread: DataFrame) -> DataFrame:
    """``user_id, ids``: the lists of every owner."""
    owner = F.explode_outer(F.when(F.col("block") == 0, F.array("owner")))
    lists = spread.select("owner", "block", packed(F.col("members")).alias("ids"))
    return lists.select("ids", owner.alias("user_id")).where(F.col("user_id").isNotNull())


def _sent_lists(spread: DataFrame) -> DataFrame:
    """``user_id, task, ids``, and ``owner, notes`` if there are notes: every list for each
    of its members. A list of very many members is sent to every task instead."""
    is_long = F.size("members") > LONG_LIST
    to = lambda user, task: F.struct(user.cast("bigint").alias("user_id"), task.cast("int").alias("task"))
    members = F.transform("members", lambda m: to(m, F.lit(None)))
    tasks = F.sequence(F.lit(0), F.lit(shuffle_partitions(spread.sparkSession) - 1))
    everywhere = F.concat(members, F.transform(tasks, lambda t: to(F.lit(None), t)))
    more = ["owner", "notes"] if "notes" in spread.columns else []
    lists = spread.select(packed(F.col("members")).alias("ids"), is_long.alias("long"), F.when(is_long, everywhere).otherwise(members).alias("to"), *more)
    sent = lists.select("ids", "long", F.explode_outer("to").alias("to"), *more).where(F.col("to").isNotNull())
    # Members of a long list find it in their task.
    elsewhere = F.col("long") & F.col("to.user_id").isNotNull()
    ids = F.when(elsewhere, packed(empty_ids())).otherwise(F.col("ids"))
    if more:
        more = ["owner", F.when(elsewhere, empty_ids()).otherwise(F.col("notes")).alias("notes")]
    return sent.select("to.user_id", "to.task", ids.alias("ids"), *more)


def directed_candidates(spread: DataFrame, best: int | None = None, users: DataFrame | None = None) -> DataFrame:
    """``user_id, candidate_id, mutual_count`` with existing friends excluded, of each
    user's ``best`` candidates only if that is given, and of ``users`` only if they are.
    ``spread`` holds whole lists.

    Every member of a list is sent the list, and every owner its own, which tells
    whom to leave out.
    """
    return best_shared(_sent_lists(spread), _own_lists(spread), best, users)


def rated_candidates(members: DataFrame, notes: DataFrame, k: int, rate: Callable[..., np.ndarray]) -> DataFrame:
    """The rows of :func:`scored_candidates` that can be among a user's ``k`` best by the
    score of ``rate`` (see :func:`kinword.operators.shared_lists.best_rated`).

    ``notes`` has a number ``note`` for each ``user_id``; for others it is 0. It travels
    with the lists, so candidates are judged where they are counted.
    """
    lists = members.where(F.size("members") >= 1).withColumn("_list", F.monotonically_increasing_id())
    entries = lists.select("_list", "owner", F.explode("members").alias("user_id")).join(notes, "user_id", "left")
    entry = F.struct("user_id", F.coalesce("note", F.lit(0).cast("bigint")).alias("note"))
    noted = entries.groupBy("_list", "owner").agg(F.collect_list(entry).alias("_entries"))
    # Written once, as the numbers of the lists must not change between two readers.
    noted = write_out(noted.select("owner", F.col("_entries.user_id").alias("members"), F.col("_entries.note").alias("notes")), "noted-lists")
    spread = noted.withColumn("block", F.lit(0)).repartition(shuffle_partitions(members.sparkSession))
    return best_rated(_sent_lists(spread), _own_lists(spread), k, rate)


def recommend(members: DataFrame, k: int = 10) -> DataFrame:
    """Top-``k`` recommendations per user from ``owner, members`` lists."""
    spread = spread_lists(members, None)
    return recommendation_lists(_users_of_spread(spread), top_k_candidates(directed_candidates(spread, best=k), k))


def _legacy_shared(spread: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """The pairs of :func:`legacy_pairs_of_spread` as one list for each entry's user.

    An entry meets what stands behind the first position of its ID, and every entry whose
    ID first stands before it. In a list without repeats that is the rest of the list.
    """
    repeats = F.size(F.array_distinct("members")) < F.size("members")
    firsts = F.when(repeats, F.transform("members", lambda x: F.array_position("members", x)))
    lists = spread.select("members", "block", firsts.alias("firsts"), F.when(~repeats, packed(F.col("members"))).alias("ids"))
    entries = lists.select("*", F.posexplode_outer(F.slice("members", F.col("block") * block + 1, block)).alias("_at", "user_id"))
    place = F.col("block") * block + F.col("_at") + 1
    behind = F.slice("members", (F.element_at("firsts", place) + 1).cast("int"), F.size("members"))
    before = F.filter("members", lambda x, i: F.get("firsts", i) < place)
    return entries.where(F.col("user_id").isNotNull()).select(
        "user_id", F.coalesce("ids", packed(F.concat(behind, before))).alias("ids"), F.col("firsts").isNotNull().alias("itself")
    )


def recommend_legacy(lists: DataFrame, k: int = 10) -> DataFrame:
    """Recommendations with the legacy scoring (:func:`legacy_pairs_of_spread`).

    ``lists`` holds ``owner, members`` with order and repeats kept (NULLs
    removed). Users with a row: owners of non-empty lists and members of lists
    with two or more entries.
    """
    spread = spread_lists(lists)
    candidates = best_shared(_legacy_shared(spread), _own_lists(spread), k)
    return recommendation_lists(_users_of_spread(spread), top_k_candidates(candidates, k))


def spread_followers(edges: DataFrame, lists: DataFrame, block: int = FOLLOWER_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join of ``edges`` with something that ``lists`` has per user.

    Joined on the followed user alone, all followers of a hub would meet in one
    task. Followers are therefore hashed into blocks of about ``block``, and the
    hub's row goes to each of its blocks: join on ``friend_id`` and ``_block``.
    """
    blocks = edges.groupBy("friend_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    followers = edges.join(blocks, "friend_id").select(
        "user_id", "friend_id", F.pmod(F.xxhash64("user_id"), F.col("_blocks")).cast("int").alias("_block")
    )
    copies = lists.join(blocks, "friend_id").withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return followers, copies.drop("_blocks")


def scored_candidates(members: DataFrame, best: int | None = None, users: DataFrame | None = None) -> DataFrame:
    """Mutual counts with existing friends excluded: of all candidates, or of each
    user's ``best`` ones, which is all that a top-k cut needs. Of all users, or of
    ``users`` (``user_id``)."""
    return directed_candidates(spread_lists(members, None), best, users)


def symmetric_mutual_counts(members: DataFrame) -> DataFrame:
    """``user_id, candidate_id, mutual_count`` for both orders of every pair,
    counted once per unordered pair."""
    scores = _unordered_scores(spread_lists(members))
    both = F.array(
        F.struct(F.col("lo").alias("user_id"), F.col("hi").alias("candidate_id"), F.col("mutual_count")),
        F.struct(F.col("hi").alias("user_id"), F.col("lo").alias("candidate_id"), F.col("mutual_count")),
    )
    return scores.select(F.inline(both))


def lookup(recs: DataFrame, user_ids: list[int]) -> DataFrame:
    """Rows of the given users, matched on the whole numeric ID."""
    return recs.where(F.col("user_id").isin([int(u) for u in user_ids]))


def _lists_with_asked(members: DataFrame, asked: DataFrame) -> DataFrame:
    """``owner, members, asked``: the lists that hold asked users, and which.

    Only (list key, member) rows are compared with the asked users; each list
    itself is moved once, however many members it has.
    """
    keyed = members.withColumn("_list", F.xxhash64("owner", "members"))
    holders = (
        keyed.select("_list", F.explode("members").alias("user_id"))
        .join(asked, "user_id", "left_semi")
        .groupBy("_list")
        .agg(F.collect_set("user_id").alias("_found"))
    )
    # The intersection also undoes a collision of two lists' keys.
    return keyed.join(holders, "_list").select("owner", "members", F.array_intersect("_found", "members").alias("asked"))


def recommend_for(members: DataFrame, users: DataFrame | list[int], k: int = 10) -> DataFrame:
    """Recommendation rows of some users only, computing nothing for the others.

    Pairs are generated for the asked members of each list alone, so the work
    follows the asked users' lists, not the whole graph. ``users`` is a list of
    IDs, which filters the scan, or a DataFrame with ``user_id``.
    """
    if isinstance(users, DataFrame):
        asked = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        holding = _lists_with_asked(members, asked)
        own = members.join(asked.withColumnRenamed("user_id", "owner"), "owner", "left_semi")
    else:
        ids = [int(u) for u in users]
        holding = members.select(
            "owner", "members", F.array_intersect("members", F.array(*map(F.lit, ids)).cast("array<bigint>")).alias("asked")
        ).where(F.size("asked") > 0)
        own = members.where(F.col("owner").isin(ids))
    # Asked members of a long list are paired in several tasks.
    blocks = F.explode(F.sequence(F.lit(0), F.floor((F.size("asked") - 1) / PAIR_BLOCK).cast("int")))
    spread = (
        holding.where((F.size("members") >= 2) & (F.size("asked") > 0))
        .select("members", "asked", blocks.alias("block"))
        .repartition(shuffle_partitions(members.sparkSession), "block", F.xxhash64("members"))
    )
    first = spread.select("members", F.explode(F.slice("asked", F.col("block") * PAIR_BLOCK + 1, PAIR_BLOCK)).alias("user_id"))
    pairs = first.select("user_id", F.explode("members").alias("candidate_id")).where(F.col("user_id") != F.col("candidate_id"))
    friends = own.select(F.col("owner").alias("user_id"), F.explode("members").alias("candidate_id"))
    candidates = exclude_existing_friends(mutual_friend_counts(pairs), friends)
    found = first.select("user_id").unionByName(friends.select("user_id")).distinct()
    return recommendation_lists(found, top_k_candidates(candidates, k))


def mutual_counts_of(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """``user_id, candidate_id, mutual_count`` of the given pairs that share a list.

    For a few known pairs this joins them with the lists of their users instead of
    counting every pair of every list. Equal lists are joined once and counted by
    their number; a user who is in very many lists is spread over several tasks.
    """
    lists = members.where(F.size("members") >= 2).groupBy(F.array_sort("members").alias("members")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    rows = lists.select(F.struct(F.xxhash64("members").alias("id"), "copies").alias("list"), F.explode("members").alias("member"))
    asked = pairs.where(F.col("user_id") != F.col("candidate_id")).select("user_id", "candidate_id").distinct()
    held, wanted = spread_followers(
        rows.select(F.col("list").alias("user_id"), F.col("member").alias("friend_id")),
        asked.select(F.col("user_id").alias("friend_id"), "candidate_id"),
    )
    shared = (
        held.join(wanted, ["friend_id", "_block"])
        .select(F.col("user_id").alias("list"), F.col("friend_id").alias("user_id"), "candidate_id")
        .join(rows.withColumnRenamed("member", "candidate_id"), ["list", "candidate_id"], "left_semi")
    )
    return shared.groupBy("user_id", "candidate_id").agg(F.sum("list.copies").alias("mutual_count"))


def answer_requests(requests: DataFrame, recs: DataFrame) -> DataFrame:
    """Inner join of requests with recommendation rows on ``user_id``."""
    return requests.where(F.col("user_id").isNotNull()).join(recs, "user_id").select(
        "request_id", "user_id", "recommendations"
    )
