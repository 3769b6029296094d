"""Approximate operators: distinct counts, heavy hitters, similar sets.

* Distinct counts use theta sketches (exact while a set has fewer than
  ``2**lg_entries`` members, about ``1/sqrt(2**lg_entries)`` relative error
  beyond). Sketches merge, so a corpus-wide estimate is the union of the
  per-input sketches: no second pass over the tokens.
* Heavy hitters use Spark's frequent-item sketches, whose memory is bounded by
  the number of values they track, whatever the data.
* Similar sets use MinHash signatures with banded locality-sensitive hashing;
  candidate pairs are then verified exactly, so no reported pair is false.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinword.operators.graph import spread_followers

#: Sketches of this many groups of input partitions meet in the last merge.
MERGE_GROUPS = 256
#: Users with one and the same friend set that a task pairs up with others at a time.
CLASS_BLOCK = 5000


def distinct_words_estimate(tokens: DataFrame, key: str, lg_entries: int = 14) -> DataFrame:
    """``key, tokens, distinct_words_estimate`` per key, plus a NULL-key row
    for all keys together (the union of the per-key sketches)."""
    per_key = tokens.groupBy(key).agg(
        F.count(F.lit(1)).alias("tokens"), F.theta_sketch_agg("word", lg_entries).alias("_sk")
    )
    # The union reads the per-key aggregate twice; Spark reuses its exchange.
    total = per_key.agg(
        F.sum("tokens").alias("tokens"), F.theta_union_agg("_sk", lg_entries).alias("_sk")
    ).select(F.lit(None).cast("string").alias(key), "tokens", "_sk")
    both = per_key.unionByName(total).where(F.col("tokens") > 0)
    est = F.least(F.theta_sketch_estimate("_sk"), F.col("tokens"))
    return both.select(key, F.col("tokens").cast("bigint").alias("tokens"), est.cast("bigint").alias("distinct_words_estimate"))


def heavy_hitters(tokens: DataFrame, column: str = "word", support: float = 0.001, k: int = 10000) -> DataFrame:
    """Values holding at least ``support`` of all rows: ``column, count_estimate``.

    Spark's frequent-item sketches track at least ``k`` values each. Their estimate
    is never below the truth and at most ``3.5 / k`` of all rows above it, so every
    value at the support is reported, and none that is more than that below it.
    ``3.5 / k`` must be less than half of ``support``.

    Sketches are merged in two levels, since one task could not take in those of
    all input partitions of a large table.
    """
    rows = tokens.where(F.col(column).isNotNull())
    partial = rows.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("_group")).agg(
        F.count(F.lit(1)).alias("_rows"), F.call_function("approx_top_k_accumulate", F.col(column), F.lit(k)).alias("_top")
    )
    # Grouped by a constant, an empty table gives no row instead of an empty sketch.
    merged = partial.groupBy(F.lit("all")).agg(
        F.sum("_rows").alias("_rows"), F.call_function("approx_top_k_combine", F.col("_top"), F.lit(k)).alias("_top")
    )
    # Values at the support number 1 / support at most, overestimated ones twice that.
    items = F.call_function("approx_top_k_estimate", F.col("_top"), F.lit(min(k, math.ceil(2 / support))))
    return (
        merged.select("_rows", F.inline(items).alias(column, "count_estimate"))
        .where(F.col("count_estimate") >= F.col("_rows") * support)
        .select(column, "count_estimate")
    )


def two_hop_estimate(edges: DataFrame, owners: DataFrame, lg_entries: int = 12) -> DataFrame:
    """``user_id, friends, friends_of_friends_estimate`` over directed edges.

    The reach of ``u`` is the union of the out-neighbour sketches of its
    friends; the sketch of ``u``'s own friends plus ``u`` is subtracted with a
    theta set difference. A friend's sketch is shipped once per in-edge and
    is at most ``2**lg_entries`` hashes, whatever its degree, so a hub with a
    huge list costs a bounded amount per follower instead of its full list.
    """
    out_sketch = edges.groupBy("user_id").agg(F.theta_sketch_agg("friend_id", lg_entries).alias("_nx"))
    followers, sketches = spread_followers(edges, out_sketch.withColumnRenamed("user_id", "friend_id"))
    reach = (
        followers.join(sketches, ["friend_id", "_block"])
        .groupBy("user_id")
        .agg(F.theta_union_agg("_nx", lg_entries).alias("_reach"))
    )
    own_rows = edges.select("user_id", F.col("friend_id").alias("_x")).unionByName(
        owners.select("user_id", F.col("user_id").alias("_x"))
    )
    own = own_rows.groupBy("user_id").agg(F.theta_sketch_agg("_x", lg_entries).alias("_own"))
    friends = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends"))
    estimate = F.when(
        F.col("_reach").isNull(), F.lit(0)
    ).otherwise(F.theta_sketch_estimate(F.theta_difference("_reach", "_own")))
    return (
        owners.join(own, "user_id", "left")
        .join(reach, "user_id", "left")
        .join(friends, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("friends", F.lit(0)).cast("bigint").alias("friends"),
            estimate.cast("bigint").alias("friends_of_friends_estimate"),
        )
    )


def minhash_similar_pairs(
    edges: DataFrame,
    min_size: int = 5,
    threshold: float = 0.5,
    bands: int = 25,
    rows_per_band: int = 3,
) -> DataFrame:
    """Pairs ``user_a < user_b`` whose out-neighbour sets have Jaccard
    similarity at least ``threshold``: ``user_a, user_b, jaccard_estimate``.

    Signatures are ``bands * rows_per_band`` minimums of seeded hashes (one
    aggregate per user, no explode). Users sharing a whole band collide in one
    bucket; a pair of similarity ``s`` becomes a candidate with probability
    ``1 - (1 - s**r)**b`` (0.96 at s = 0.5 with the defaults). Candidates are
    verified exactly with a join of their edges, so the reported value is the
    true similarity and every reported pair passes the threshold. Users with equal
    sets are compared as one and only paired up at the end.
    """
    n = bands * rows_per_band
    hashed = F.xxhash64("friend_id", F.lit("set"))
    sized = edges.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_size"),
        F.bit_xor(hashed).alias("_xor"),
        F.sum(hashed.cast("decimal(20,0)")).alias("_sum"),
        *[F.min(F.xxhash64(F.col("friend_id"), F.lit(i))).alias(f"_h{i}") for i in range(n)],
    ).where(F.col("_size") >= min_size)
    # Users with equal sets form a class; only its smallest user is compared.
    same_set = ["_size", "_xor", "_sum"]
    classes = sized.groupBy(*same_set).agg(
        F.min("user_id").alias("first"), F.count(F.lit(1)).alias("_users"), *[F.first(f"_h{i}").alias(f"_h{i}") for i in range(n)]
    )
    members = sized.select("user_id", *same_set).join(classes.select("first", "_users", *same_set), same_set).select("user_id", "first", "_users")
    band_keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"_h{b * rows_per_band + j}") for j in range(rows_per_band)]).alias("bucket"),
            )
            for b in range(bands)
        ]
    )
    buckets = classes.select("first", "_size", "_users", F.inline(band_keys))
    side = lambda s: buckets.select(F.col("first").alias(f"first_{s}"), F.col("_size").alias(f"_s{s}"), F.col("_users").alias(f"_u{s}"), "band", "bucket")
    # Sets of too different sizes cannot be similar enough.
    may_pass = F.least("_sa", "_sb") >= F.greatest("_sa", "_sb") * threshold
    candidates = (
        side("a").join(side("b"), ["band", "bucket"]).where((F.col("first_a") < F.col("first_b")) & may_pass).drop("band", "bucket").distinct()
    )
    # Common neighbours of each candidate pair: a's edges joined to b's edges on the neighbour.
    ea = edges.select(F.col("user_id").alias("first_a"), "friend_id")
    eb = edges.select(F.col("user_id").alias("first_b"), "friend_id")
    common = (
        candidates.join(ea, "first_a")
        .join(eb, ["first_b", "friend_id"])
        .groupBy("first_a", "first_b", "_sa", "_sb", "_ub")
        .agg(F.count(F.lit(1)).alias("_common"))
    )
    jaccard = F.col("_common") / (F.col("_sa") + F.col("_sb") - F.col("_common"))
    similar = common.select("first_a", "first_b", "_ub", jaccard.alias("jaccard_estimate")).where(F.col("jaccard_estimate") >= threshold)
    equal = classes.where(F.col("_users") > 1).select(
        F.col("first").alias("first_a"), F.col("first").alias("first_b"), F.col("_users").alias("_ub"), F.lit(1.0).alias("jaccard_estimate")
    )
    # Every user of one class with every user of the other, a large class in blocks.
    blocks = lambda users: F.ceil(F.col(users) / CLASS_BLOCK).cast("int")
    left = similar.unionByName(equal).join(members.select(F.col("first").alias("first_a"), F.col("user_id").alias("_x")), "first_a")
    left = left.withColumn("_block", F.pmod(F.xxhash64("_x"), blocks("_ub")).cast("int"))
    right = members.select(
        F.col("first").alias("first_b"), F.col("user_id").alias("_y"), F.explode(F.sequence(F.lit(0), blocks("_users") - 1)).alias("_block")
    )
    once = (F.col("first_a") != F.col("first_b")) | (F.col("_x") < F.col("_y"))
    return (
        left.join(right, ["first_b", "_block"])
        .where(once)
        .select(F.least("_x", "_y").alias("user_a"), F.greatest("_x", "_y").alias("user_b"), "jaccard_estimate")
    )
