"""Graph measures over directed friend edges and the undirected friend graph.

Inputs are edge tables ``user_id, friend_id`` (distinct, directed; see
:func:`kinword.operators.graph.friend_edges`). Hubs -- users listed by a
large share of everyone -- are the scaling hazard, so these operators count
with aggregations over pair keys rather than collecting a user's neighbours,
and where arrays are built their length is bounded by a degree ordering or a
block size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kinword.operators.components import component_roots
from kinword.operators.graph import directed_candidates, empty_ids, non_null_ids, spread_followers, spread_lists, top_k_candidates
from kinword.operators.shared_lists import count_reached, packed, unpacked
from kinword.session import cut_lineage, shuffle_partitions

# Neighbours per block when pairing the members of one neighbourhood.
NEIGHBOUR_BLOCK = 512


def graph_users(lists: DataFrame, edges: DataFrame) -> DataFrame:
    """Every list owner and every listed ID."""
    return lists.select("user_id").unionByName(edges.select(F.col("friend_id").alias("user_id"))).distinct()


def user_degrees(lists: DataFrame, edges: DataFrame) -> DataFrame:
    """``user_id, out_degree, in_degree, mutual_degree, rows``.

    One aggregation over a union of tagged rows (out-edges, in-edges,
    reciprocated edges and list rows) instead of four joins.
    """
    recip = edges.alias("e").join(
        edges.alias("r"),
        (F.col("e.user_id") == F.col("r.friend_id")) & (F.col("e.friend_id") == F.col("r.user_id")),
        "left_semi",
    )
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    tagged = (
        edges.select("user_id", one.alias("o"), zero.alias("i"), zero.alias("m"), zero.alias("r"))
        .unionByName(edges.select(F.col("friend_id").alias("user_id"), zero.alias("o"), one.alias("i"), zero.alias("m"), zero.alias("r")))
        .unionByName(recip.select("user_id", zero.alias("o"), zero.alias("i"), one.alias("m"), zero.alias("r")))
        .unionByName(lists.select("user_id", zero.alias("o"), zero.alias("i"), zero.alias("m"), one.alias("r")))
    )
    return tagged.groupBy("user_id").agg(
        F.sum("o").alias("out_degree"),
        F.sum("i").alias("in_degree"),
        F.sum("m").alias("mutual_degree"),
        F.sum("r").alias("rows"),
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """``kind ('out'/'in'), degree, users``."""
    kinds = degrees.select(
        F.inline(
            F.array(
                F.struct(F.lit("out").alias("kind"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("in").alias("kind"), F.col("in_degree").alias("degree")),
            )
        )
    )
    return kinds.groupBy("kind", "degree").agg(F.count(F.lit(1)).alias("users"))


def most_listed(degrees: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the highest in-degree (ties by lower ID), with rank.

    ``orderBy`` + ``limit`` keeps ``n`` rows per task before merging them.
    """
    order = [F.col("in_degree").desc(), F.col("user_id").asc()]
    best = degrees.orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "user_id", "in_degree", "out_degree")


def unreciprocated_edges(lists: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges ``a -> b`` (a != b) without ``b -> a``, with ``friend_has_list``."""
    reverse = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    # A self-loop is its own reverse, so the anti join already drops it.
    one_way = edges.join(reverse, ["user_id", "friend_id"], "left_anti")
    owners = lists.select(F.col("user_id").alias("friend_id")).distinct().withColumn("friend_has_list", F.lit(True))
    return one_way.join(owners, "friend_id", "left").select(
        "user_id", "friend_id", F.coalesce("friend_has_list", F.lit(False)).alias("friend_has_list")
    )


def two_hop_reach(lists: DataFrame, edges: DataFrame) -> DataFrame:
    """``user_id, friends, friends_of_friends`` along directed edges, per owner.

    Paths ``u -> x -> c`` are a join on ``x``, with the followers of a hub ``x``
    spread over several tasks. A follower is sent the whole list of ``x``, and what its
    lists hold together is counted where they arrive, so no path is ever shuffled.
    """
    whole = edges.groupBy("user_id").agg(packed(F.collect_list("friend_id")).alias("ids"))
    followers, listed = spread_followers(edges, whole.withColumnRenamed("user_id", "friend_id"))
    fof = count_reached(followers.join(listed, ["friend_id", "_block"]), whole).withColumnRenamed("reached", "friends_of_friends")
    friends = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends"))
    owners = lists.select("user_id").distinct()
    return owners.join(friends, "user_id", "left").join(fof, "user_id", "left").select(
        "user_id",
        F.coalesce("friends", F.lit(0)).cast("bigint").alias("friends"),
        F.coalesce("friends_of_friends", F.lit(0)).cast("bigint").alias("friends_of_friends"),
    )


def explain_recommendations(top: DataFrame, members: DataFrame, max_via: int = 3) -> DataFrame:
    """Add ``via_ids``: the smallest ``max_via`` distinct owners of lists
    holding both the user and the candidate.

    Every list is sent whole to its members and meets all candidates of a user at once, so
    only candidates that it holds travel on; the per-pair owners are cut to
    ``max_via`` with a window limit before they are collected.
    """
    wanted = top.groupBy("user_id").agg(F.collect_list("candidate_id").alias("_candidates"))
    lists = members.select(F.col("owner").alias("via"), packed(F.col("members")).alias("ids"), "members")
    sent = lists.select("via", "ids", F.explode("members").alias("user_id")).join(wanted, "user_id")
    held = F.explode(F.array_intersect("_candidates", unpacked(F.col("ids"))))
    owners = sent.select("user_id", held.alias("candidate_id"), "via").distinct()
    w = Window.partitionBy("user_id", "candidate_id").orderBy("via")
    smallest = owners.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_via)
    vias = smallest.groupBy("user_id", "candidate_id").agg(F.array_sort(F.collect_list("via")).alias("via_ids"))
    return top.join(vias, ["user_id", "candidate_id"], "left").select(
        "user_id", "candidate_id", "rank", "mutual_count", F.coalesce("via_ids", empty_ids()).alias("via_ids")
    )


def candidate_jaccard(top: DataFrame, edges: DataFrame) -> DataFrame:
    """``user_id, candidate_id, rank, common, jaccard`` of out-neighbour sets."""
    out = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("_deg"))
    nu = edges.select("user_id", F.col("friend_id").alias("_b"))
    nc = edges.select(F.col("user_id").alias("candidate_id"), F.col("friend_id").alias("_b"))
    common = (
        top.select("user_id", "candidate_id")
        .join(nu, "user_id")
        .join(nc, ["candidate_id", "_b"], "left_semi")
        .groupBy("user_id", "candidate_id")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    du = out.select("user_id", F.col("_deg").alias("_du"))
    dc = out.select(F.col("user_id").alias("candidate_id"), F.col("_deg").alias("_dc"))
    c = F.coalesce("common", F.lit(0)).cast("bigint")
    union = F.coalesce("_du", F.lit(0)) + F.coalesce("_dc", F.lit(0)) - c
    return (
        top.join(common, ["user_id", "candidate_id"], "left")
        .join(du, "user_id", "left")
        .join(dc, "candidate_id", "left")
        .select(
            "user_id", "candidate_id", "rank", c.alias("common"),
            F.when(union > 0, c / union).alias("jaccard"),
        )
    )


def undirected_edges(edges: DataFrame) -> DataFrame:
    """``u, v`` for both orientations of every edge, self-loops dropped, distinct."""
    fwd = edges.select(F.col("user_id").alias("u"), F.col("friend_id").alias("v"))
    rev = edges.select(F.col("friend_id").alias("u"), F.col("user_id").alias("v"))
    return fwd.unionByName(rev).where(F.col("u") != F.col("v")).distinct()


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``user_id, degree, triangles, clustering`` on the undirected graph.

    Edges are oriented from the lower to the higher (degree, ID) endpoint.
    Every out-list then has at most ``sqrt(2m)`` members, hubs having the
    shortest. A triangle ``a < b < c`` is found exactly once, on the oriented
    edge ``a -> b``, as ``c`` in the intersection of the out-lists of ``a`` and
    ``b``, and credits its three corners.
    """
    und = undirected_edges(edges)
    deg = und.groupBy("u").agg(F.count(F.lit(1)).alias("degree"))
    du = deg.select(F.col("u"), F.col("degree").alias("_du"))
    dv = deg.select(F.col("u").alias("v"), F.col("degree").alias("_dv"))
    oriented = und.join(du, "u").join(dv, "v").where(
        (F.col("_du") < F.col("_dv")) | ((F.col("_du") == F.col("_dv")) & (F.col("u") < F.col("v")))
    ).select("u", "v")
    out_lists = oriented.groupBy("u").agg(F.collect_list("v").alias("_out"))
    a_out = out_lists.select(F.col("u"), F.col("_out").alias("_ao"))
    b_out = out_lists.select(F.col("u").alias("v"), F.col("_out").alias("_bo"))
    tri = oriented.join(a_out, "u").join(b_out, "v").select(
        "u", "v", F.explode(F.array_intersect("_ao", "_bo")).alias("w")
    )
    corners = tri.select(F.explode(F.array("u", "v", "w")).alias("u"))
    per_vertex = corners.groupBy("u").agg(F.count(F.lit(1)).alias("triangles"))
    d = F.col("degree")
    t = F.coalesce("triangles", F.lit(0)).cast("bigint")
    return deg.join(per_vertex, "u", "left").select(
        F.col("u").alias("user_id"),
        d.cast("bigint").alias("degree"),
        t.alias("triangles"),
        F.when(d >= 2, 2.0 * t / (d * (d - 1))).alias("clustering"),
    )


def neighbourhood_pairs(und: DataFrame, block: int = NEIGHBOUR_BLOCK) -> DataFrame:
    """``user_id, candidate_id, via_id`` for every ordered pair of distinct
    neighbours of every vertex ``via_id`` of an undirected edge table ``u, v``.

    A vertex's neighbours are hashed into ``ceil(degree / block)`` blocks that
    are collected separately (each about ``block`` long), and every ordered
    pair of blocks of one vertex becomes its own join key, so a hub's
    quadratic pair work is spread over many tasks instead of one.
    """
    deg = und.groupBy("u").agg(F.count(F.lit(1)).alias("_d"))
    nb = F.ceil(F.col("_d") / F.lit(block)).cast("int")
    tagged = und.join(deg, "u").select(
        "u", "v", nb.alias("_nb"), F.pmod(F.xxhash64("v"), nb).cast("int").alias("_blk")
    )
    blocks = tagged.groupBy("u", "_nb", "_blk").agg(F.collect_list("v").alias("_arr"))
    partner = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = blocks.select("u", F.col("_blk").alias("_i"), partner.alias("_j"), F.col("_arr").alias("_a"))
    right = blocks.select("u", F.col("_blk").alias("_j"), partner.alias("_i"), F.col("_arr").alias("_c"))
    joined = left.join(right, ["u", "_i", "_j"])
    firsts = joined.select(F.col("u").alias("via_id"), "_c", F.explode("_a").alias("user_id"))
    return firsts.select("user_id", F.explode("_c").alias("candidate_id"), "via_id").where(
        F.col("user_id") != F.col("candidate_id")
    )


def mutual_friends_undirected(edges: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, recommendations, top_mutual`` by distinct common neighbours."""
    und = undirected_edges(edges)
    near = und.groupBy("u").agg(F.collect_list("v").alias("members"))
    # Every vertex is one list of neighbours, which each of them is sent.
    spread = spread_lists(near.withColumnRenamed("u", "owner"), None)
    top = top_k_candidates(directed_candidates(spread, best=k), k)
    folded = top.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "candidate_id", "mutual_count"))).alias("_s")
    )
    vertices = und.select(F.col("u").alias("user_id")).distinct()
    return vertices.join(folded, "user_id", "left").select(
        "user_id",
        F.coalesce(F.transform("_s", lambda s: s["candidate_id"]), empty_ids()).alias("recommendations"),
        F.coalesce(F.col("_s")[0]["mutual_count"], F.lit(0)).cast("bigint").alias("top_mutual"),
    )


def connected_components(vertices: DataFrame, und: DataFrame) -> DataFrame:
    """``user_id, component_id, component_size``: label = smallest ID in the component."""
    roots = component_roots(und.select("u", "v"))
    labels = vertices.join(roots.withColumnRenamed("u", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("root", "user_id").alias("component_id")
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("user_id", "component_id", F.col("component_size").cast("bigint"))


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    rel_error: float = 5e-5,
    block: int = 10,
) -> DataFrame:
    """``user_id, rank`` by power iteration, dangling mass spread evenly.

    ``edges`` are directed and distinct without self-loops. With uniform
    teleportation and dangling mass spread uniformly, the ranks are the
    normalized solution of ``x = (1 - d) / N + d * M x``: the dangling share
    only rescales ``x``, so an iteration needs no global sum. It is a join of
    ``x`` with the out-edges on the source (co-partitioned, no shuffle) and a
    sum per destination (one shuffle).

    Iterations are chained lazily in blocks of ``block`` and each block ends
    in a checkpoint, which cuts the lineage and gives the driver one one-row
    aggregate: the L1 distance ``D`` between the last two checkpoints. The map
    is a contraction by ``d`` in L1, so the L1 error is below
    ``q / (1 - q) * D`` with ``q = d**block``; every rank is at least
    ``(1 - d) / N`` of the total, which turns that into a bound on the
    relative error of every rank. Iteration stops once the bound (doubled for
    the final normalization) is below ``rel_error``.

    The sum of ``x`` nears its final value most slowly, by ``d`` an iteration. It is
    known beforehand how much leaves the graph where users list nobody, so before each
    block ``x`` is scaled to the sum at which that equals what is added.
    """
    n = vertices.count()
    if n == 0:
        return vertices.select("user_id", F.lit(0.0).alias("rank"))
    # Edges by source and vertices by ID share one hash partitioning with a
    # fixed count, so the two joins of an iteration need no shuffle.
    parts = shuffle_partitions(vertices.sparkSession)
    out_deg = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("_out"))
    weighted = cut_lineage(
        edges.join(out_deg, "user_id")
        .select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst"), (1.0 / F.col("_out")).alias("_w"))
        .repartition(parts, "src")
    )
    ends = F.col("_out").isNull().alias("_ends")
    static = cut_lineage(vertices.join(out_deg, "user_id", "left").select("user_id", ends).repartition(parts, "user_id"))
    base = (1.0 - damping) / n
    lost = F.sum(F.col("x") * F.when(F.col("_ends"), 1.0).otherwise(1.0 - damping))
    x = static.select("user_id", "_ends", F.lit(base).alias("x"))
    leaving = x.agg(lost).first()[0]
    q = damping**block
    while True:
        x = x.withColumn("x", F.col("x") * ((1.0 - damping) / leaving))
        step = x
        for _ in range(block):
            contrib = (
                weighted.join(step.select(F.col("user_id").alias("src"), F.col("x").alias("_x")), "src")
                .groupBy("dst")
                .agg(F.sum(F.col("_x") * F.col("_w")).alias("_in"))
                .withColumnRenamed("dst", "user_id")
            )
            step = static.join(contrib, "user_id", "left").select(
                "user_id", "_ends", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x")
            )
        step = cut_lineage(step)
        distance, leaving = step.join(x.select("user_id", F.col("x").alias("_old")), "user_id").agg(
            F.sum(F.abs(F.col("x") - F.col("_old"))), lost
        ).first()
        x = step
        bound = 2.0 * q / (1.0 - q) * distance * n / (1.0 - damping)
        if bound < rel_error:
            break
    total = x.agg(F.sum("x")).scalar()
    return x.select("user_id", (F.col("x") / total).alias("rank"))


def merge_lists(lists: DataFrame) -> DataFrame:
    """``user_id, friends (distinct, ascending), rows, last_updated_at``.

    The friends of one user are gathered with ``collect_set`` -- the result
    is the user's own list, so its length is the user's out-degree.
    """
    exploded = lists.select("user_id", "updated_at", F.explode_outer(non_null_ids(F.col("friends"))).alias("f"))
    per_user_rows = lists.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("updated_at").alias("last_updated_at")
    )
    ids = exploded.where(F.col("f").isNotNull()).groupBy("user_id").agg(F.array_sort(F.collect_set("f")).alias("friends"))
    return per_user_rows.join(ids, "user_id", "left").select(
        "user_id", F.coalesce("friends", empty_ids()).alias("friends"), F.col("rows").cast("bigint"), "last_updated_at"
    )
