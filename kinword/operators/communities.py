"""Communities of an undirected graph: groups with more links inside than chance
would give, found by raising the modularity of the division.

Every node may move to the community of a neighbour if that raises modularity. All
nodes are judged at once, but only half of them move in a round, so two
neighbours do not keep swapping places. Once few nodes want to move, each community
becomes one node of a smaller graph, on which whole communities move. The
outcome is then refined from the full graph again, until that gains little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinword.operators.components import component_roots
from kinword.operators.graph import FOLLOWER_BLOCK
from kinword.session import write_out

#: Share of nodes that may still want to move when a level counts as settled.
RESTLESS = 0.01
#: Rounds without a new low of restless nodes after which a level is left as it is.
PATIENCE = 5
#: Gain in modularity below which the search ends.
MIN_RISE = 0.005


def _move(links: DataFrame, nodes: DataFrame, weight: int, turn: int) -> DataFrame:
    """One round: ``nodes`` (``u, k, blocks, c``) with new ``c``, and ``restless``."""
    placed = nodes.join(nodes.groupBy("c").agg(F.sum("k").alias("total")), "c")
    # The place of a node with many neighbours goes to each block of them.
    places = placed.select(F.col("u").alias("v"), "c", "total", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    options = (
        links.join(places, ["v", "block"])
        .select("u", "c", "w", "total")
        .unionByName(placed.select("u", "c", F.lit(0).cast("bigint").alias("w"), "total"))
        .groupBy("u", "c")
        .agg(F.sum("w").alias("w"), F.max("total").alias("total"))
    )
    stays = F.col("c") == F.col("own")
    others = F.col("total") - F.when(stays, F.col("k")).otherwise(0)
    judged = options.join(nodes.withColumnRenamed("c", "own"), "u").withColumn("gain", F.col("w") - F.col("k") * others / weight)
    best = judged.groupBy("u", "k", "blocks", "own").agg(
        F.max_by("c", F.struct("gain", -F.col("c"))).alias("best"),
        (F.max("gain") > F.max(F.when(stays, F.col("gain"))) + 1e-9).alias("restless"),
    )
    on_turn = F.pmod(F.xxhash64("u", F.lit(turn)), F.lit(2)) == 0
    return best.select(
        "u", "k", "blocks", F.when(F.col("restless") & on_turn, F.col("best")).otherwise(F.col("own")).alias("c"), "restless"
    )


def _settle(edges: DataFrame, start: DataFrame | None, weight: int) -> DataFrame:
    """``u, c``: the nodes of ``edges`` after moving, from the places in ``start``
    or each from a community of its own."""
    sizes = edges.groupBy(F.col("v").alias("u")).agg(
        F.sum("w").alias("k"), F.ceil(F.count(F.lit(1)) / FOLLOWER_BLOCK).cast("int").alias("blocks")
    )
    placed = sizes.join(start, "u") if start is not None else sizes.withColumn("c", F.col("u"))
    nodes = write_out(placed.select("u", "k", "blocks", "c"), "community-nodes")
    block = F.pmod(F.xxhash64("u"), F.col("blocks")).cast("int").alias("block")
    links = write_out(
        edges.where(F.col("u") != F.col("v"))
        .join(nodes.select(F.col("u").alias("v"), "blocks"), "v")
        .select("u", "v", "w", block),
        "community-links",
    )
    turn, low, low_turn = 0, None, 0
    while True:
        moved = write_out(_move(links, nodes, weight, turn), "community-nodes")
        restless, count = moved.agg(F.count_if("restless"), F.count(F.lit(1))).first()
        nodes = moved.drop("restless")
        if low is None or restless < low:
            low, low_turn = restless, turn
        if restless <= RESTLESS * count or turn - low_turn >= PATIENCE:
            return nodes.select("u", "c")
        turn += 1


def _merge(edges: DataFrame, places: DataFrame) -> DataFrame:
    """The graph between communities; links inside one become a link to itself."""
    ends = edges.join(places.withColumnRenamed("c", "cu"), "u").join(
        places.select(F.col("u").alias("v"), F.col("c").alias("cv")), "v"
    )
    return ends.groupBy(F.col("cu").alias("u"), F.col("cv").alias("v")).agg(F.sum("w").alias("w"))


def _modularity(merged: DataFrame, weight: int) -> float:
    inside = F.sum(F.when(F.col("u") == F.col("v"), F.col("w")).otherwise(0))
    each = merged.groupBy("u").agg(F.sum("w").alias("k"), inside.alias("inside"))
    return each.agg(F.sum("inside") / weight - F.sum(F.pow(F.col("k") / weight, F.lit(2.0)))).first()[0]


def _divide(edges: DataFrame, weight: int) -> DataFrame:
    """``u, c``: the division of the graph with the highest modularity found."""
    division, quality = None, -1.0
    while True:
        before = quality
        graph, start, places = edges, division, None
        while True:
            settled = _settle(graph, start, weight)
            graph, start = write_out(_merge(graph, settled), "community-links"), None
            found = _modularity(graph, weight)
            if places is None:
                places = settled
            else:
                moves = settled.select(F.col("u").alias("c"), F.col("c").alias("to"))
                places = write_out(places.join(moves, "c").select("u", F.col("to").alias("c")), "community-places")
            if found > quality:
                division = places
            if found <= quality + MIN_RISE:
                quality = max(found, quality)
                break
            quality = found
        if quality <= before + MIN_RISE:
            return division


def communities(vertices: DataFrame, und: DataFrame) -> DataFrame:
    """``user_id, community_id, community_size`` of every vertex of ``und``
    (``u, v``, distinct, both directions, no self-links).

    A community is named after its smallest member and is connected by links inside
    it: one that is not is split, which only raises modularity. Vertices without a
    link are alone.
    """
    edges = write_out(und.select("u", "v", F.lit(1).cast("bigint").alias("w")), "community-links")
    weight = edges.count()
    labels = vertices.select("user_id", F.col("user_id").alias("community_id"))
    if weight:
        places = _divide(edges, weight)
        inner = edges.join(places, "u").join(places.select(F.col("u").alias("v"), F.col("c").alias("cv")), "v").where(F.col("c") == F.col("cv"))
        roots = component_roots(inner.select("u", "v")).withColumnRenamed("u", "user_id")
        labels = vertices.join(roots, "user_id", "left").select("user_id", F.coalesce("root", "user_id").alias("community_id"))
    sizes = labels.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "community_id").select("user_id", "community_id", "community_size")
