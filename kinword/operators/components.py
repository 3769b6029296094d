"""Connected components of an undirected graph, in few rounds on any shape.

The graph is rewritten by two steps in turn. The *large step* hangs every
neighbour above a node on the smallest ID among the node and its neighbours;
the *small step* does the same for the neighbours below it and the node
itself. Both keep the components, both only move edges towards smaller IDs,
and a long chain halves from round to round, so the number of rounds grows with
the logarithm of the graph and there is no round limit. What is left is one
edge from every node to the smallest ID of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinword.session import write_out


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``u, m``: the smallest ID among ``u`` and its partners in ``links``."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    moved = both.join(_smallest_neighbour(both), "u").where(F.col("v") > F.col("u"))
    return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_step(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger ID ``u`` to the smaller ``v``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``u, root`` for every node of ``edges`` (columns ``u, v``, bigint, either
    direction, repeats and self-links allowed) that is not itself the smallest
    ID of its component.

    Nodes without a row are their own root. Edges are written once per
    round; the driver reads one row (count and hash of the edges) to see
    whether a round has changed anything.
    """
    current = write_out(
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct(),
        "component-links",
    )
    state = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen[0] == 0 or seen == state:
            return current.select("u", F.col("v").alias("root"))
        state = seen
        current = write_out(_small_step(_large_step(current)), "component-links")
