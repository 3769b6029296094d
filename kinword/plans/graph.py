"""Friend-graph jobs over ``adjacency_lines`` (raw text) and ``friend_lists``
(typed snapshot rows).

A list is one row: rows of one owner are not merged for scoring. Typed rows
drop NULL elements and treat a NULL list as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kinword.operators import communities, cores, distances, graph, graph_metrics, sketches
from kinword.session import scratch_path
from kinword.sinks import text as sinks
from kinword.sources.adjacency import check_adjacency, parse_adjacency_strict, split_valid_and_quarantine
from kinword.sources.raw_text import read_text_lines
from kinword.sources.tables import (
    ADJACENCY_LINES,
    ADJACENCY_LINES_CLEAN,
    FRIEND_LISTS,
    FRIEND_LISTS_PREVIOUS,
    LOOKUP_REQUESTS,
    read_table,
    with_parallelism,
)

# The users whose recommendation rows the classic lookup prints.
LOOKUP_USER_IDS = [924, 8941, 8942, 9019, 9020, 9021, 9022, 9990, 9992, 9993]


def _adjacency_lines(spark: SparkSession, folder: str, table: str = ADJACENCY_LINES) -> DataFrame:
    return with_parallelism(read_table(spark, folder, table))


def _friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FRIEND_LISTS)


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return graph.clean_lists(_friend_lists(spark, folder))


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.friend_edges(_friend_lists(spark, folder))


# Parsing and ingest ---------------------------------------------------------------


def adjacency_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows ``shard, line_no, user_id, friends``; fails on a malformed line."""
    lines = _adjacency_lines(spark, folder, ADJACENCY_LINES_CLEAN)
    return parse_adjacency_strict(lines, keep=("shard", "line_no"))


def adjacency_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines with ``reason`` ('bad_user_id' or 'bad_friend_id')."""
    lines = _adjacency_lines(spark, folder)
    _, bad = split_valid_and_quarantine(lines, keep=("shard", "line_no"))
    return bad.select("shard", "line_no", "line", "reason")


def shard_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: all lines, and how many are valid, headers or malformed, by reason."""
    checked = check_adjacency(_adjacency_lines(spark, folder).select("shard", "line"))
    header = F.col("line") == "user_id\tfriends"
    return checked.groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(header).alias("header_lines"),
        F.count_if(~header & (F.col("reason") == "bad_user_id")).alias("bad_user_id_lines"),
        F.count_if(~header & (F.col("reason") == "bad_friend_id")).alias("bad_friend_id_lines"),
    )


def ingest_adjacency(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write valid lines to a typed Parquet table and malformed ones, with
    their reason, to a quarantine table. Both are replaced on a re-run, so
    running twice on the same input leaves one copy. The lines are parsed
    once and kept (memory, then disk) for the two writes."""
    checked = check_adjacency(lines.select("shard", "line_no", "line")).persist()
    try:
        ok = F.col("reason").isNull()
        checked.where(ok).select("shard", "line_no", "user_id", "friends").write.mode("overwrite").parquet(table_path)
        checked.where(~ok).select("shard", "line_no", "line", "reason").write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()


def adjacency_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the adjacency shards into a typed table (quarantining malformed
    lines) and return the typed table as written."""
    base = scratch_path(spark, "adjacency-ingest")
    lines = _adjacency_lines(spark, folder)
    ingest_adjacency(lines, f"{base}/friend_lists", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/friend_lists")


# Recommendations ------------------------------------------------------------------


def friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten per user from raw adjacency text; fails on a malformed line."""
    lines = _adjacency_lines(spark, folder, ADJACENCY_LINES_CLEAN)
    parsed = parse_adjacency_strict(lines)
    return graph.recommend(graph.clean_lists(parsed))


def friend_recommendations_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten per user from the valid adjacency lines; malformed lines are
    left out (see :func:`run_friend_recommendations_quarantined` for the
    quarantine output)."""
    lines = _adjacency_lines(spark, folder)
    valid, _ = split_valid_and_quarantine(lines)
    return graph.recommend(graph.clean_lists(valid))


def friend_recommendations_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten per user from the typed friend-list rows."""
    return graph.recommend(_members(spark, folder))


def friend_recommendations_legacy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten per user with the legacy scoring in which repeated IDs inflate scores."""
    lists = _friend_lists(spark, folder).select(
        F.col("user_id").alias("owner"), graph.non_null_ids(F.col("friends")).alias("members")
    )
    return graph.recommend_legacy(lists)


def recommendation_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The recommendation rows of the ten fixed users that exist."""
    return graph.recommend_for(_members(spark, folder), LOOKUP_USER_IDS)


def recommendation_lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One answer row per request whose user has a recommendation row."""
    requests = read_table(spark, folder, LOOKUP_REQUESTS)
    recs = graph.recommend_for(_members(spark, folder), requests)
    return graph.answer_requests(requests, recs)


def recommendation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates that entered and left each user's top ten since the earlier snapshot."""
    earlier = graph.recommend(graph.clean_lists(read_table(spark, folder, FRIEND_LISTS_PREVIOUS)))
    later = friend_recommendations_typed(spark, folder)
    both = later.withColumnRenamed("recommendations", "_now").join(
        earlier.withColumnRenamed("recommendations", "_then"), "user_id", "full_outer"
    )
    now, then = F.coalesce("_now", graph.empty_ids()), F.coalesce("_then", graph.empty_ids())
    changes = both.select(
        "user_id", F.array_except(now, then).alias("entered_ids"), F.array_except(then, now).alias("left_ids")
    )
    return changes.where((F.size("entered_ids") > 0) | (F.size("left_ids") > 0))


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How many recommendations of the earlier snapshot are friendships in the later
    one, by rank, with precision at each rank and recall up to it."""
    before = read_table(spark, folder, FRIEND_LISTS_PREVIOUS)
    top = graph.top_k_candidates(graph.scored_candidates(graph.clean_lists(before), best=10))
    new = (
        _edges(spark, folder)
        .join(graph.friend_edges(before), ["user_id", "friend_id"], "left_anti")
        .where(F.col("user_id") != F.col("friend_id"))
        .withColumnRenamed("friend_id", "candidate_id")
    )
    judged = top.join(new.withColumn("_hit", F.lit(1)), ["user_id", "candidate_id"], "left")
    by_rank = judged.groupBy("rank").agg(F.count(F.lit(1)).alias("recommended"), F.count("_hit").alias("hits"))
    # One row per rank, ten at most.
    up_to = F.sum("hits").over(Window.orderBy("rank"))
    total = new.agg(F.nullif(F.count(F.lit(1)), F.lit(0))).scalar()
    return by_rank.select(
        "rank", "recommended", "hits", (F.col("hits") / F.col("recommended")).alias("precision"), (up_to / total).alias("recall")
    )


# Operator-level views -------------------------------------------------------------


def friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed edges ``user_id, friend_id`` of the friend lists."""
    return _edges(spark, folder)


def friend_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of distinct members of each list with its owner (a multiset)."""
    return graph.friend_pairs(_members(spark, folder))


def mutual_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, candidate_id, mutual_count``: lists holding both, both orders."""
    return graph.symmetric_mutual_counts(_members(spark, folder))


def exclude_existing_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual counts without pairs whose user already lists the candidate."""
    return graph.scored_candidates(_members(spark, folder))


def top_k_candidates(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` best candidates with their rank (ties by lower ID)."""
    top = graph.top_k_candidates(graph.scored_candidates(_members(spark, folder), best=k), k)
    return top.select("user_id", "candidate_id", "mutual_count", "rank")


def recommendation_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered recommendation list per user, empty lists included."""
    return friend_recommendations_typed(spark, folder)


# Sinks ----------------------------------------------------------------------------


def recommendations_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed recommendations as ``user<TAB>c1,c2`` text in user order
    and return the written lines with their global position."""
    path = scratch_path(spark, "recommendations")
    sinks.write_recommendations(friend_recommendations_typed(spark, folder), path)
    return sinks.read_lines_in_order(spark, path)


def recommendations_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Write recommendation text and read it back into typed rows."""
    path = scratch_path(spark, "recommendations")
    sinks.write_recommendations(friend_recommendations_typed(spark, folder), path)
    return sinks.read_recommendations(spark, path)


def find_saved_recommendations(spark: SparkSession, path: str, user_ids: list[int] = LOOKUP_USER_IDS) -> DataFrame:
    """The lines of some users in the text that ``recommendations_sink`` wrote to
    ``path``, unchanged. Nothing is computed again."""
    starts = "|".join(str(int(u)) for u in user_ids)
    return sinks.read_lines(spark, path).where(F.col("line").rlike(rf"^(?:{starts})\s"))


def saved_recommendation_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Save the typed recommendations as text and pick the fixed users' lines."""
    path = scratch_path(spark, "recommendations")
    sinks.write_recommendations(friend_recommendations_typed(spark, folder), path)
    return find_saved_recommendations(spark, path)


def adjacency_lines_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write friend-list rows as adjacency text and return the written lines."""
    path = scratch_path(spark, "adjacency")
    sinks.write_adjacency(_friend_lists(spark, folder), path)
    return sinks.read_lines(spark, path)


# File-to-file entry points --------------------------------------------------------


def run_friend_recommendations(spark: SparkSession, input_path: str, output_path: str, k: int = 10) -> None:
    """Read adjacency text at ``input_path``, fail on any malformed line, and
    write ``user<TAB>c1,c2`` text in user order to ``output_path``, replacing
    earlier output. An output location that contains the input is refused
    before anything is deleted."""
    sinks.refuse_output_containing_input(spark, input_path, output_path)
    lines = read_text_lines(spark, input_path).select("line")
    recs = graph.recommend(graph.clean_lists(parse_adjacency_strict(lines)), k)
    # Materialize before the old output is replaced, so a malformed line fails
    # the job with the earlier output intact.
    staging = scratch_path(spark, "recommendations-staging")
    recs.write.mode("errorifexists").parquet(staging)
    sinks.write_recommendations(spark.read.parquet(staging), output_path)
    sinks.delete_path(spark, staging)


def run_friend_recommendations_quarantined(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str, k: int = 10
) -> None:
    """Like :func:`run_friend_recommendations`, but malformed lines are written
    with their reason to ``quarantine_path`` instead of failing the job."""
    for path in (output_path, quarantine_path):
        sinks.refuse_output_containing_input(spark, input_path, path)
    sinks.refuse_output_containing_input(spark, quarantine_path, output_path)
    sinks.refuse_output_containing_input(spark, output_path, quarantine_path)
    valid, bad = split_valid_and_quarantine(read_text_lines(spark, input_path).select("line"))
    staging = scratch_path(spark, "recommendations-staging")
    graph.recommend(graph.clean_lists(valid), k).write.parquet(staging)
    bad.write.mode("overwrite").parquet(quarantine_path)
    sinks.write_recommendations(spark.read.parquet(staging), output_path)
    sinks.delete_path(spark, staging)


# Graph measures -------------------------------------------------------------------


def merge_friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One clean list per user (distinct, ascending) with rows merged and last update."""
    return graph_metrics.merge_lists(_friend_lists(spark, folder))


def write_merged_friend_lists(spark: SparkSession, folder: str, path: str) -> None:
    """Write the merged lists as a Parquet table keyed (and sorted) by user_id."""
    merge_friend_lists(spark, folder).orderBy("user_id").write.mode("overwrite").parquet(path)


def user_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out-, in- and reciprocal degree and list rows of every user."""
    return graph_metrics.user_degrees(_friend_lists(spark, folder), _edges(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Users per out-degree and per in-degree."""
    return graph_metrics.degree_distribution(user_degrees(spark, folder))


def most_listed_users(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` users listed by the most distinct owners."""
    return graph_metrics.most_listed(user_degrees(spark, folder), n)


def unreciprocated_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One-way friendships, with whether the listed user has a list."""
    return graph_metrics.unreciprocated_edges(_friend_lists(spark, folder), _edges(spark, folder))


def two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Friends and distinct friends of friends of every owner (exact)."""
    return graph_metrics.two_hop_reach(_friend_lists(spark, folder), _edges(spark, folder))


def approximate_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Friends (exact) and friends of friends estimated with theta sketches."""
    owners = _friend_lists(spark, folder).select("user_id").distinct()
    return sketches.two_hop_estimate(_edges(spark, folder), owners)


def recommendation_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Top candidates with up to three owners of lists holding both users."""
    members = _members(spark, folder)
    top = graph.top_k_candidates(graph.scored_candidates(members, best=10))
    return graph_metrics.explain_recommendations(top, members)


def candidate_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Common friends and Jaccard similarity of each top candidate pair."""
    top = graph.top_k_candidates(graph.scored_candidates(_members(spark, folder), best=10))
    return graph_metrics.candidate_jaccard(top, _edges(spark, folder))


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Degree, triangles and clustering coefficient in the undirected graph."""
    return graph_metrics.triangle_counts(_edges(spark, folder))


def mutual_friends_undirected(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten by distinct common neighbours in the undirected graph."""
    return graph_metrics.mutual_friends_undirected(_edges(spark, folder))


def friend_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components labelled by their smallest user ID, with sizes."""
    lists = _friend_lists(spark, folder)
    edges = _edges(spark, folder)
    vertices = graph_metrics.graph_users(lists, edges)
    und = graph_metrics.undirected_edges(edges)
    return graph_metrics.connected_components(vertices, und)


def friend_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of users who are mostly friends with each other, with their sizes."""
    edges = _edges(spark, folder)
    vertices = graph_metrics.graph_users(_friend_lists(spark, folder), edges)
    return communities.communities(vertices, graph_metrics.undirected_edges(edges))


def degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    """How many pairs of users are joined by a chain of at most so many friendships."""
    return distances.pairs_within_distance(graph_metrics.undirected_edges(_edges(spark, folder)))


def user_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank over directed friend edges (self-loops dropped)."""
    lists = _friend_lists(spark, folder)
    edges = _edges(spark, folder)
    vertices = graph_metrics.graph_users(lists, edges)
    return graph_metrics.pagerank(vertices, edges.where(F.col("user_id") != F.col("friend_id")))


def user_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each user sits in the dense part of the undirected friend graph."""
    edges = _edges(spark, folder)
    return cores.core_numbers(graph_metrics.graph_users(_friend_lists(spark, folder), edges), graph_metrics.undirected_edges(edges))


def similar_user_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with Jaccard >= 0.5 of their friend sets, found with MinHash LSH."""
    return sketches.minhash_similar_pairs(_edges(spark, folder))


def write_adjacency_quarantine(spark: SparkSession, folder: str, path: str) -> None:
    """Write the malformed adjacency lines, with their reason, as a table (replaced)."""
    adjacency_validate(spark, folder).write.mode("overwrite").parquet(path)
