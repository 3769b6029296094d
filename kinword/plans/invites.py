"""Jobs over ``invite_outcomes``: how shown suggestions fare, and learned ranking."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.operators import graph, history, invites
from kinword.plans.graph import friend_recommendations_typed
from kinword.session import write_out
from kinword.sources.tables import FRIEND_LISTS, FRIEND_LISTS_PREVIOUS, FRIENDSHIP_EVENTS, INVITE_OUTCOMES, read_table

log = logging.getLogger(__name__)


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INVITE_OUTCOMES)


def recommendation_acceptance_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Shown, answered and accepted suggestions and the acceptance rate per shown rank."""
    return invites.acceptance_by_rank(_outcomes(spark, folder))


def invite_precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with accepted suggestions: how many the top ten contain."""
    return invites.precision_at_k(_outcomes(spark, folder), friend_recommendations_typed(spark, folder))


def _shown_pairs(spark: SparkSession, folder: str, members: DataFrame, edges: DataFrame) -> DataFrame:
    """The outcome rows with the graph features of their pair, written out, since fitting
    a model reads them several times."""
    outcomes = _outcomes(spark, folder)
    counts = graph.mutual_counts_of(outcomes, members)
    shown = invites.pair_features(outcomes.join(counts, ["user_id", "candidate_id"], "left"), edges)
    return write_out(shown, "shown-pairs")


def acceptance_model_scores(spark: SparkSession, folder: str) -> tuple[DataFrame, float, float]:
    """(``invite_id, score`` for every outcome row, held-out AUC of the model,
    held-out AUC of the mutual count alone)."""
    lists = read_table(spark, folder, FRIEND_LISTS)
    shown = _shown_pairs(spark, folder, graph.clean_lists(lists), graph.friend_edges(lists))
    rows = shown.withColumn("shown_rank_f", F.col("shown_rank").cast("double"))
    features = invites.PAIR_FEATURES + ["shown_rank_f"]
    model = invites.fit_acceptance_model(rows, features)
    auc = invites.held_out_auc(invites.score(model, rows))
    baseline = invites.held_out_auc(rows, "mutual_count")
    log.info("acceptance model: held-out AUC %.4f (mutual count alone %.4f)", auc, baseline)
    return invites.score(model, rows).select("invite_id", "score"), auc, baseline


def invite_acceptance_model(spark: SparkSession, folder: str) -> DataFrame:
    """``invite_id, score``: chance that each shown suggestion is accepted,
    from a model trained on the rows not held out (invite_id not divisible by 5)."""
    scored, _, _ = acceptance_model_scores(spark, folder)
    return scored


def learned_recommendation_ranker(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Re-rank every user's candidates (mutual-count candidates, existing
    friends excluded) by a model trained on accepted suggestions.

    The model uses pair features only (no shown rank, which unshown
    candidates lack) and is trained on the answered outcome rows that are not
    held out. ``user_id, recommendations, scores`` for the same users as the
    mutual-count recommendations. All candidates are judged where they are counted, and only
    those that can be among a user's ``k`` best become rows.
    """
    lists = read_table(spark, folder, FRIEND_LISTS)
    members, edges = graph.clean_lists(lists), graph.friend_edges(lists)
    model = invites.fit_acceptance_model(_shown_pairs(spark, folder, members, edges), invites.PAIR_FEATURES)
    candidates = graph.rated_candidates(members, invites.degree_notes(edges), k, invites.pair_rating(model))
    featured = invites.pair_features(candidates, edges)
    ranked = invites.rank_candidates(invites.score(model, featured).select("user_id", "candidate_id", "mutual_count", "score"), k)
    return invites.fold_scored(graph.recommendation_users(members), ranked)


def invite_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance of suggestions by how many the user had been shown before."""
    return invites.acceptance_by_shown_before(_outcomes(spark, folder))


def invite_features_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Training data: graph features of every suggestion at the moment it was shown,
    from the earlier friend lists and the changes up to then."""
    spans = history.listed_spans(read_table(spark, folder, FRIEND_LISTS_PREVIOUS), read_table(spark, folder, FRIENDSHIP_EVENTS))
    return history.invite_features(_outcomes(spark, folder), write_out(spans, "listed-spans"))
