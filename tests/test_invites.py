import random

from pyspark.sql import functions as F

from kinword.operators import graph, invites
from kinword.plans import invites as invite_jobs


def test_acceptance_by_rank(spark):
    df = spark.createDataFrame(
        [(1, True), (1, False), (1, None), (2, None), (2, None), (3, True)], "shown_rank int, accepted boolean"
    )
    got = {r["shown_rank"]: tuple(r)[1:] for r in invites.acceptance_by_rank(df).collect()}
    assert got == {1: (3, 2, 1, 0.5), 2: (2, 0, 0, None), 3: (1, 1, 1, 1.0)}


def test_precision_at_k(spark):
    outcomes = spark.createDataFrame(
        [(1, 5, True), (1, 5, True), (1, 6, True), (1, 7, False), (2, 9, True), (3, 4, None)],
        "user_id long, candidate_id long, accepted boolean",
    )
    recs = spark.createDataFrame([(1, [5, 8, 9]), (2, [])], "user_id long, recommendations array<long>")
    got = {r["user_id"]: tuple(r)[1:] for r in invites.precision_at_k(outcomes, recs).collect()}
    assert got == {1: (2, 3, 1, 1 / 3, 0.5), 2: (1, 0, 0, None, 0.0)}


def test_model_beats_mutual_count_on_held_out_rows(spark, data_dir):
    scored, auc, baseline = invite_jobs.acceptance_model_scores(spark, f"{data_dir}/sf0.01")
    assert auc > 0.5 and auc >= baseline
    stats = scored.agg(F.min("score"), F.max("score"), F.count("*"), F.count_distinct("invite_id")).collect()[0]
    assert 0.0 <= stats[0] and stats[1] <= 1.0 and stats[2] == stats[3]
    again, _, _ = invite_jobs.acceptance_model_scores(spark, f"{data_dir}/sf0.01")
    diff = scored.join(again.withColumnRenamed("score", "s2"), "invite_id").where(F.abs(F.col("score") - F.col("s2")) > 1e-9)
    assert diff.count() == 0


def test_learned_ranker_keeps_users_and_excludes_friends(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ranked = invite_jobs.learned_recommendation_ranker(spark, folder)
    from kinword.plans.graph import friend_recommendations_typed, friend_edges

    base = friend_recommendations_typed(spark, folder)
    assert ranked.select("user_id").exceptAll(base.select("user_id")).count() == 0
    assert base.select("user_id").exceptAll(ranked.select("user_id")).count() == 0
    shown = ranked.select("user_id", F.explode("recommendations").alias("friend_id"))
    assert shown.join(friend_edges(spark, folder), ["user_id", "friend_id"]).count() == 0
    assert ranked.where(F.size("recommendations") > 10).count() == 0


def test_features_of_shown_suggestions_are_computed_once(spark, data_dir):
    scored, _, _ = invite_jobs.acceptance_model_scores(spark, f"{data_dir}/sf0.001")
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()


def test_only_the_best_candidates_of_a_model_become_rows(spark, monkeypatch):
    """Made-up lists and outcomes; lists of more than 25 members are taken for long ones."""
    monkeypatch.setattr(graph, "LONG_LIST", 25)
    rnd = random.Random(4)
    rows = [(rnd.randrange(200), rnd.sample(range(200), rnd.choice([0, 1, 4, 12, 30, 60]))) for _ in range(150)]
    lists = spark.createDataFrame([*rows, rows[-1]], "user_id long, friends array<long>")
    members, edges = graph.clean_lists(lists), graph.friend_edges(lists)
    everyone = invites.pair_features(graph.scored_candidates(members), edges).persist()
    chance = F.pmod(F.xxhash64("user_id", "candidate_id"), F.lit(10)) < F.col("mutual_count") + 3 * F.col("reverse_edge")
    shown = everyone.withColumns({"accepted": chance, "invite_id": F.xxhash64("candidate_id", "user_id")})
    model = invites.fit_acceptance_model(shown, invites.PAIR_FEATURES)
    ranked = lambda rows: {tuple(r) for r in invites.rank_candidates(invites.score(model, rows), 3).select("user_id", "rank", "candidate_id", "mutual_count").collect()}
    few = graph.rated_candidates(members, invites.degree_notes(edges), 3, invites.pair_rating(model)).persist()
    assert ranked(invites.pair_features(few, edges)) == ranked(everyone)
    assert few.count() < 4 * 200 < everyone.count() / 10
