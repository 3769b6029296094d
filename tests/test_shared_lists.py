import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kinword.operators import graph, graph_metrics
from kinword.operators.shared_lists import best_shared, count_reached, packed


def _lists(spread_over, seed=5):
    """Made-up lists of users: (shared lists, own lists)."""
    rnd = random.Random(seed)
    ids = [rnd.choice([-1, 1]) * rnd.randrange(spread_over) for _ in range(30)]
    draw = lambda n, most: [(rnd.choice(ids), rnd.sample(sorted(set(ids)), rnd.randrange(most))) for _ in range(n)]
    return draw(200, 12), draw(25, 4)


@pytest.mark.parametrize("spread_over", [40, 2**40, 2**63 - 1])
def test_shared_lists_are_counted_for_ids_of_any_size(spark, spread_over):
    shared, own = _lists(spread_over)
    count, left_out = Counter(), {(u, u) for u, _ in shared} | {(u, x) for u, ids in own for x in ids}
    count.update((u, x) for u, ids in shared for x in ids)
    want = {pair: n for pair, n in count.items() if pair not in left_out}
    frames = [spark.createDataFrame(rows, "user_id long, ids array<long>").select("user_id", packed(F.col("ids")).alias("ids")) for rows in (shared, own)]
    got = {(r[0], r[1]): r[2] for r in best_shared(*frames, None).collect()}
    assert got == want
    best = {u: sorted((-n, x) for (v, x), n in want.items() if v == u)[:3] for u in {u for u, _ in want}}
    got = {}
    for r in best_shared(*frames, 3).collect():
        got.setdefault(r[0], []).append((-r[2], r[1]))
    assert {u: sorted(rows) for u, rows in got.items()} == best
    reached = Counter(u for u, _ in want)
    assert {r[0]: r[1] for r in count_reached(*frames).collect()} == {u: reached[u] for u, _ in shared + own}


def _shuffles_by_pair(df):
    """Shuffles that deal rows by two user IDs, so that there is a row for each pair."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"hashpartitioning\((?:user_id|lo)#\d+L, (?:c|candidate_id|hi)#\d+L", plan)


def _friends(spark):
    return spark.createDataFrame([(1, [2, 3]), (2, [3, 4])], "user_id long, friends array<long>")


def test_two_hop_reach_shuffles_no_pairs(spark):
    lists = _friends(spark)
    assert not _shuffles_by_pair(graph_metrics.two_hop_reach(lists, graph.friend_edges(lists)))


def test_mutual_friends_shuffle_no_pairs(spark):
    assert not _shuffles_by_pair(graph_metrics.mutual_friends_undirected(graph.friend_edges(_friends(spark))))


def test_recommendations_shuffle_no_pairs(spark):
    assert not _shuffles_by_pair(graph.recommend(graph.clean_lists(_friends(spark))))


def test_legacy_scores_shuffle_no_pairs_and_count_repeats(spark):
    rnd = random.Random(8)
    rows = [(rnd.randrange(12), [rnd.randrange(12) for _ in range(rnd.randrange(9))]) for _ in range(60)]
    lists = spark.createDataFrame(rows, "owner long, members array<long>")
    score, listed = Counter(), {(owner, x) for owner, ids in rows for x in ids}
    for _, ids in rows:
        for x in ids:
            for y in ids[ids.index(x) + 1 :]:
                score.update([(x, y), (y, x)])
    recs = graph.recommend_legacy(lists)
    for r in recs.collect():
        candidates = sorted((-n, x) for (u, x), n in score.items() if u == r.user_id and (u, x) not in listed)
        assert r.recommendations == [x for _, x in candidates[:10]]
    assert not _shuffles_by_pair(recs)


def test_explanations_shuffle_no_row_for_each_member_of_a_list(spark):
    members = graph.clean_lists(_friends(spark))
    top = spark.createDataFrame([(3, 4, 1, 1), (3, 2, 2, 1), (2, 9, 1, 0)], "user_id long, candidate_id long, rank long, mutual_count long")
    told = graph_metrics.explain_recommendations(top, members)
    assert {(r.user_id, r.candidate_id): r.via_ids for r in told.collect()} == {(3, 4): [2], (3, 2): [1], (2, 9): []}
    assert "hashpartitioning(_list" not in told._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("spread_over", [60, 2**63 - 1])
def test_long_lists_count_like_others_without_a_copy_for_each_member(spark, monkeypatch, spread_over):
    """Made-up lists, of which all with more than eight members are taken for long ones."""
    rnd = random.Random(9)
    ids = [rnd.choice([-1, 1]) * rnd.randrange(spread_over) for _ in range(60)]
    rows = [(rnd.choice(ids), rnd.sample(sorted(set(ids)), rnd.choice([1, 3, 5, 9, 20, 30]))) for _ in range(40)]
    rows += [rows[-1], (ids[0], sorted(set(ids)))]
    score, listed = Counter(), {(owner, x) for owner, members in rows for x in members}
    for _, members in rows:
        score.update((x, y) for x in members for y in members if x != y)
    want = {pair: n for pair, n in score.items() if pair not in listed}
    monkeypatch.setattr(graph, "LONG_LIST", 8)
    lists = spark.createDataFrame(rows, "owner long, members array<long>")
    assert {(r[0], r[1]): r[2] for r in graph.scored_candidates(lists).collect()} == want
    got = {r.user_id: r.recommendations for r in graph.recommend(lists, 4).collect()}
    best = {u: [x for _, x in sorted((-n, x) for (v, x), n in want.items() if v == u)[:4]] for u in {x for _, members in rows for x in members} | {u for u, _ in rows}}
    assert got == best
