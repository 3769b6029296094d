import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinword.operators import graph, graph_metrics, sketches
from kinword.operators.components import component_roots


def _random_lists(seed=5, users=80):
    rnd = random.Random(seed)
    lists = []
    for u in range(-1, users):
        for _ in range(rnd.choice([1, 1, 1, 2])):
            n = rnd.choice([0, 1, 3, 6, 12])
            friends = [rnd.choice([1, 2, 3]) if rnd.random() < 0.3 else rnd.randint(-1, users + 20) for _ in range(n)]
            if rnd.random() < 0.1:
                friends.append(None)
            if rnd.random() < 0.1:
                friends.append(u)
            lists.append((u, None if rnd.random() < 0.03 else friends))
    # a long chain of users listing only the next one
    lists += [(1000 + i, [1001 + i]) for i in range(40)]
    return lists


@pytest.fixture(scope="module")
def graph_data(spark):
    lists = _random_lists()
    df = spark.createDataFrame(lists, "user_id long, friends array<long>").withColumn(
        "updated_at", F.lit(None).cast("timestamp")
    )
    edges = {(u, f) for u, fs in lists for f in (fs or []) if f is not None}
    owners = {u for u, _ in lists}
    return df, lists, edges, owners


def test_degrees(spark, graph_data):
    df, lists, edges, owners = graph_data
    got = {r["user_id"]: tuple(r)[1:] for r in graph_metrics.user_degrees(df, graph.friend_edges(df)).collect()}
    users = owners | {f for _, f in edges}
    want = {}
    for u in users:
        out = {b for a, b in edges if a == u}
        inn = {a for a, b in edges if b == u}
        mutual = {b for b in out if (b, u) in edges}
        want[u] = (len(out), len(inn), len(mutual), sum(1 for o, _ in lists if o == u))
    assert got == want


def test_unreciprocated_and_two_hop(spark, graph_data):
    df, lists, edges, owners = graph_data
    e = graph.friend_edges(df)
    got = {(r["user_id"], r["friend_id"]): r["friend_has_list"] for r in graph_metrics.unreciprocated_edges(df, e).collect()}
    assert got == {(a, b): b in owners for a, b in edges if a != b and (b, a) not in edges}
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    want = {}
    for u in owners:
        reach = {c for x in out[u] for c in out[x]} - {u} - out[u]
        want[u] = (len(out[u]), len(reach))
    got = {r["user_id"]: (r["friends"], r["friends_of_friends"]) for r in graph_metrics.two_hop_reach(df, e).collect()}
    assert got == want
    approx = sketches.two_hop_estimate(e, df.select("user_id").distinct()).collect()
    assert {r["user_id"]: (r["friends"], r["friends_of_friends_estimate"]) for r in approx} == want


def _undirected(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def test_triangles(spark, graph_data):
    df, _, edges, _ = graph_data
    adj = _undirected(edges)
    got = {r["user_id"]: (r["degree"], r["triangles"], r["clustering"]) for r in graph_metrics.triangle_counts(graph.friend_edges(df)).collect()}
    want = {}
    for u, ns in adj.items():
        t = sum(1 for v, w in itertools.combinations(sorted(ns), 2) if w in adj[v])
        d = len(ns)
        want[u] = (d, t, 2 * t / (d * (d - 1)) if d >= 2 else None)
    assert got.keys() == want.keys()
    for u in want:
        assert got[u][:2] == want[u][:2]
        assert (got[u][2] is None and want[u][2] is None) or abs(got[u][2] - want[u][2]) < 1e-12


def test_undirected_mutual_friends(spark, graph_data):
    df, _, edges, _ = graph_data
    adj = _undirected(edges)
    got = {r["user_id"]: (list(r["recommendations"]), r["top_mutual"]) for r in graph_metrics.mutual_friends_undirected(graph.friend_edges(df)).collect()}
    want = {}
    for u in adj:
        cands = []
        for v in adj:
            if v != u and v not in adj[u]:
                m = len(adj[u] & adj[v])
                if m:
                    cands.append((-m, v))
        cands.sort()
        want[u] = ([v for _, v in cands[:10]], -cands[0][0] if cands else 0)
    assert got == want


def test_neighbourhood_blocks_are_exact(spark, graph_data):
    df, _, _, _ = graph_data
    und = graph_metrics.undirected_edges(graph.friend_edges(df))
    small = graph_metrics.neighbourhood_pairs(und, block=3)
    large = graph_metrics.neighbourhood_pairs(und, block=100000)
    assert small.count() == large.count()
    assert small.exceptAll(large).count() == 0


def test_components(spark, graph_data):
    df, lists, edges, owners = graph_data
    vertices = owners | {b for _, b in edges}
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    e = graph.friend_edges(df)
    got = graph_metrics.connected_components(graph_metrics.graph_users(df, e), graph_metrics.undirected_edges(e))
    assert {r["user_id"]: (r["component_id"], r["component_size"]) for r in got.collect()} == want


def test_pagerank_matches_dense_solution(spark, graph_data):
    df, _, edges, owners = graph_data
    vertices = sorted(owners | {b for _, b in edges})
    idx = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    m = np.zeros((n, n))
    for a, bs in out.items():
        for b in bs:
            m[idx[b], idx[a]] = 1.0 / len(bs)
    dangling = np.array([1.0 if not out[v] else 0.0 for v in vertices])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (m @ r + dangling @ r / n)
    e = graph.friend_edges(df)
    got = graph_metrics.pagerank(graph_metrics.graph_users(df, e), e.where(F.col("user_id") != F.col("friend_id")))
    got = {row["user_id"]: row["rank"] for row in got.collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in vertices:
        assert abs(got[v] - r[idx[v]]) <= 1e-4 * r[idx[v]]


def test_pagerank_needs_few_iterations(spark, monkeypatch):
    pairs = [(i, (i * k + k) % 50) for i in range(50) for k in (3, 7, 11, 13)]
    edges = spark.createDataFrame([p for p in pairs if p[0] != p[1]], "user_id bigint, friend_id bigint").distinct()
    steps, cut = [], graph_metrics.cut_lineage
    monkeypatch.setattr(graph_metrics, "cut_lineage", lambda df: steps.append(1) or cut(df))
    graph_metrics.pagerank(spark.range(50).withColumnRenamed("id", "user_id"), edges)
    # The links, the users and at most four blocks of iterations.
    assert len(steps) <= 6


def test_explanations_and_jaccard(spark, graph_data):
    df, lists, edges, _ = graph_data
    members = graph.clean_lists(df)
    top = graph.top_k_candidates(graph.scored_candidates(members))
    vias = defaultdict(set)
    for owner, fs in lists:
        ms = {f for f in (fs or []) if f is not None}
        for a in ms:
            for b in ms:
                if a != b:
                    vias[(a, b)].add(owner)
    for r in graph_metrics.explain_recommendations(top, members).collect():
        assert list(r["via_ids"]) == sorted(vias[(r["user_id"], r["candidate_id"])])[:3]
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    for r in graph_metrics.candidate_jaccard(top, graph.friend_edges(df)).collect():
        nu, nc = out[r["user_id"]], out[r["candidate_id"]]
        assert r["common"] == len(nu & nc)
        union = len(nu | nc)
        assert (r["jaccard"] is None) if union == 0 else abs(r["jaccard"] - len(nu & nc) / union) < 1e-12


def test_similar_pairs_recall_and_precision(spark, monkeypatch):
    rnd = random.Random(11)
    base = [set(rnd.sample(range(500), 12)) for _ in range(30)]
    lists = []
    uid = 0
    for s in base:
        for _ in range(3):
            t = set(s)
            for x in rnd.sample(sorted(t), 2):
                t.discard(x)
            t.update(rnd.sample(range(500, 900), 2))
            lists.append((uid, sorted(t)))
            uid += 1
    lists += [(uid + i, rnd.sample(range(900), rnd.randint(0, 15))) for i in range(60)]
    # Many users with one friend set, more than a task pairs up at a time.
    monkeypatch.setattr(sketches, "CLASS_BLOCK", 7)
    lists += [(1000 - i, lists[i % 2][1]) for i in range(40)]
    df = spark.createDataFrame(lists, "user_id long, friends array<long>")
    sets = {u: set(f) for u, f in lists}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a]) >= 5 and len(sets[b]) >= 5:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.5:
                truth[(a, b)] = j
    found = sketches.minhash_similar_pairs(graph.friend_edges(df)).collect()
    got = {(r["user_a"], r["user_b"]): r["jaccard_estimate"] for r in found}
    assert len(got) == len(found) and all(a < b for a, b in got)
    assert all(pair in got for pair, j in truth.items() if j == 1)
    assert len(truth) > 20
    assert len(set(got) & set(truth)) >= 0.9 * len(truth)
    for pair, est in got.items():
        true = len(sets[pair[0]] & sets[pair[1]]) / len(sets[pair[0]] | sets[pair[1]])
        assert true >= 0.4 and abs(est - true) <= 0.05


def test_merge_lists(spark):
    df = spark.createDataFrame(
        [(1, [3, None, 2], "2026-03-01 00:00:00"), (1, None, "2026-03-05 00:00:00"), (2, [], "2026-03-02 00:00:00"), (1, [1, 3], "2026-03-03 00:00:00")],
        "user_id long, friends array<long>, updated_at string",
    ).withColumn("updated_at", F.to_timestamp("updated_at"))
    got = {r["user_id"]: (list(r["friends"]), r["rows"], str(r["last_updated_at"])) for r in graph_metrics.merge_lists(df).collect()}
    assert got == {1: ([1, 2, 3], 3, "2026-03-05 00:00:00"), 2: ([], 1, "2026-03-02 00:00:00")}


def test_components_of_a_long_shuffled_path(spark):
    n = 6000
    ids = np.random.default_rng(5).permutation(n).tolist()
    path = spark.createDataFrame(list(zip(ids, ids[1:])), "u bigint, v bigint")
    roots = component_roots(path).collect()
    assert sorted(r["u"] for r in roots) == list(range(1, n))
    assert {r["root"] for r in roots} == {0}


def test_followers_of_a_hub_are_spread(spark):
    edges = spark.createDataFrame([(i, 1) for i in range(2, 502)] + [(1, 2), (1, 3), (2, 3)], "user_id bigint, friend_id bigint")
    lists = spark.createDataFrame([(1, "a"), (3, "b")], "friend_id bigint, list string")
    followers, copies = graph.spread_followers(edges, lists, block=100)
    of_hub = followers.where("friend_id = 1").groupBy("_block").count().collect()
    assert len(of_hub) == 5 and max(r["count"] for r in of_hub) < 200
    joined = followers.join(copies, ["friend_id", "_block"]).select("user_id", "list").collect()
    assert sorted(map(tuple, joined)) == sorted([(i, "a") for i in range(2, 502)] + [(1, "b"), (2, "b")])


def test_components_of_no_links(spark):
    loops = spark.createDataFrame([(3, 3)], "u bigint, v bigint")
    assert component_roots(loops).collect() == []
