"""Communities against the quality of a plain sequential search on the same graph."""

from collections import defaultdict

from kinword.operators.communities import communities
from kinword.operators.graph_metrics import undirected_edges
from kinword.plans import graph


def _quality(edges, label):
    inside, degree = defaultdict(int), defaultdict(int)
    for a, b in edges:
        degree[label[a]] += 1
        degree[label[b]] += 1
        inside[label[a]] += label[a] == label[b]
    m = len(edges)
    return sum(inside.values()) / m - sum((d / (2 * m)) ** 2 for d in degree.values())


def _sequential(edges):
    near = defaultdict(list)
    for a, b in edges:
        near[a].append(b)
        near[b].append(a)
    label = {u: u for u in near}
    total = {u: len(vs) for u, vs in near.items()}
    moved = True
    while moved:
        moved = False
        for u in sorted(near):
            k, links = len(near[u]), defaultdict(int)
            for v in sorted(near[u]):
                links[label[v]] += 1
            total[label[u]] -= k
            best, most = label[u], links.get(label[u], 0) - k * total[label[u]] / (2 * len(edges))
            for c, n in links.items():
                gain = n - k * total[c] / (2 * len(edges))
                if gain > most + 1e-12:
                    best, most = c, gain
            total[best] += k
            moved |= best != label[u]
            label[u] = best
    return label


def _check(result, edges):
    label = {r["user_id"]: r["community_id"] for r in result}
    members = defaultdict(set)
    for u, c in label.items():
        members[c].add(u)
    assert all(c == min(us) for c, us in members.items())
    assert all(r["community_size"] == len(members[r["community_id"]]) for r in result)
    near = defaultdict(set)
    for a, b in edges:
        if label[a] == label[b]:
            near[a].add(b)
            near[b].add(a)
    for c, us in members.items():
        seen, todo = {c}, [c]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        assert seen == us
    return label


def test_quality_on_the_friend_graph(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    edges = {(min(r), max(r)) for r in undirected_edges(graph.friend_edges(spark, folder)).collect()}
    label = _check(graph.friend_communities(spark, folder).collect(), edges)
    assert _quality(edges, label) >= 0.9 * _quality(edges, _sequential(edges))


def test_cliques_joined_by_one_link_stay_apart(spark):
    cliques = [range(0, 6), range(10, 16), range(20, 26)]
    edges = {(a, b) for c in cliques for a in c for b in c if a < b} | {(5, 10), (15, 20)}
    both = spark.createDataFrame([*edges, *((b, a) for a, b in edges)], "u long, v long")
    vertices = spark.createDataFrame([(u,) for c in cliques for u in c] + [(99,)], "user_id long")
    label = _check(communities(vertices, both).collect(), edges)
    assert label == {u: min(c) for c in [*cliques, [99]] for u in c}
    alone = communities(vertices, both.limit(0)).collect()
    assert {tuple(r) for r in alone} == {(r[0], r[0], 1) for r in vertices.collect()}
