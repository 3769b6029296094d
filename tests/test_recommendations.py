import random
from collections import Counter

from pyspark.sql import functions as F

from kinword.operators import graph
from kinword.sources.adjacency import parse_adjacency_strict


def _recommend(spark, lines, legacy=False, block=graph.PAIR_BLOCK):
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    parsed = parse_adjacency_strict(df)
    if legacy:
        recs = graph.recommend_legacy(parsed.select(F.col("user_id").alias("owner"), F.col("friends").alias("members")))
    else:
        recs = graph.recommend(graph.clean_lists(parsed))
    return {r["user_id"]: ",".join(str(x) for x in r["recommendations"]) for r in recs.collect()}


CASES = {
    "symmetric": (
        ["0\t1,2,3", "1\t0,2,4", "2\t0,1,4", "3\t0,4", "4\t1,2,3,10", "10\t4", "5\t6", "6\t5", "7\t"],
        {0: "4", 1: "3,10", 2: "3,10", 3: "1,2,10", 4: "0", 5: "", 6: "", 10: "1,2,3"},
    ),
    "directed": (["1\t2,3", "2\t3", "8\t9"], {1: "", 2: "", 3: "2", 8: ""}),
    "repeated lines": (["1\t2,4", "1\t2,4", "9\t2,3", "1\t5"], {1: "", 2: "4,3", 3: "2", 4: "2", 9: ""}),
    "numeric ties": (["1\t10,9,100"], {1: "", 9: "10,100", 10: "9,100", 100: "9,10"}),
    "self-loop": (["1\t1,2"], {1: "", 2: "1"}),
    "repeated id": (["1\t2,3,2"], {1: "", 2: "3", 3: "2"}),
    "negative id": (["-1\t2,3"], {-1: "", 2: "3", 3: "2"}),
    "no input": ([], {}),
}


def test_hand_cases(spark):
    for name, (lines, want) in CASES.items():
        assert _recommend(spark, lines) == want, name


def test_legacy_scoring_lets_repeats_inflate(spark):
    assert _recommend(spark, ["1\t2,3,2"], legacy=True) == {1: "", 2: "2,3", 3: "2"}


def test_cut_at_ten_and_exclusion_before_the_cut(spark):
    line = "100\t" + ",".join(str(i) for i in range(1, 13))
    got = _recommend(spark, [line])
    assert got[1] == "2,3,4,5,6,7,8,9,10,11"
    assert got[12] == "1,2,3,4,5,6,7,8,9,10"
    assert got[100] == ""
    assert _recommend(spark, [line, "1\t2"])[1] == "3,4,5,6,7,8,9,10,11,12"


def _brute_force(lists, k=10):
    score, edges, users = Counter(), set(), set()
    for owner, friends in lists:
        members = list(dict.fromkeys(f for f in friends if f is not None))
        edges.update((owner, m) for m in members)
        if members:
            users.add(owner)
        if len(members) >= 2:
            users.update(members)
        for a in members:
            for b in members:
                if a != b:
                    score[(a, b)] += 1
    out = {}
    for u in users:
        cands = sorted(((-s, b) for (a, b), s in score.items() if a == u and (u, b) not in edges))
        out[u] = [b for _, b in cands[:k]]
    return out


def test_random_graph_with_long_lists_matches_brute_force(spark):
    rnd = random.Random(3)
    lists = []
    for owner in range(60):
        n = rnd.choice([0, 1, 2, 5, 20, 700])
        friends = [rnd.randint(-3, 80) for _ in range(n)]
        if rnd.random() < 0.2:
            friends.append(None)
        lists.append((owner % 45, friends if rnd.random() > 0.05 else None))
    df = spark.createDataFrame(lists, "user_id long, friends array<long>")
    members = graph.clean_lists(df)
    got = {r["user_id"]: list(r["recommendations"]) for r in graph.recommend(members).collect()}
    assert got == _brute_force([(o, f or []) for o, f in lists])
    d = [len(set(x for x in (f or []) if x is not None)) for _, f in lists]
    assert graph.friend_pairs(members, block=64).count() == sum(x * (x - 1) for x in d)


def test_pair_blocks_do_not_change_counts(spark):
    df = spark.createDataFrame([(1, list(range(300))), (2, list(range(0, 600, 2)))], "user_id long, friends array<long>")
    members = graph.clean_lists(df)
    small = graph.mutual_friend_counts(graph.friend_pairs(members, block=7))
    large = graph.mutual_friend_counts(graph.friend_pairs(members, block=10_000))
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
    sym = small.alias("a").join(
        small.alias("b"),
        (F.col("a.user_id") == F.col("b.candidate_id")) & (F.col("a.candidate_id") == F.col("b.user_id")),
    ).where(F.col("a.mutual_count") != F.col("b.mutual_count"))
    assert sym.count() == 0


def test_plan_has_no_python_and_limits_windows_early(spark):
    df = spark.createDataFrame([(1, [2, 3])], "user_id long, friends array<long>")
    plan = graph.recommend(graph.clean_lists(df))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookup_matches_whole_ids(spark):
    recs = spark.createDataFrame(
        [(924, [1, 2]), (9240, [924]), (92, [924]), (8941, [])], "user_id long, recommendations array<long>"
    )
    got = sorted((r["user_id"], list(r["recommendations"])) for r in graph.lookup(recs, [924, 8941, 9993]).collect())
    assert got == [(924, [1, 2]), (8941, [])]


def test_lists_are_scanned_once(spark, data_dir):
    from kinword.sources.tables import read_table

    lists = graph.clean_lists(read_table(spark, f"{data_dir}/sf0.001", "friend_lists"))
    df = graph.recommend(lists)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert final.count("FileScan") == 1 and final.count("ReusedExchange") == 2


def test_recommend_for_equals_filtered_full_result(spark):
    rnd = random.Random(9)
    lists = [(rnd.randint(0, 30), [rnd.randint(0, 40) for _ in range(rnd.randint(0, 8))]) for _ in range(80)]
    members = graph.clean_lists(spark.createDataFrame(lists, "user_id long, friends array<long>"))
    full = {r["user_id"]: list(r["recommendations"]) for r in graph.recommend(members).collect()}
    asked = [0, 3, 7, 39, 40, 999]
    got = {r["user_id"]: list(r["recommendations"]) for r in graph.recommend_for(members, asked).collect()}
    assert got == {u: full[u] for u in asked if u in full}
    ids = spark.createDataFrame([(u,) for u in asked] + [(None,)], "user_id long")
    got_df = {r["user_id"]: list(r["recommendations"]) for r in graph.recommend_for(members, ids).collect()}
    assert got_df == got


def test_a_hub_list_is_spread_over_many_tasks(spark):
    hub = spark.createDataFrame([(1, list(range(10, 5010))), (2, [3, 4])], "user_id long, friends array<long>")
    spread = graph.spread_lists(graph.clean_lists(hub))
    parts = spread.where(F.col("owner") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread.where(F.col("owner") == 1).count() == -(-5000 // graph.PAIR_BLOCK)
    assert parts > 1


def test_counts_of_given_pairs_equal_those_of_all_pairs(spark):
    rnd = random.Random(4)
    lists = [(rnd.randint(0, 9), [rnd.randint(0, 15) for _ in range(rnd.randint(0, 7))]) for _ in range(60)]
    members = graph.clean_lists(spark.createDataFrame(lists + lists[:20], "user_id long, friends array<long>"))
    asked = {(rnd.randint(0, 17), rnd.randint(0, 17)) for _ in range(80)}
    pairs = spark.createDataFrame([*asked, *asked, (None, 3)], "user_id long, candidate_id long")
    every = {tuple(r)[:2]: r["mutual_count"] for r in graph.symmetric_mutual_counts(members).collect()}
    got = {(r["user_id"], r["candidate_id"]): r["mutual_count"] for r in graph.mutual_counts_of(pairs, members).collect()}
    assert got == {p: every[p] for p in asked if p in every}
