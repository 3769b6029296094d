"""Core numbers against peeling the graph, bursts against trying all sets of days."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np

from kinword.operators import trends
from kinword.plans import graph, words


def peeled(near):
    """Core numbers: users with the fewest neighbours left go first."""
    left, core, depth = {u: set(v) for u, v in near.items()}, {}, 0
    while left:
        u = min(left, key=lambda x: len(left[x]))
        depth = core[u] = max(depth, len(left[u]))
        for v in left.pop(u):
            left[v].discard(u)
    return core


def neighbours(pairs, alone=()):
    near = defaultdict(set, {u: set() for u in alone})
    for a, b in pairs:
        if a == b:
            near[a]
        else:
            near[a].add(b)
            near[b].add(a)
    return near


def test_core_numbers_of_the_friend_graph(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{folder}/friend_lists.parquet").collect()
    near = neighbours([(r.user_id, f) for r in rows for f in r.friends or [] if f is not None], [r.user_id for r in rows])
    core = peeled(near)
    got = {r.user_id: (r.degree, r.core_number) for r in graph.user_core_numbers(spark, folder).collect()}
    assert got == {u: (len(near[u]), core[u]) for u in near}


def best_set(excess, cost):
    """The best of all sets of days, tried one by one."""
    def value(days):
        runs = sum(d - 1 not in days for d in days)
        return sum(excess[d] for d in days) - cost * runs, -len(days)

    sets = (frozenset(c) for k in range(len(excess) + 1) for c in itertools.combinations(range(len(excess)), k))
    return max(sets, key=value)


def test_best_runs_against_all_sets():
    rnd = np.random.default_rng(8)
    # Quarters add up exactly, so equal sums are equal.
    excess = rnd.integers(-8, 9, (300, 8)) / 4
    for row, chosen in zip(excess, trends.best_runs(excess, 1.25)):
        assert set(np.flatnonzero(chosen)) == best_set(row, 1.25), row


def test_bursts_of_words(spark):
    first = dt.date(2026, 3, 1)
    used = {"often": [40] * 10, "storm": [0, 0, 9, 12, 0, 7, 0, 0, 0, 0], "rare": [0, 0, 0, 1, 0, 0, 0, 0, 0, 0], "flood": [9, 0, 0, 0, 0, 0, 0, 0, 8, 9], "even": [3] * 10}
    del used["often"][6]
    used["often"].insert(6, 0)
    used["storm"][6] = used["even"][6] = 0
    rows = [(word, first + dt.timedelta(days=d)) for word, counts in used.items() for d, n in enumerate(counts) for _ in range(n)]
    every = [sum(c[d] for c in used.values()) for d in range(10)]
    want = {}
    for word, counts in used.items():
        share = sum(counts) / sum(every)
        if share < 0.5:
            excess = [r * math.log(2) + (n - r) * math.log((1 - 2 * share) / (1 - share)) for r, n in zip(counts, every)]
            days = best_set(excess, math.log(10))
            for start in (d for d in days if d - 1 not in days):
                run = list(itertools.takewhile(days.__contains__, itertools.count(start)))
                want[word, first + dt.timedelta(days=start)] = (first + dt.timedelta(days=run[-1]), sum(counts[d] for d in run), sum(excess[d] for d in run))
    got = {(r.word, r.start_date): (r.end_date, r["count"], r.weight) for r in trends.word_bursts(spark.createDataFrame(rows, "word string, day date")).collect()}
    assert got.keys() == want.keys() and {w for w, _ in got} == {"storm", "flood"}
    for key, found in got.items():
        assert found[:2] == want[key][:2] and math.isclose(found[2], want[key][2])


def test_bursts_of_no_words(spark, data_dir):
    assert trends.word_bursts(spark.createDataFrame([], "word string, day date")).collect() == []
    for row in words.word_bursts(spark, f"{data_dir}/odd").collect():
        assert row.start_date <= row.end_date and row["count"] > 0 and row.weight > 0
