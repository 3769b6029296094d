"""Refreshed recommendations against computing everything again."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kinword.operators import events as ev
from kinword.operators import graph
from kinword.plans import events as plans
from kinword.sources.tables import SCHEMAS, read_table
from kinword.streaming import recommendations


def computed(lists, events, k=10):
    current = ev.apply_decisions(lists, ev.latest_decisions(events))
    return {r.user_id: r.recommendations for r in graph.recommend(graph.clean_lists(current), k).collect()}


def as_dict(rows):
    return {r.user_id: r.recommendations for r in rows.collect()}


def differences(before, after):
    return {u: after.get(u) for u in before.keys() | after.keys() if before.get(u) != after.get(u)}


def test_days_of_changes_to_a_small_graph(spark, scratch):
    rnd = random.Random(5)
    user = lambda: min(rnd.randrange(1, 40), rnd.randrange(1, 40))
    lists = spark.createDataFrame([(u, rnd.sample([*range(1, 40), None], rnd.randrange(7)), None) for u in range(1, 30)] + [(3, [4, 4, 9], None), (50, None, None), (60, [61], None)], SCHEMAS["friend_lists"])
    start = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(260):
        happened = start + dt.timedelta(minutes=rnd.randrange(4000))
        rows.append((i // 2 * 2 if i % 9 == 0 else i, user(), rnd.choice([user(), user(), None, 70]), rnd.choice(["add", " Remove", "remove", "ADD", "block", None]), happened, start))
    rows += [(900, 60, 61, "remove", start, start), (901, 80, 81, "add", start, start), (902, 80, 82, "add", start, start)]
    cuts = [0, 100, 130, 131, len(rows)]
    state = scratch("refresh")
    frames = [spark.createDataFrame(rows[a:b], SCHEMAS["friendship_events"]) for a, b in zip(cuts, cuts[1:])]
    recommendations.save(lists, frames[0], state, k=3)
    seen, before = frames[0], computed(lists, frames[0], 3)
    assert as_dict(recommendations.saved_recommendations(spark, state)) == before
    changes = []
    for number, frame in enumerate(frames[1:]):
        seen = seen.union(frame)
        after = computed(lists, seen, 3)
        changed = as_dict(recommendations.refresh(spark, state, frame, k=3))
        assert changed == differences(before, after)
        assert as_dict(recommendations.saved_recommendations(spark, state)) == after
        changes.append(changed)
        before = after
        if number == 1:
            smaller = scratch("compact")
            recommendations.compact(spark, state, smaller)
            state = smaller
    assert changes[0] and None in changes[2].values()
    # Events that were taken in already change nothing.
    assert as_dict(recommendations.refresh(spark, state, frames[2], k=3)) == {}
    with pytest.raises(ValueError, match="already"):
        recommendations.save(lists, frames[0], state)


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_last_day_of_the_change_stream(spark, data_dir, sub):
    folder = f"{data_dir}/{sub}"
    lists, events = read_table(spark, folder, "friend_lists"), read_table(spark, folder, "friendship_events")
    day = events.agg(F.date_trunc("day", F.max("event_time"))).first()[0]
    before, after = computed(lists, events.where(F.col("received_at") < F.lit(day))), computed(lists, events)
    assert as_dict(plans.recommendation_refresh(spark, folder)) == differences(before, after) != {}


def test_saved_state_has_no_row_for_each_pair_that_shares_a_list(spark, scratch):
    lists = spark.createDataFrame([(1, list(range(2, 302)), None)], SCHEMAS["friend_lists"])
    state = scratch("refresh")
    recommendations.save(lists, spark.createDataFrame([], SCHEMAS["friendship_events"]), state)
    saved = sum(spark.read.parquet(str(folder)).count() for folder in Path(state).iterdir())
    assert saved < 5 * 301
