"""Suggestions and friendships that arrive in any order, with restarts in between."""

import datetime as dt
import random

import pytest

from kinword.sources.tables import SCHEMAS
from kinword.streaming import changelog, invites

START = dt.datetime(2026, 3, 1)


def made_up(rnd):
    """Random rows for the test; times are few, so that the limits of a week are met."""
    time = lambda: START + dt.timedelta(days=rnd.randrange(12), microseconds=rnd.choice([0, 0, 1]))
    user = lambda: rnd.randrange(5)
    shown = [(i, user(), user(), 1, time(), rnd.choice([True, True, False, None])) for i in range(60)]
    changes = [(i, user(), rnd.choice([user(), None]), rnd.choice(["add", " ADD", "remove", None]), time(), START) for i in range(150)]
    return shown, changes + changes[:30]


def followed(shown, changes):
    want = {}
    for invite_id, user, candidate, _, at, accepted in shown:
        if accepted:
            found = [
                (when, event_id)
                for event_id, who, friend, action, when, _ in changes
                if (who, friend, (action or "").strip().lower()) == (user, candidate, "add") and at <= when <= at + dt.timedelta(days=7)
            ]
            when, event_id = min(found, default=(None, None))
            want[invite_id] = user, candidate, at, event_id, when
    return want


@pytest.mark.parametrize("seed,every", [(1, 50), (2, 2)])
def test_any_order_of_arrival(spark, scratch, monkeypatch, seed, every):
    monkeypatch.setattr(changelog.batch_writer, "__defaults__", (every,))
    rnd = random.Random(seed)
    shown, changes = made_up(rnd)
    base = scratch("followed")
    schemas = {"invites": SCHEMAS["invite_outcomes"], "events": SCHEMAS["friendship_events"]}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}/none")
    arrivals = [("invites", part) for part in (shown[:25], shown[25:])] + [("events", part) for part in (changes[:70], changes[70:100], changes[100:])]
    rnd.shuffle(arrivals)
    for number, (name, rows) in enumerate(arrivals):
        spark.createDataFrame(rows, schemas[name]).write.parquet(f"{base}/{name}/{number}")
        streams = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 3).parquet(f"{base}/{name}/*") for name, schema in schemas.items())
        # Each run stops when all is read, and the next one starts from the checkpoint.
        invites.start(*streams, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    got = {r.invite_id: tuple(r)[1:] for r in invites.followed_invites(spark, f"{base}/out").collect()}
    want = followed(shown, changes)
    assert got == want
    assert 0 < sum(w[3] is None for w in want.values()) < len(want)
