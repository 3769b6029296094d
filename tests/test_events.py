import datetime as dt

from pyspark.sql import functions as F

from kinword.operators import events as ev

SCHEMA = "event_id long, user_id long, friend_id long, action string, event_time timestamp, received_at timestamp"


def _t(h, m=0):
    return dt.datetime(2026, 3, 1, h, m)


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_valid_event_decides_and_nothing_is_mirrored(spark):
    lists = spark.createDataFrame([(1, [2, 3, None]), (1, [4]), (5, None), (6, [])], "user_id long, friends array<long>")
    rows = [
        (10, 1, 2, " Remove", _t(5), _t(5)),   # removes 2 from 1
        (11, 1, 2, "add", _t(4), _t(9)),       # older, arrives late: loses
        (12, 1, 7, "ADD", _t(3), _t(3)),       # adds 7
        (13, 1, 7, "remove", _t(3), _t(3)),    # same time, larger id: wins -> removed
        (14, 1, 8, "add", _t(3), _t(3)),
        (14, 1, 8, "add", _t(3), _t(4)),       # re-delivery
        (15, 5, 9, "block", _t(1), _t(1)),     # invalid
        (16, 5, None, "add", _t(1), _t(1)),    # invalid
        (17, 9, 1, "add", _t(2), _t(2)),       # only 9's list changes
        (18, 1, 3, "remove", _t(6), _t(6)),
        (19, 1, 3, "add", _t(6), _t(6)),       # same time, larger id wins
        (20, 2, 5, "add", _t(7), _t(7)),
        (20, 2, 5, "add", _t(7), _t(8)),
        (21, 6, 6, None, _t(1), _t(1)),        # invalid
    ]
    got = {r["user_id"]: list(r["friends"]) for r in ev.apply_decisions(lists, ev.latest_decisions(_events(spark, rows))).collect()}
    assert got == {1: [3, 4, 8], 9: [1], 2: [5]}


def test_first_delivery_and_lateness(spark):
    rows = [
        (1, 1, 2, "add", _t(1), _t(3)),
        (1, 1, 2, "add", _t(1), _t(2, 30)),
        (2, 3, 4, "x", _t(1), _t(1, 30)),
        (3, 3, 4, "add", _t(5), _t(4)),
    ]
    df = _events(spark, rows)
    first = {r["event_id"]: r for r in ev.first_deliveries(df).collect()}
    assert first[1]["first_received_at"] == _t(2, 30) and first[1]["deliveries"] == 2
    late = {r["event_id"]: r["lateness_seconds"] for r in ev.late_events(ev.first_deliveries(df)).collect()}
    assert late == {1: 5400.0}


def test_first_delivery_ties_keep_table_order(spark):
    rows = [(1, 1, 2, "add", _t(1), _t(2)), (1, 1, 3, "remove", _t(1), _t(2))]
    df = _events(spark, rows).withColumn("_order", F.monotonically_increasing_id())
    picked = ev.first_deliveries(df, F.col("_order")).collect()[0]
    assert (picked["friend_id"], picked["action"]) == (2, "add")


def test_hourly_activity_counts_events_once(spark):
    rows = [
        (1, 1, 2, "add", _t(1, 5), _t(1, 6)),
        (1, 1, 2, "add", _t(1, 5), _t(1, 7)),
        (2, 1, 3, " REMOVE ", _t(1, 50), _t(9)),
        (3, 2, None, "add", _t(1, 59), _t(2)),
        (4, 2, 3, "block", _t(2), _t(2)),
    ]
    got = {r["hour_start"]: tuple(r)[1:] for r in ev.hourly_activity(_events(spark, rows)).collect()}
    assert got == {_t(1): (1, 1, 1, 2), _t(2): (0, 0, 1, 1)}
