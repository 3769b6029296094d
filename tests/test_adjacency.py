import pytest

from kinword.sources.adjacency import BAD_FRIEND_ID, BAD_USER_ID, check_adjacency, parse_adjacency_strict


def _check(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no long, line string")
    return {r["line_no"]: (r["user_id"], r["friends"], r["reason"]) for r in check_adjacency(df).collect()}


def test_valid_lines(spark):
    lines = ["5\t1,2", "5\t1,2\t", "5\t1,2,", "+5\t007", "5", "5\t", "5\t,", "5\t1,2\tx", "5\t\t1,2", "-1\t2,2,-1",
             "-9223372036854775808\t+0009223372036854775807,-0000000000000000000001"]
    got = _check(spark, lines)
    assert [got[i][:2] for i in range(3)] == [(5, [1, 2])] * 3
    assert got[3][:2] == (5, [7])
    for i in range(4, 9):
        assert got[i][:2] == (5, []), lines[i]
    assert got[9][:2] == (-1, [2, 2, -1])
    assert got[10][:2] == (-9223372036854775808, [9223372036854775807, -1])
    assert all(v[2] is None for v in got.values())


def test_malformed_lines(spark):
    bad_user = ["", "\t", "x\t1", "x\t1\t2", "5 1,2", "user_id\tfriends", " 5\t1", "5\r", "9223372036854775808\t1"]
    bad_friend = ["5\t1,,2", "5\t,1", "5\t1, 2", "5\t1.0", "5\t9223372036854775808", "5\t1,2\r", "5\t١",
                  "5\t1,-9223372036854775809", "5\t+", "5\t1,+,2", "5\t1,2,,,x"]
    got = _check(spark, bad_user + bad_friend)
    for i, line in enumerate(bad_user):
        assert got[i] == (None, None, BAD_USER_ID), line
    for j, line in enumerate(bad_friend):
        assert got[len(bad_user) + j] == (None, None, BAD_FRIEND_ID), line


def test_strict_parse_fails_even_when_only_users_are_used(spark):
    df = spark.createDataFrame([("5\t1",), ("5\t1,,2",)], "line string")
    with pytest.raises(Exception, match="malformed adjacency line"):
        parse_adjacency_strict(df).select("user_id").collect()


def test_strict_parse_accepts_valid_input(spark):
    df = spark.createDataFrame([("5\t1,2",), ("6",)], "line string")
    got = sorted((r["user_id"], r["friends"]) for r in parse_adjacency_strict(df).collect())
    assert got == [(5, [1, 2]), (6, [])]
