import glob
import os

import pytest

from kinword.plans.graph import run_friend_recommendations
from kinword.sinks import text as sinks


def _written(path):
    data = b""
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        data += open(f, "rb").read()
    return data


def test_counts_tsv_sorted_bytes_and_refuses_to_overwrite(spark, scratch):
    counts = spark.createDataFrame([("a", 2), ("Z", 1), ('"q', 1)], "word string, count long")
    path = scratch("tsv")
    sinks.write_word_counts_tsv(counts, path)
    assert _written(path) == b'"q\t1\nZ\t1\na\t2\n'
    with pytest.raises(Exception):
        sinks.write_word_counts_tsv(counts, path)
    back = [tuple(r) for r in sinks.read_lines_in_order(spark, path).orderBy("position").collect()]
    assert back == [(1, '"q\t1'), (2, "Z\t1"), (3, "a\t2")]


def test_sorted_sink_positions_span_part_files(spark, scratch):
    counts = spark.range(0, 5000).selectExpr("lpad(cast(id as string), 6, '0') as word", "id as count")
    path = scratch("tsv-many")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_word_counts_tsv(counts.repartition(7), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(os.path.join(path, "part-*"))) > 1
    back = sinks.read_lines_in_order(spark, path).orderBy("position").collect()
    assert [r["position"] for r in back] == list(range(1, 5001))
    assert [r["line"].split("\t")[0] for r in back] == [f"{i:06d}" for i in range(5000)]


def test_tuple_records_are_unescaped_and_keep_cr(spark, scratch):
    counts = spark.createDataFrame([("", 3), ("a,b", 1), ("x\ry", 2)], "word string, count long")
    path = scratch("tuples")
    sinks.write_word_counts_tuples(counts, path)
    assert sorted(_written(path).split(b"\n")) == sorted([b"(,3)", b"(a,b,1)", b"(x\ry,2)", b""])
    assert sorted(r["line"] for r in sinks.read_lines(spark, path).collect()) == ["(,3)", "(a,b,1)", "(x\ry,2)"]
    with pytest.raises(Exception):
        sinks.write_word_counts_tuples(counts, path)


def test_recommendations_text_in_numeric_order_replacing_output(spark, scratch):
    recs = spark.createDataFrame([(10, [2, 1]), (5, []), (-1, [7]), (9, None)], "user_id long, recommendations array<long>")
    path = scratch("recs")
    sinks.write_recommendations(recs, path)
    sinks.write_recommendations(recs, path)
    assert _written(path) == b"-1\t7\n5\t\n9\t\n10\t2,1\n"
    back = {r["user_id"]: list(r["recommendations"]) for r in sinks.read_recommendations(spark, path).collect()}
    assert back == {-1: [7], 5: [], 9: [], 10: [2, 1]}


def test_adjacency_text_round_trips_through_the_parser(spark, scratch):
    from kinword.sources.adjacency import parse_adjacency_strict

    lists = spark.createDataFrame(
        [(1, [3, None, 2, 3]), (2, None), (-4, []), (1, [5])], "user_id long, friends array<long>"
    )
    path = scratch("adj")
    sinks.write_adjacency(lists, path)
    lines = sinks.read_lines(spark, path)
    assert sorted(r["line"] for r in lines.collect()) == sorted(["1\t3,2,3", "2\t", "-4\t", "1\t5"])
    parsed = sorted((r["user_id"], list(r["friends"])) for r in parse_adjacency_strict(lines).collect())
    assert parsed == sorted([(1, [3, 2, 3]), (2, []), (-4, []), (1, [5])])


def test_file_job_refuses_output_that_contains_input(spark, scratch, tmp_path):
    base = scratch("job")
    inp = f"{base}/in"
    spark.createDataFrame([("1\t2,3",), ("4\t2,3",)], "value string").write.text(inp)
    with pytest.raises(ValueError):
        run_friend_recommendations(spark, inp, base)
    out = f"{base}-out"
    run_friend_recommendations(spark, inp, out)
    assert _written(out) == b"1\t\n2\t3\n3\t2\n4\t\n"


def test_file_job_fails_on_malformed_line_and_keeps_old_output(spark, scratch):
    base = scratch("job-bad")
    good, bad, out = f"{base}/good", f"{base}/bad", f"{base}/out"
    spark.createDataFrame([("1\t2,3",)], "value string").write.text(good)
    spark.createDataFrame([("1\t2,,3",)], "value string").write.text(bad)
    run_friend_recommendations(spark, good, out)
    before = _written(out)
    with pytest.raises(Exception):
        run_friend_recommendations(spark, bad, out)
    assert _written(out) == before


def test_file_to_file_word_counts(spark, scratch):
    from kinword.plans import words

    base = scratch("wc-files")
    os.makedirs(f"{base}/in")
    with open(f"{base}/in/a.txt", "wb") as f:
        f.write(b"\xef\xbb\xbfthe cat\r\nthe  dog\n\nx\xffy \n")
    with open(f"{base}/in/b.txt", "wb") as f:
        f.write(b"the\tcat\rend")
    words.run_word_count(spark, f"{base}/in", f"{base}/tsv")
    assert _written(f"{base}/tsv") == "cat\t2\ndog\t1\nend\t1\nthe\t3\nx�y\t1\n".encode()
    with pytest.raises(Exception):
        words.run_word_count(spark, f"{base}/in", f"{base}/tsv")
    words.run_word_count_space(spark, f"{base}/in", f"{base}/tuples")
    records = sorted(_written(f"{base}/tuples").decode().split("\n"))
    assert records == sorted(["(the,2)", "(cat,1)", "(,2)", "(dog,1)", "(x�y,1)", "(the\tcat,1)", "(end,1)", ""])
    words.run_word_count_per_input(spark, f"{base}/in", f"{base}/per")
    assert _written(f"{base}/per/input_name=a.txt") == "cat\t1\ndog\t1\nthe\t2\nx�y\t1\n".encode()
    assert _written(f"{base}/per/input_name=b.txt") == b"cat\t1\nend\t1\nthe\t1\n"
