"""File-to-file jobs on small made-up inputs, and jobs that compare snapshots."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kinword.operators import events, text
from kinword.plans import files, graph, streams, words
from kinword.sources.tables import read_table
from kinword.streaming import upsert


def lines_at(path):
    return sorted(line for f in path.glob("part-*") for line in f.read_text().splitlines())


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_recommendations_from_files_with_any_line_end(spark, tmp_path, end):
    (tmp_path / "in.txt").write_bytes(end.join(["1\t2,3", "4\t2,3", "5\t1,x"]).encode())
    paths = [str(tmp_path / p) for p in ("in.txt", "out", "bad")]
    graph.run_friend_recommendations_quarantined(spark, *paths)
    first = lines_at(tmp_path / "out")
    assert first == ["1\t", "2\t3", "3\t2", "4\t"]
    assert [(r.line, r.reason) for r in spark.read.parquet(paths[2]).collect()] == [("5\t1,x", "bad_friend_id")]
    graph.run_friend_recommendations_quarantined(spark, *paths)
    assert lines_at(tmp_path / "out") == first
    found = graph.find_saved_recommendations(spark, paths[1], [2, 9])
    assert [r.line for r in found.collect()] == ["2\t3"]


def test_outputs_never_replace_inputs(spark, tmp_path):
    for name in ("in1", "in2"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.txt").write_text("1\t2,3\n")
    inputs, other = str(tmp_path / "in*"), str(tmp_path / "out")
    with pytest.raises(ValueError, match="contains the input"):
        graph.run_friend_recommendations(spark, inputs, str(tmp_path / "in1"))
    with pytest.raises(ValueError, match="contains the input"):
        graph.run_friend_recommendations_quarantined(spark, inputs, other, str(tmp_path / "in2"))
    with pytest.raises(ValueError, match="contains the input"):
        graph.run_friend_recommendations_quarantined(spark, inputs, other, other)
    assert (tmp_path / "in1" / "a.txt").exists() and (tmp_path / "in2" / "a.txt").exists()


def test_inputs_of_one_name_stay_apart(spark, tmp_path):
    for folder, line in (("a", "x x"), ("b", "x y")):
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "my file+1.txt").write_text(line)
    out = str(tmp_path / "out")
    words.run_word_count_per_input(spark, str(tmp_path / "in" / "*"), out)
    got = {(r.input_name, r.value) for r in spark.read.text(out).collect()}
    assert {(name.split("/in/")[1], value) for name, value in got} == {
        ("a/my file+1.txt", "x\t2"),
        ("b/my file+1.txt", "x\t1"),
        ("b/my file+1.txt", "y\t1"),
    }


@pytest.fixture
def far_from_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hours_and_days_are_utc(spark, far_from_utc):
    seconds = 1_772_494_200  # 23:30 UTC on 2 March 2026
    table = spark.range(1).select(
        F.lit(1).alias("event_id"), F.lit(2).alias("user_id"), F.lit(3).alias("friend_id"), F.lit("add").alias("action"),
        F.timestamp_seconds(F.lit(seconds)).alias("event_time"), F.timestamp_seconds(F.lit(seconds)).alias("received_at"),
    )
    assert events.hourly_activity(table).select(F.unix_seconds("hour_start")).first()[0] == seconds - 1800
    assert table.select(upsert.utc_date("event_time")).first()[0] == dt.date(2026, 3, 2)


def test_watermark_drops_late_rows_only(spark, tmp_path):
    at = lambda hour: dt.datetime(2026, 3, 1, hour, 15)
    rows = [("a", i, f"on-time-{i}", at(8 + i)) for i in range(8)]
    rows[6] = ("a", 6, "late", at(1))
    table = spark.createDataFrame(rows, "input_name string, line_no bigint, line string, written_at timestamp").coalesce(1)
    table.write.parquet(f"{tmp_path}/corpus_lines.parquet")
    got = {r.word for r in streams.windowed_word_count_watermarked(spark, str(tmp_path)).collect()}
    assert got == {r[2] for r in rows} - {"late"}


def test_scripts_of_words(spark):
    want = {"\"Да": "Cyrillic", "10km": "Latin", "1,000": "Common", "漢字": "CJK", "ひ": "CJK", "한": "CJK", "λ": "Greek", "😀": "Common", "́e": "Latin", "𐎀": "Ugaritic"}
    got = spark.createDataFrame(list(want), "string").select("value", text.word_script(F.col("value")).alias("s")).collect()
    assert {r.value: r.s for r in got} == want


def test_script_shares_sum_to_one(spark, data_dir):
    shares = words.input_language_profile(spark, f"{data_dir}/sf0.001").groupBy("input_name").agg(F.sum("share").alias("s"))
    assert all(math.isclose(r.s, 1) for r in shares.collect())


def test_keywords(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    counts = {(r.corpus, r.word): r["count"] for r in files.word_count_by_corpus(spark, folder).collect()}
    totals, overall = Counter(), Counter()
    for (corpus, word), n in counts.items():
        totals[corpus] += n
        overall[word] += n
    want = {}
    for (corpus, word), a in counts.items():
        b, c = overall[word] - a, totals[corpus]
        d = sum(totals.values()) - c
        if a * d > b * c:
            m = (a + b) / (c + d)
            keyness = 2 * (a * math.log(a / (c * m)) + (b * math.log(b / (d * m)) if b else 0))
            want.setdefault(corpus, []).append((-round(keyness, 9), word.encode(), a, b))
    got = files.corpus_keywords(spark, folder).collect()
    assert len(got) == sum(min(100, len(w)) for w in want.values()) > 0
    for r in got:
        assert (-round(r.keyness, 9), r.word.encode(), r["count"], r.other_count) == sorted(want[r.corpus])[r.rank - 1]


def test_a_file_in_two_collections_counts_in_both(spark, tmp_path):
    uploads = [
        (1, "letters/a.txt", "letters", b"dear dear friend"),
        (2, "letters/a.txt", "letters", b"dear dear friend"),
        (3, "letters/a.txt", "web", b"dear dear friend"),
        (4, "b.txt", "web", b"click here click"),
    ]
    rows = [(*r[:3], bytearray(r[3]), None) for r in uploads]
    spark.createDataFrame(rows, "file_id bigint, file_name string, corpus string, raw binary, uploaded_at timestamp").write.parquet(f"{tmp_path}/source_files.parquet")
    counts = {}
    for _, name, corpus, raw in {u[1:]: u for u in uploads}.values():
        for word in raw.decode().split():
            counts[corpus, word] = counts.get((corpus, word), 0) + 1
    size = {c: sum(n for (k, _), n in counts.items() if k == c) for c in ("letters", "web")}
    other = {"letters": "web", "web": "letters"}
    want = {
        (corpus, word, a, b)
        for (corpus, word), a in counts.items()
        for b in [counts.get((other[corpus], word), 0)]
        if a * size[other[corpus]] > b * size[corpus]
    }
    assert {(r.corpus, r.word, r["count"], r.other_count) for r in files.corpus_keywords(spark, str(tmp_path)).collect()} == want
    assert ("letters", "dear", 2, 2) in want


def test_changes_and_backtest_of_recommendations(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    previous = read_table(spark, folder, "friend_lists_previous")
    recommend = lambda lists: {r.user_id: r.recommendations for r in graph.graph.recommend(graph.graph.clean_lists(lists)).collect()}
    then, now = recommend(previous), recommend(read_table(spark, folder, "friend_lists"))
    want = {}
    for user in then.keys() | now.keys():
        a, b = then.get(user, []), now.get(user, [])
        if set(a) != set(b):
            want[user] = [x for x in b if x not in a], [x for x in a if x not in b]
    got = graph.recommendation_changes(spark, folder).collect()
    assert {r.user_id: (r.entered_ids, r.left_ids) for r in got} == want

    edges = lambda lists: {(r.user_id, f) for r in lists.collect() for f in r.friends or [] if f not in (None, r.user_id)}
    new = edges(read_table(spark, folder, "friend_lists")) - edges(previous)
    hits = 0
    for r in sorted(graph.recommendation_backtest(spark, folder).collect()):
        at_rank = [(u, recs[r.rank - 1]) for u, recs in then.items() if len(recs) >= r.rank]
        found = sum(pair in new for pair in at_rank)
        hits += found
        assert (r.recommended, r.hits) == (len(at_rank), found)
        assert r.precision == pytest.approx(found / len(at_rank))
        assert r.recall == pytest.approx(hits / len(new))
