"""Jobs without a SQL statement, checked against exact or brute-force results
computed from the same tables."""

import collections
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kinword.plans import files, graph, words

TOKEN = re.compile(r"[^ \t\n\r\f]+")


def _py_lines(raw: bytes):
    if raw.startswith(b"\xef\xbb\xbf"):
        raw = raw[3:]
    text = raw.decode("utf-8", "replace")
    if not text:
        return []
    text = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", text)


@pytest.fixture(scope="module")
def source_files(data_dir):
    return pq.read_table(f"{data_dir}/sf0.01/source_files.parquet").to_pylist()


def test_text_scan_and_file_word_counts(spark, data_dir, source_files):
    folder = f"{data_dir}/sf0.01"
    got = collections.Counter(tuple(r) for r in files.text_scan(spark, folder).collect())
    want = collections.Counter(
        (f["file_id"], i + 1, line) for f in source_files for i, line in enumerate(_py_lines(f["raw"]))
    )
    assert got == want
    counts = {r["word"]: r["count"] for r in files.word_count_files(spark, folder).collect()}
    assert counts == dict(collections.Counter(w for f in source_files for l in _py_lines(f["raw"]) for w in TOKEN.findall(l)))
    per_file = collections.Counter({(r["file_id"], r["word"]): r["count"] for r in files.word_count_per_file(spark, folder).collect()})
    assert per_file == collections.Counter(
        (f["file_id"], w) for f in source_files for l in _py_lines(f["raw"]) for w in TOKEN.findall(l)
    )


def test_corpus_counts_count_reuploads_once(spark, data_dir, source_files):
    seen, kept = set(), []
    for f in sorted(source_files, key=lambda f: f["file_id"]):
        key = (f["file_name"], f["raw"])
        if key not in seen:
            seen.add(key)
            kept.append(f)
    count, holders = collections.Counter(), collections.defaultdict(set)
    for f in kept:
        for l in _py_lines(f["raw"]):
            for w in TOKEN.findall(l):
                count[(f["corpus"], w)] += 1
                holders[(f["corpus"], w)].add(f["file_id"])
    got = {(r["corpus"], r["word"]): (r["count"], r["files"]) for r in files.word_count_by_corpus(spark, f"{data_dir}/sf0.01").collect()}
    assert got == {k: (count[k], len(holders[k])) for k in count}


def test_undecodable_lines_and_flags(spark, data_dir, source_files):
    folder = f"{data_dir}/sf0.01"
    want = {}
    for f in source_files:
        raw = f["raw"][3:] if f["raw"].startswith(b"\xef\xbb\xbf") else f["raw"]
        parts = re.split(rb"\r\n|\r|\n", re.sub(rb"(\r\n|\r|\n)\Z", b"", raw)) if raw else []
        for i, b in enumerate(parts):
            d = b.decode("utf-8", "replace")
            bad = d.count("�") - b.count("�".encode())
            if bad:
                want[(f["file_id"], i + 1)] = (bad, d)
    got = {(r["file_id"], r["line_no"]): (r["bad_sequences"], r["line"]) for r in files.undecodable_lines(spark, folder).collect()}
    assert got == want and want
    flags = {r["file_id"]: (r["has_invalid_utf8"], r["bad_lines"]) for r in files.flag_undecodable_files(spark, folder).collect()}
    for f in source_files:
        n = sum(1 for k in want if k[0] == f["file_id"])
        assert flags[f["file_id"]] == (n > 0, n)


def test_normalized_counts_match_python(spark, data_dir):
    from kinword.functions.text import normalize_word_py

    folder = f"{data_dir}/sf0.01"
    lines = pq.read_table(f"{folder}/corpus_lines.parquet", columns=["line"]).column("line").to_pylist()
    want = collections.Counter()
    for l in lines:
        for w in TOKEN.findall(l or ""):
            n = normalize_word_py(w)
            if n:
                want[n] += 1
    got = {r["word"]: r["count"] for r in words.word_count_normalized(spark, folder).collect()}
    assert got == dict(want)


def test_approximate_distinct_words_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {r["input_name"]: (r["tokens"], r["distinct_words_estimate"]) for r in words.approximate_distinct_words(spark, folder).collect()}
    per = words.word_count_per_input(spark, folder)
    exact = {r["input_name"]: (r["t"], r["d"]) for r in per.groupBy("input_name").agg(F.sum("count").alias("t"), F.count("*").alias("d")).collect()}
    total = words.word_count(spark, folder).agg(F.sum("count"), F.count("*")).collect()[0]
    exact[None] = (total[0], total[1])
    assert est.keys() == exact.keys()
    errs = [abs(est[k][1] - exact[k][1]) / exact[k][1] for k in exact]
    assert all(e <= 0.10 for e in errs) and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(est[k][0] == exact[k][0] and est[k][1] <= est[k][0] for k in exact)


def test_approximate_top_words_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r["word"]: r["count"] for r in words.word_count(spark, folder).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["count_estimate"] for r in words.approximate_top_words(spark, folder).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0005 * total and abs(c - exact[w]) <= 0.0005 * total and c >= 0 for w, c in got.items())


def test_heavy_hitters_with_few_counters_stay_within_error(spark):
    from kinword.operators.sketches import heavy_hitters

    rows = [("hot",)] * 3000 + [("warm",)] * 400 + [(f"w{i}",) for i in range(5000)]
    df = spark.createDataFrame(rows, "word string").repartition(3)
    got = {r["word"]: r["count_estimate"] for r in heavy_hitters(df, support=0.04, k=50).collect()}
    total = len(rows)
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= total / 51 and abs(got["warm"] - 400) <= total / 51
    assert heavy_hitters(df.limit(0), support=0.04, k=50).count() == 0


def test_approximate_two_hop_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r["user_id"]: (r["friends"], r["friends_of_friends"]) for r in graph.two_hop_reach(spark, folder).collect()}
    est = {r["user_id"]: (r["friends"], r["friends_of_friends_estimate"]) for r in graph.approximate_two_hop_reach(spark, folder).collect()}
    assert est.keys() == exact.keys()
    rel = []
    for u, (f, fof) in exact.items():
        assert est[u][0] == f
        if fof == 0:
            assert est[u][1] == 0
        else:
            rel.append(abs(est[u][1] - fof) / fof)
    assert all(r <= 0.2 for r in rel) and sum(r <= 0.05 for r in rel) >= 0.95 * len(rel)
