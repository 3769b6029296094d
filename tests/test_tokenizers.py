from collections import Counter

from pyspark.sql import functions as F

from kinword.functions.text import normalize_word_py
from kinword.operators import text

LINES = ["the cat  the", " The cat.", "", "   ", "cat\tdog  ", "a\x0bb c\xa0d", "x\fy"]
WHITESPACE = [
    ["the", "cat", "the"], ["The", "cat."], [], [], ["cat", "dog"], ["a\x0bb", "c\xa0d"], ["x", "y"],
]
SPACE = [
    ["the", "cat", "", "the"], ["", "The", "cat."], [""], [], ["cat\tdog"], ["a\x0bb", "c\xa0d"], ["x\fy"],
]


def _lines(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id long, line string")


def _tokens_by_line(df):
    out = {}
    for r in df.orderBy("id", "position").collect():
        out.setdefault(r["id"], []).append(r["word"])
    return out


def test_whitespace_tokens_keep_vertical_tab_and_nbsp(spark):
    df = text.tokenize_whitespace(_lines(spark, LINES), keep=("id",))
    got = _tokens_by_line(df)
    for i, want in enumerate(WHITESPACE):
        assert got.get(i, []) == want


def test_space_tokens_follow_split_dropping_trailing_empties(spark):
    df = text.tokenize_space(_lines(spark, LINES), keep=("id",))
    got = _tokens_by_line(df)
    for i, want in enumerate(SPACE):
        assert got.get(i, []) == want


def test_positions_are_one_based(spark):
    df = text.tokenize_whitespace(_lines(spark, ["a b c"]), keep=("id",))
    assert [r["position"] for r in df.orderBy("position").collect()] == [1, 2, 3]


def test_word_counts_on_the_seven_lines(spark):
    lines = _lines(spark, LINES + [None])
    ws = {r["word"]: r["count"] for r in text.word_count(lines).collect()}
    assert ws == dict(Counter(w for t in WHITESPACE for w in t))
    assert ws["the"] == 2 and ws["cat"] == 2 and len(ws) == 9
    sp = {r["word"]: r["count"] for r in text.word_count_space(lines).collect()}
    assert sp == dict(Counter(w for t in SPACE for w in t))
    assert sp[""] == 3 and sp["the"] == 2


def test_per_key_counts_sum_to_corpus_counts(spark):
    df = spark.createDataFrame(
        [("a", "x y x"), ("b", "x z"), ("B", "x"), ("a", None)], "input_name string, line string"
    )
    per = text.word_count_by(df, "input_name")
    merged = {r["word"]: r["count"] for r in text.sum_by_key(per.select("word", "count")).collect()}
    assert merged == {r["word"]: r["count"] for r in text.word_count(df).collect()}
    assert {(r["input_name"], r["word"]): r["count"] for r in per.collect()}[("B", "x")] == 1


def test_normalization_rules():
    assert normalize_word_py("The") == "the"
    assert normalize_word_py('"the,') == "the"
    assert normalize_word_py("don't") == "don't"
    assert normalize_word_py("İ") == "i̇"
    assert normalize_word_py("ß") == "ß"
    assert normalize_word_py("é") == normalize_word_py("é")
    assert normalize_word_py("...") == ""


def test_normalized_counts_merge_variants(spark):
    lines = _lines(spark, ['The the, "the café café !!'])
    got = {r["word"]: r["count"] for r in text.normalized_word_count(text.word_count(lines)).collect()}
    assert got == {"the": 3, "café": 2}


def test_bigrams_stay_within_lines(spark):
    lines = _lines(spark, ["a b c", "c a", "x", "", None])
    got = Counter((r["first"], r["second"]) for r in text.bigrams(lines).collect())
    assert got == Counter({("a", "b"): 1, ("b", "c"): 1, ("c", "a"): 1})


def test_top_n_is_hard_inside_ties(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 2), ("d", 5)], "word string, count long")
    got = [(r["rank"], r["word"]) for r in text.top_n_global(counts, 3).orderBy("rank").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]


def test_repeated_lines_need_two_inputs(spark):
    df = spark.createDataFrame(
        [("a", "boiler"), ("b", "boiler"), ("a", "boiler"), ("a", "only"), ("a", "  "), ("b", "  ")],
        "input_name string, line string",
    )
    got = rows(text.repeated_lines(df, "input_name"))
    assert got == [("boiler", 2, 3)]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_text_stats_profile(spark):
    df = spark.createDataFrame(
        [("a", 1, "x y", None), ("a", 1, "x y", None), ("a", 2, None, None), ("a", 3, " \t", None)],
        "input_name string, line_no long, line string, written_at timestamp",
    )
    r = text.text_stats(df, "input_name").collect()[0]
    assert (r.lines, r.distinct_lines, r.null_lines, r.blank_lines, r.tokens, r.distinct_words) == (4, 3, 1, 1, 4, 2)
    assert (r.chars, r.max_line_chars, r.first_written_at) == (8, 3, None)
    assert F is not None


def test_with_parallelism_only_spreads_small_scans(spark):
    from kinword.sources.tables import with_parallelism

    target = spark.sparkContext.defaultParallelism
    small = spark.range(0, 100, numPartitions=1)
    assert with_parallelism(small).rdd.getNumPartitions() == target
    large = spark.range(0, 100, numPartitions=target * 2)
    assert with_parallelism(large) is large
    assert sorted(r[0] for r in with_parallelism(small).collect()) == list(range(100))


def test_counts_combine_before_the_shuffle(spark):
    df = spark.createDataFrame([("hot", "a a a b")] * 50 + [("cold", "a")], "input_name string, line string")
    plan = text.word_count_by(df, "input_name")._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert plan.index("Exchange") < plan.index("partial_count")
