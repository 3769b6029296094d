"""The stages of the corpus pipeline, one by one, on texts made up for the tests."""

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
#: Extra columns named like those that stages use for themselves.
EXTRA = ["open", "_kept", "_repeated", "_document", "_digest", "quality_score", "items", "kept", "removed", "component_id"]


def sentence(rnd, n):
    return " ".join("".join(rnd.choices("abcdefghijklmnopqrst", k=rnd.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def given(spark, tmp_path_factory):
    """Documents by what they are, and the folder of the other tables."""
    rnd = random.Random(4)
    good = {i: sentence(rnd, 120) + "." for i in range(40)}
    bad = {100 + i: " ".join(rnd.choices(["$$$", "###", "BUY!!", "%%%"], k=90)) for i in range(40)}
    question = sentence(rnd, 30)
    shared = sentence(rnd, 40)
    texts = good | bad | {200: good[3], 201: good[4] + " x", 202: question + " " + sentence(rnd, 20), 203: None, 204: ""}
    texts |= {205: sentence(rnd, 60) + " " + shared + " " + sentence(rnd, 60), 206: sentence(rnd, 60) + " " + shared + " " + sentence(rnd, 60)}
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i in good), 0) for i in good | bad]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    schema = "doc_id bigint, text string, n_chars bigint, " + ", ".join(f"`{c}` string" for c in EXTRA)
    rows = [(i, t, None if t is None else len(t), *(f"{c} of {i}" for c in EXTRA)) for i, t in texts.items()]
    return texts, spark.createDataFrame(rows + rows[:1], schema), folder


def run_stage(name, given, spark):
    """What is left, once extra columns are found to be as they were."""
    texts, docs, folder = given
    result = STAGES[name](spark, docs, folder)
    assert result.columns == docs.columns
    rows = result.collect()
    for row in rows:
        assert [row[c] for c in EXTRA] == [f"{c} of {row.doc_id}" for c in EXTRA]
        assert row.n_chars == (None if row.text is None else len(row.text))
    assert STAGES[name](spark, docs.limit(0), folder).collect() == []
    return texts, {r.doc_id: r.text for r in rows}


def test_quality(spark, given):
    texts, left = run_stage("quality", given, spark)
    assert left.items() <= texts.items()
    assert set(range(40)) <= left.keys() and not left.keys() & set(range(100, 140))


def test_near_duplicates(spark, given):
    texts, left = run_stage("near_duplicates", given, spark)
    assert left.items() <= texts.items()
    assert {*range(40), 202, 203, 205, 206} <= left.keys()
    assert not left.keys() & {200, 204}


def test_repeated_strings(spark, given):
    texts, left = run_stage("repeated_strings", given, spark)
    assert left.keys() == texts.keys()
    assert left[200] == left[204] == "" and left[203] is None
    assert left[205] == texts[205] and 100 < len(texts[206]) - len(left[206]) < 400
    assert all(left[i] == texts[i] for i in range(40))


def test_benchmark_text(spark, given):
    texts, left = run_stage("benchmark_text", given, spark)
    assert left == {i: t for i, t in texts.items() if i != 202}


def test_tokens(spark, given):
    texts, docs, folder = given
    rows = STAGES["tokens"](spark, docs, folder).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in texts.items()}
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)
