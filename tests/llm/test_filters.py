"""URL filter, licences, benchmark text and quality, on texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from kinword.llm import decontamination, licenses, quality, url_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize(
    "url,parts",
    [
        (None, ("", "")),
        ("no scheme/net/", ("", "")),
        ("http://A.Example.NET", ("a.example.net", "")),
        ("http://É.net?q=/x", ("É.net", "")),
        ("x://h#f/://g", ("h", "")),
        ("http://h/a/b?c#d", ("h", "/a/b")),
        ("://h/#", ("h", "/")),
        ("http:///p", ("", "/p")),
    ],
)
def test_addresses_are_split(url, parts):
    assert url_filter.split_url(url) == parts


def test_pages_are_judged(spark):
    urls = {
        1: "http://a.example.net/en/1",
        2: "http://example.net/fr/",
        3: "http://net/",
        4: "http://net",
        5: "http://subnet/",
        6: "http://my-ads.example.org/fr/x",
        7: "http://www.cheap-pills.example.com/en/",
        8: "http://x.example.com/de/" + "y/" * 3000,
        9: None,
        10: "http://" + "a." * 3000 + "org/fr/",
    }
    pages = spark.createDataFrame([(i, u, "v") for i, u in urls.items()] + [(1, urls[1], None)], "page_id bigint, url string, verdict string")
    got = url_filter.judge_pages(pages).collect()
    assert len(got) == len(urls) + 1
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {
        1: ("example.net/en/", "allow"),
        2: ("net/", "block"),
        3: ("net/", "block"),
        4: (None, "allow"),
        5: (None, "allow"),
        6: ("org/fr/", "allow"),
        7: (None, "block"),
        8: ("example.com/de/", "block"),
        9: (None, "allow"),
        10: ("org/fr/", "allow"),
    }
    assert url_filter.judge_pages(pages.limit(0)).collect() == []


def test_cascade_is_exact(spark):
    rnd = random.Random(9)
    listed = {f"host{i}": rnd.random() < 0.2 for i in range(4000)}
    cascade = url_filter.build_cascade(spark.createDataFrame(list(listed.items()), "key string, listed boolean"))
    assert len(cascade.filters) > 2
    assert {k: k in cascade for k in listed} == listed


@pytest.mark.parametrize("most_listed", [url_filter.MOST_LISTED, 60])
def test_pages_against_a_list_of_any_length(spark, most_listed):
    """Random addresses against a plain loop over rules and list, with one cascade and with several."""
    rnd = random.Random(4)
    host = lambda n: ".".join(rnd.choice(["a", "b", "ads", "É", "net"]) for _ in range(rnd.randint(1, n)))
    path = lambda n: "".join("/" + rnd.choice("xyz") for _ in range(rnd.randint(0, n)))
    urls = [f"http://{host(5)}{path(4)}{rnd.choice(['', '/', '?q=/x/'])}" for _ in range(1500)]
    entries = {host(4) + rnd.choice(["", path(3) + "/"]) for _ in range(250)}
    given = [(e.replace("a", "A", 1) if "/" not in e else e,) for e in entries] + [(None,), ("",), ("a.b/x",), ("a.b/x",)]
    rules = {"net/": "allow", "a.b/x/": "block", "b": "allow"}

    def holds(entry, at, rest):
        name, slash, start = entry.partition("/")
        return ("." + at).endswith("." + name) and rest.startswith(slash + start)

    def verdict(url):
        at, rest = url_filter.split_url(url)
        fitting = [r for r in rules if holds(r, at, rest)]
        if fitting:
            return max(fitting, key=len), rules[max(fitting, key=len)]
        return None, "block" if "ads" in at.split(".") or any(holds(e, at, rest) for e in entries) else "allow"

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    listed = spark.createDataFrame(given, "entry string")
    got = url_filter.judge_pages(pages, rules, ("ads",), listed, most_listed).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {i: verdict(u) for i, u in enumerate(urls)}


@pytest.mark.parametrize(
    "text,labels,score",
    [
        ("mit", {"mit"}, 0.9),
        ("mit or gpl-2.0-only", {"mit", "gpl-2.0-only"}, 0.9),
        ("mit and gpl-2.0-only", {"mit", "gpl-2.0-only"}, 0.3),
        ("gpl-2.0-only with classpath-exception-2.0 and mit", {"gpl-2.0-only", "mit"}, 0.65),
        ("mit or apache-2.0 and cc-by-nc-4.0", {"mit", "apache-2.0", "cc-by-nc-4.0"}, 0.9),
        ("(mit or apache-2.0) and cc-by-nc-4.0", {"mit", "apache-2.0", "cc-by-nc-4.0"}, 0.1),
        ("(" * 2000 + "mit" + ")" * 2000, {"mit"}, 0.9),
        ("mit */", {"mit"}, 0.9),
    ],
)
def test_licence_expressions(text, labels, score):
    found = licenses.evaluate_expression(text)
    assert found[0] == labels
    assert found[1] == pytest.approx(score)


@pytest.mark.parametrize("text", ["", "or mit", "mit or", "(mit", "()", "mit and or gpl", "with"])
def test_broken_licence_expressions(text):
    assert licenses.evaluate_expression(text) is None


def test_licence_notices(spark):
    texts = {
        1: "Released under the MIT\n-- License. And the mit license!",
        2: "GNU General Public License; permit license",
        3: "// SPDX-License-Identifier: Apache-2.0 OR MIT\ncode",
        4: None,
        5: "é" * 9,
        6: "# SPDX-License-Identifier: (oops\nApache License",
    }
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id bigint, text string, score int")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in texts.items():
        words = words_of(text)
        starts = sorted(p for phrase in licenses.BASE_PHRASES for p in range(len(words)) if words[p : p + phrase.count(" ") + 1] == phrase.split())
        assert (got[i].n_words, got[i].n_base) == (len(words), len(starts))
        assert (got[i].first_word, got[i].last_word) == ((starts[0], starts[-1]) if starts else (None, None))
    assert [got[i].labels for i in texts] == ["mit", "gpl", "apache-2.0,mit", "", "", "apache"]
    assert [got[i].base_labels for i in texts] == ["mit", "gpl", "", "", "", "apache"]
    assert got[6].expressions == ["(oops"]
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def plain_hits(text, items, size=decontamination.WINDOW_WORDS):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        for i in range(max(1, len(item) - size + 1)) if item else []:
            window = item[i : i + size]
            for p in range(len(words) - len(window) + 1):
                if words[p : p + len(window)] == window:
                    hit.update(range(p, p + len(window)))
                    found |= {str(item_id)} - {"None"}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("limit", [1 << 20, 40])
def test_benchmark_text_is_found(spark, limit):
    rnd = random.Random(limit)
    text = lambda n: " ".join(rnd.choice(["a", "bb", "C", "dé", "e1"]) for _ in range(n))
    items = [(i, text(rnd.choice([1, 3, 13, 14, 30]))) for i in range(2, 12)]
    items += [(2, items[3][1]), (None, items[4][1]), (50, None), (51, "?!"), items[0]]
    texts = [None, "", "...", *(text(rnd.randrange(40)) for _ in range(20))]
    texts += [f"{text(3)}, {rnd.choice(items[:9])[1].upper()}!\n{text(5)}" for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.mark_benchmark_text(docs, benchmark, automaton_bytes=limit).collect()
    assert len(got) == len(texts)
    for r in got:
        n_words, n_hit, found = plain_hits(r.text, items)
        assert (r.n_words, r.n_hit, list(r.items)) == (n_words, n_hit, found)
        assert sum(len(words_of(r.text[s.start : s.end])) for s in r.spans) == n_hit
    nothing = decontamination.mark_benchmark_text(docs, benchmark.limit(0)).collect()
    assert {r.n_hit for r in nothing} == {0}
    assert decontamination.mark_benchmark_text(docs.limit(0), benchmark).collect() == []


def test_a_task_holds_one_automaton(spark, monkeypatch):
    """A single long item, which takes many automata, and a text with all of it."""
    monkeypatch.setattr(decontamination, "PIECE_WINDOWS", 20)
    item = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, f"Before {item} after", "x"), (2, "w1 w2", "x"), (1, None, "x")], "doc_id bigint, text string, _digest string")
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    parts = decontamination._item_parts(benchmark, 13, 300)
    assert len(parts) > 3
    assert max(sum(len(r.text) for r in part.collect()) for part in parts) < len(item)
    marked = decontamination.mark_benchmark_text(docs, benchmark, automaton_bytes=300)
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted((r.n_words, r.n_hit, r["items"], r._digest) for r in marked.collect()) == [(0, 0, [], "x"), (2, 0, [], "x"), (202, 200, ["7"], "x")]


@pytest.mark.parametrize("size", [1, 2, 5, 6, 13])
def test_blocks_lead_to_every_window(monkeypatch, size):
    """Few different words, so that blocks and windows overlap in every way."""
    monkeypatch.setattr(decontamination, "STEP", 7)
    rnd = random.Random(size)
    text = lambda n: " ".join(rnd.choice("ab") for _ in range(n))
    for _ in range(60):
        items = [(str(i), text(rnd.randrange(3 * size))) for i in range(rnd.randrange(6))]
        windows = decontamination.BenchmarkWindows([(i, t.encode()) for i, t in items], size)
        doc = f"{text(rnd.randrange(20))} {rnd.choice([*items, ('', 'x')])[1]} {text(rnd.randrange(20))}"
        hit, found = windows.find(doc.encode().split())
        assert (len(hit), hit.sum(), sorted(found)) == plain_hits(doc, items, size)


def test_interactions_take_linear_time_but_are_exact():
    machine = quality.FactorisationMachine.untrained()
    machine.vectors *= 50
    at, x = quality.features(b"Some words, and some more words.")
    pairs = sum(machine.vectors[at[i]] @ machine.vectors[at[j]] * x[i] * x[j] for i in range(len(at)) for j in range(i))
    assert machine.scores([(at, x)])[0] == pytest.approx(1 / (1 + np.exp(-pairs)))


def test_quality_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good = np.array([r.score for r in found if r.quality == 1])
    bad = np.array([r.score for r in found if r.quality == 0])
    assert len(good) > 500 and len(bad) > 50
    assert (good[:, None] > bad).mean() > 0.98
    assert np.mean([r.predicted == r.quality for r in found]) > 0.97


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 3.0), (1, "", 3.0), (None, "x" * 100_000, None)], "doc_id bigint, text string, quality_score double")
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 1)], "doc_id bigint, quality int")
    machine = quality.train_quality_model(docs, labels)
    got = quality.score_quality(docs, machine).collect()
    assert [r.quality_score for r in got] == [0.5] * 3
    assert quality.score_quality(docs.limit(0), machine).collect() == []


@pytest.mark.parametrize(
    "text,labels,score",
    [
        ("Licensed under CC BY-NC 4.0", "cc-by-nc", 0.1),
        ("CC BY here, and CC BY-SA there", "cc-by,cc-by-sa", 0.5),
        ("GNU Lesser General Public License", "gpl,lgpl", 0.5),
        ("the MIT license", "mit", 0.9),
    ],
)
def test_longest_notice_decides(text, labels, score):
    found = licenses.scan_text(text.encode())
    assert (found["labels"], found["score"]) == (labels, score)


def test_training_takes_bounded_memory(spark, monkeypatch):
    """Long texts are left out of the sample once it is full."""
    taken = []
    monkeypatch.setattr(quality.FactorisationMachine, "fit", lambda self, rows, labels: taken.append(rows))
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(100))) for i in range(50)], "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    quality.train_quality_model(docs, labels)
    quality.train_quality_model(docs, labels, most_bytes=10_000)
    size = lambda rows: sum(8 * len(at) for at, _ in rows)
    assert 5 < len(taken[1]) < len(taken[0]) and size(taken[1]) <= 10_000 < size(taken[0])
