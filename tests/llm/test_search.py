"""Ranked search against scoring every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from kinword.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, limit):
    texts = [(i, Counter(terms_of(t))) for i, t in docs]
    texts = [(i, c) for i, c in texts if c]
    n_docs, n_words = len(texts), sum(sum(c.values()) for _, c in texts)
    holding = Counter(t for _, c in texts for t in c)
    rows = []
    for item_id, text in set(items):
        scores = []
        for doc_id, counts in texts:
            size = 100 - 25 + 25 * sum(counts.values()) * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * size))
                for t in terms_of(text)
                if t in counts
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return Counter(rows)


@pytest.fixture(scope="module")
def tables():
    rnd = random.Random(12)
    words = [f"w{i}" for i in range(400)] + ["Été", "naïve", "the", "The", "a-b"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rnd.choices(words, weights, k=rnd.choice([1, 5, 40, 300])))) for i in range(900)]
    docs += docs[:40] + [(None, docs[0][1]), (None, None), (5000, None), (5001, ""), (5002, "?!"), (5003, "w7 " * 20000), (-4, docs[3][1])]
    items = [(f"q{i}", " ".join(rnd.choices(words, k=rnd.choice([1, 2, 8, 60])))) for i in range(60)]
    items += [items[0], (None, "w1 w2"), ("none", None), ("blank", " . "), ("new", "unseen"), ("q1", "w3 w3 w3 w5")]
    return docs, items


def test_equals_scoring_every_document(spark, tables):
    docs, items = tables
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, score int").repartition(3)
    got = lexical_search.rank_documents(frame, spark.createDataFrame(items, "item_id string, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == ranked(docs, items, 20)


def indexed(docs, vocabulary, size):
    """Shards of ``size`` documents, and the statistics over all of them."""
    rows = []
    for a in range(0, len(docs), size):
        writer = lexical_search._ShardWriter()
        for doc_id, text in docs[a : a + size]:
            writer.add(doc_id, (text or "").encode(), vocabulary)
        rows.append(writer.finish())
    holding = Counter()
    for row in rows:
        blocks = row.column("blocks").flatten().flatten()
        for term, count in zip(blocks[0].to_pylist(), blocks[2].to_pylist()):
            holding[term] += count
    total = [sum(row.column(name)[0].as_py() for row in rows) for name in ("n_documents", "n_words")]
    return rows, lexical_search.Collection(*total, dict(holding))


@pytest.mark.parametrize("window", [1, 64, 4096])
def test_any_window_and_several_shards(tables, monkeypatch, window):
    monkeypatch.setattr(lexical_search, "WINDOW_DOCUMENTS", window)
    docs, items = tables
    vocabulary = {t.encode(): i for i, t in enumerate(sorted({t for _, text in items for t in terms_of(text)}))}
    rows, collection = indexed(docs, vocabulary, 400)
    shards = [lexical_search.Shard(row, collection) for row in rows]
    got = Counter()
    for item_id, text in set(items):
        best = lexical_search.Best(3)
        terms = Counter(vocabulary[t.encode()] for t in terms_of(text))
        for shard in shards:
            lexical_search.search_shard(shard, [(t, n * collection.weight(t)) for t, n in terms.items() if t in collection.holding], best)
        got.update((item_id, rank, int(i), int(s)) for rank, (i, s) in enumerate(zip(best.ids, best.scores), 1))
    assert got == ranked(docs, items, 3)


def test_small_shards_are_pruned(tables):
    """With a full heap, weak lists are asked only for promising documents."""
    docs, _ = tables
    vocabulary = {b"w0": 0, b"w300": 1}
    (row,), collection = indexed(docs * 4, vocabulary, len(docs) * 4)
    shard = lexical_search.Shard(row, collection)
    best = lexical_search.Best(2)
    query = [(t, collection.weight(t)) for t in collection.holding]
    lexical_search.search_shard(shard, query, best)
    assert len(shard.open) == len(shard.blocks["term"])
    again = lexical_search.Shard(row, collection)
    lexical_search.search_shard(again, query, best)
    assert 0 < len(again.open) < len(shard.open)


def test_several_rounds_and_empty_tables(spark, tables):
    docs, items = tables
    frame = spark.createDataFrame(docs[:50], "doc_id bigint, text string")
    asked = spark.createDataFrame(items, "item_id string, text string")
    got = lexical_search.rank_documents(frame, asked, query_bytes=2000)
    assert Counter(map(tuple, got.collect())) == ranked(docs[:50], items, 20)
    assert lexical_search.rank_documents(frame.limit(0), asked).collect() == []
    assert lexical_search.rank_documents(frame, asked.limit(0)).collect() == []
