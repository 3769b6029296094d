"""Byte strings and word passages that repeat, against plain dictionaries."""

import hashlib
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from kinword.llm import induced_sort, repeats, substring_dedup, suffix_dedup
from kinword.llm.segments import find_segments

NO_ID = repeats.NO_ID


def cut_bytes(rows, size=suffix_dedup.REPEAT_BYTES):
    """``{(doc_id, text): kept bytes}`` by remembering where each string starts first."""
    rows = [(NO_ID if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in rows:
        for p in range(len(text) - size + 1):
            first[text[p : p + size]] = min((i, p), first.get(text[p : p + size], (i, p)))
    out = {}
    for i, text in rows:
        gone = set()
        for p in range(len(text) - size + 1):
            if first[text[p : p + size]] < (i, p):
                gone.update(range(p, p + size))
        out[i, text] = bytes(b for p, b in enumerate(text) if p not in gone)
    return out


def cut_words(rows, size=substring_dedup.REPEAT_WORDS):
    rows = [(NO_ID if i is None else i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in rows:
        for p in range(len(words) - size + 1):
            key = tuple(words[p : p + size])
            first[key] = min(i, first.get(key, i))
    out = {}
    for i, words in rows:
        gone = set()
        for p in range(len(words) - size + 1):
            if first[tuple(words[p : p + size])] < i:
                gone.update(range(p, p + size))
        out[i, b" ".join(words)] = b" ".join(w for p, w in enumerate(words) if p not in gone)
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, shared passages, runs of one letter."""
    rnd = random.Random(11)
    word = lambda: "".join(rnd.choice("aeioustrné") for _ in range(rnd.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(40) for _ in range(3)]
    out = [(None, shared[0]), (None, None), (-5, ""), (3, "x" * 450), (4, "y" + "x" * 200 + "z"), (5, "a b " * 90)]
    for i in range(10, 90):
        kind = rnd.random()
        if kind < 0.3:
            new = out[rnd.randrange(len(out))][1] or ""
            at = rnd.randrange(len(new) + 1)
            new = new[:at] + rnd.choice(["", "?", " new "]) + new[at + rnd.randrange(3) :]
        else:
            new = " ".join(rnd.choice([text(30), rnd.choice(shared), rnd.choice(shared)[7:-20]]) for _ in range(3))
        out.append((i, new))
    rnd.shuffle(out)
    return out + [out[0]]


def test_repeated_bytes(spark, rows):
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id bigint, text string, kept string")
    got = suffix_dedup.cut_repeated_bytes(docs).collect()
    assert len(got) == len(rows)
    want = cut_bytes(rows)
    for r in got:
        text = (r.text or "").encode()
        assert bytes(r.kept) == want[NO_ID if r.doc_id is None else r.doc_id, text]
        assert len(text) - len(r.kept) == sum(s.end - s.start for s in r.removed)


def test_repeated_passages(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = substring_dedup.cut_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    want = cut_words(rows)
    for r in got:
        words = (r.text or "").encode().split()
        assert r.kept.encode() == want[NO_ID if r.doc_id is None else r.doc_id, b" ".join(words)]
        assert r.n_words == len(words)


@pytest.mark.parametrize("operator,split,cut", [(suffix_dedup, bytes, cut_bytes), (substring_dedup, bytes.split, cut_words)])
def test_crowded_anchors_are_shared_out(spark, rows, operator, split, cut):
    """Many texts share passages, each with other text around them."""
    tokens, rows = operator._TOKENS, rows[:-1]
    limit, compare = 10 * tokens.window, operator._TOKENS.compare

    def bounded(text, *rest):
        assert len(text) <= limit
        return compare(text, *rest)

    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = repeats.with_repeats(docs, replace(tokens, compare=bounded), shard_tokens=limit).collect()
    assert len(got) == len(rows)
    want = cut(rows)
    for r in got:
        text = (r.text or "").encode()
        runs = [np.array(v or [], np.int64) for v in (r._kept, r._repeated)]
        gone = repeats.repeated_tokens(*runs, len(split(text)), tokens.window)
        left = [t for t, g in zip(split(text), gone) if not g]
        key = text if split is bytes else b" ".join(split(text))
        assert (bytes(left) if split is bytes else b" ".join(left)) == want[NO_ID if r.doc_id is None else r.doc_id, key]


def test_small_groups_and_shards_change_nothing(rows, monkeypatch):
    """Every limit on memory at its smallest, without Spark."""
    monkeypatch.setattr(repeats, "GROUP_TOKENS", 60)
    texts = [(t or "").encode() for _, t in rows]
    codes = [suffix_dedup._TOKENS.codes(t) for t in texts]
    ends = np.cumsum([len(c) for c in codes])
    found = find_segments(np.concatenate(codes), ends, 100, 32)
    assert found.windows.sum() == sum(max(0, len(t) - 99) for t in texts)


@pytest.mark.parametrize("within", [True, False])
@pytest.mark.parametrize("size", [1, 2, 7, 500])
def test_copies_of_a_segment_need_no_memory(within, size):
    """However the sorted segments are cut into batches, the same ones stay."""
    rnd = np.random.default_rng(size)
    low = np.int64(1) << 48
    rows = np.unique(rnd.integers(0, [3, 4, 4, 6], (400, 4)), axis=0)
    anchor, content, document, run = rows[:, 0].astype(np.int32), (rows[:, 1] // 2 * low + rows[:, 1]), rows[:, 2], rows[:, 3]
    table = pa.table({"anchor": anchor, "content": content, "document": document, "run": run})
    kept, is_open = set(), {}
    for batch in repeats._settle(iter(table.to_batches(size)), within):
        for d, r, a, o in zip(*(c.to_pylist() for c in batch.columns)):
            kept.add((a, d, r))
            is_open[a] = is_open.get(a, False) or o
    want, contents = {}, {}
    for a, c, d, r in zip(anchor.tolist(), content.tolist(), document.tolist(), run.tolist()):
        want.setdefault((a, c), []).append((d, r))
        # Anchors that only differ in their lower bits are different anchors.
        contents.setdefault(a << 16 | c >> 48, set()).add(c)
    first = {k: [min(v)] if within else [x for x in v if x[0] == min(v)[0]] for k, v in want.items()}
    assert kept == {(a << 16 | c >> 48, *x) for (a, c), rows in first.items() for x in rows}
    assert all(is_open[a] for a, found in contents.items() if len(found) > 1)


def test_a_passage_in_every_text(spark):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcdefgh", k=6))
    notice = " ".join(word() for _ in range(40))
    rows = [(i, f"{' '.join(word() for _ in range(5))} {notice} {word()}") for i in range(300)]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], "doc_id bigint, text string, open string, _kept string, _document string")
    for operator, cut in ((suffix_dedup.cut_repeated_bytes, cut_bytes), (substring_dedup.cut_repeated_passages, cut_words)):
        got = operator(docs.repartition(5)).collect()
        want = cut(rows)
        assert {(r.doc_id, r.text.encode()): r.kept.encode() if isinstance(r.kept, str) else bytes(r.kept) for r in got} == want
        assert {(r.open, r._kept, r._document) for r in got} == {("x", "y", "z")}


def test_whole_characters_stay(spark):
    shared = "é" * 50
    docs = spark.createDataFrame([(1, "a" + shared), (2, "b" + shared + "é")], "doc_id bigint, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in suffix_dedup.cut_repeated_bytes(docs, characters=True).collect()}
    assert got == {1: "a" + shared, 2: "b"}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert suffix_dedup.cut_repeated_bytes(docs).collect() == []
    assert substring_dedup.cut_repeated_passages(docs).collect() == []


@pytest.mark.parametrize("memory,step", [(1 << 20, 1 << 20), (0, 1), (100, 3)])
def test_induced_order_and_common_prefixes(monkeypatch, memory, step):
    monkeypatch.setattr(induced_sort, "STEP", step)
    rnd = random.Random(memory + step)
    for _ in range(150):
        text = bytes(rnd.choice(rnd.choice([b"\0", b"ab", b"\0abc"])) for _ in range(rnd.randint(1, 50)))
        text = text[:9] * rnd.randint(0, 5) + text
        depth = rnd.choice([4, 9, 100])
        pieces = list(induced_sort.sorted_suffixes(np.frombuffer(text, np.uint8), depth, memory))
        order, common = (np.concatenate(c).tolist() for c in zip(*pieces))
        start = [text[i : i + depth] for i in order]
        assert sorted(order) == list(range(len(text)))
        assert start == sorted(start, reverse=True)
        for a, b, shared in zip(start, start[1:], common[1:]):
            assert shared == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_subtrees_are_split_by_growing_prefixes():
    rnd = np.random.default_rng(2)
    words = rnd.integers(0, 3, 3000).astype(np.uint64)
    suffixes = np.arange(len(words) - 5)
    groups = list(substring_dedup.prefix_groups(words, suffixes, 5, size=40))
    assert sorted(np.concatenate(groups).tolist()) == suffixes.tolist()
    owner = {}
    for number, group in enumerate(groups):
        paths = {tuple(words[s : s + 5]) for s in group}
        assert len(group) <= 40 or len(paths) == 1
        for path in paths:
            assert owner.setdefault(path, number) == number


def test_table_query_gives_digests(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = cut_bytes(rows)
    got = {r.doc_id: r for r in suffix_dedup.repeated_bytes(spark, folder).collect()}
    for i, text in rows:
        kept = want[i, text.encode()]
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert got[i].n_bytes == len(text.encode()) == got[i].n_removed + len(kept)


def test_subtrees_give_all_maximal_repeats():
    """Every stretch of a text that occurs twice and that no word before or after extends."""
    rng = np.random.default_rng(3)
    for _ in range(60):
        words = rng.integers(1, 4, rng.integers(2, 60)).astype(np.uint64)
        text, n = words.tolist(), len(words)
        order, common = substring_dedup.suffix_subtree(words, np.arange(n), n - np.arange(n), room=16)
        assert order.tolist() == sorted(range(n), key=lambda i: text[i:])
        turns = np.append(True, (words[order - 1][1:] != words[order - 1][:-1]) | (order[1:] == 0) | (order[:-1] == 0))
        found = set()
        for depth, below, begins in substring_dedup.maximal_repeats(common, turns, 2):
            found |= {(depth, frozenset(leaves.tolist())) for leaves in np.split(order[below], begins[1:])}
        places = {}
        for a in range(n):
            for b in range(a + 2, n + 1):
                places.setdefault(tuple(text[a:b]), []).append(a)
        sides = lambda p, at: {text[i] if 0 <= i < n else ("end", i) for i in (a + at for a in p)}
        want = {(len(w), frozenset(p)) for w, p in places.items() if len(sides(p, -1)) > 1 and len(sides(p, len(w))) > 1}
        assert found == want


def test_passages_are_repeats_of_an_earlier_document():
    """Pieces of random documents, some ending inside a repeat."""
    rng = np.random.default_rng(5)
    for _ in range(100):
        windows, size = rng.integers(1, 12, rng.integers(1, 12)), int(rng.integers(2, 6))
        ends = np.cumsum(windows + size - 1)
        words = rng.integers(1, 4, ends[-1]).astype(np.uint64)
        documents = rng.integers(0, 5, len(windows))
        every = [
            (tuple(words[end - count - size + 1 + i :][:size].tolist()), document)
            for end, count, document in zip(ends, windows, documents)
            for i in range(count)
        ]
        first = {}
        for passage, document in every:
            first[passage] = min(document, first.get(passage, document))
        got = substring_dedup.repeated_passages(words, ends, windows, documents, np.zeros(len(windows), np.int64), size)
        assert got.tolist() == [document > first[passage] for passage, document in every]
