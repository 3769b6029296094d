"""Near-duplicate texts and embeddings, against all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from kinword.llm import embedding_dedup, simhash


def plain_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(linked):
    """Number of the first member of every row's component."""
    label = np.arange(len(linked))
    while True:
        new = np.array([label[row].min() for row in linked])
        if (new == label).all():
            return label
        label = new


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "A b c\x1cd\x0be f É é", "w " * 500, "the cat sat on the mat " * 3])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(str(i * i % 97) for i in range(300))
    monkeypatch.setattr(simhash, "CHUNK_WORDS", 7)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_groups_of_texts(spark):
    rnd = random.Random(4)
    base = [" ".join(rnd.choice("the of cat dog runs sees blue".split()) + str(rnd.randrange(60)) for _ in range(200)) for _ in range(12)]
    rows = [(None, base[0]), (None, None), (900, ""), (-3, " ")]
    for i in range(150):
        words = rnd.choice(base).split()
        for _ in range(rnd.randrange(3)):
            words[rnd.randrange(len(words))] = "edited"
        rows.append((i, " ".join(words)))
    rows += rows[-2:]
    found = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    label = components(np.bitwise_count(found[:, None] ^ found) <= 3)
    name = {c: min((i for (i, _), d in zip(rows, label) if d == c and i is not None), default=None) for c in set(label)}
    want = Counter((i, name[c]) for (i, _), c in zip(rows, label))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == want
    assert 1 < len(set(label)) < len(set(rows))
    left = simhash.drop_near_duplicates(docs).collect()
    assert {r.doc_id for r in left} == {None, *(n for n in name.values() if n is not None)}


@pytest.mark.parametrize("size", [4, 4096])
def test_links_of_crowded_fingerprints(monkeypatch, size):
    monkeypatch.setattr(simhash, "GROUP_SIZE", size)
    rnd = np.random.default_rng(size)
    flips = rnd.integers(0, 40, (500, 4))
    found = np.unique(np.bitwise_xor.reduce(np.uint64(1) << flips.astype(np.uint64), 1))
    free = (1 << 40) - 1
    label = components(np.bitwise_count(found[:, None] ^ found) <= 2)
    root = {int(f): int(f) for f in found}

    def top(f):
        while root[f] != f:
            f = root[f]
        return f

    for reached, one in simhash._split_and_link(found, free, 2):
        for other in reached:
            assert int(other) != int(one)
            root[top(int(other))] = top(int(one))
    assert len({top(int(f)) for f in found}) == len(set(label))


def test_no_texts(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_more_bits_than_the_groups_allow(spark):
    with pytest.raises(ValueError, match="most_bits"):
        simhash.near_duplicate_groups(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), most_bits=4)


def test_nearest_lattice_points():
    x = np.random.default_rng(8).normal(0, 2, (200, 8))
    found = embedding_dedup.nearest_e8(x) / 2
    whole = (found == np.rint(found)).all(1)
    assert (whole | (found % 1 == 0.5).all(1)).all()
    assert (found.sum(1) % 2 == 0).all()
    # No point of the lattice is further away than 1, its covering radius.
    assert ((x - found) ** 2).sum(1).max() <= 1 + 1e-9
    # None of the 240 neighbours is nearer.
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)]
    halves = [h for h in np.array(np.meshgrid(*[[0.5, -0.5]] * 8)).reshape(8, -1).T if h.sum() % 2 == 0]
    assert len(pairs) + len(halves) == 240
    for step in [*pairs, *halves]:
        assert (((x - found) ** 2).sum(1) <= ((x - found - step) ** 2).sum(1) + 1e-9).all()


def test_embedding_links(spark):
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(40, 64))
    vectors = [(c + rnd.normal(size=64) * s).tolist() for c in centres for s in rnd.uniform(0, 0.25, 12)]
    vectors += [vectors[0], (3 * np.array(vectors[1])).tolist(), [1e300] + [0.0] * 63]
    rows = [(1000 - i, v) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [float("inf")] * 64, [None] + [1.0] * 63, [1.0, 2.0]]
    table = spark.createDataFrame([*rows, *((i, v) for i, v in enumerate(odd))], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.embedding_links(table).collect()}
    assert len(got) == len(rows) + len(odd)
    for i in range(len(odd)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    x = np.array(vectors) / np.abs(vectors).max(1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= embedding_dedup.LEAST_COSINE).sum(1) - 1
    found = np.array([got[i].n_links for i, _ in rows])
    assert (found <= links).all()
    assert found.sum() >= 0.9 * links.sum() > 1000
    assert all(r.kept == (r.vec_id == r.component_id) and r.component_id <= r.vec_id for r in got.values())


def test_crowded_cells_are_split_without_losing_links(spark):
    rnd = np.random.default_rng(2)
    vectors = [(np.ones(16) + rnd.normal(size=16) * s).tolist() for s in rnd.uniform(0, 0.4, 300)]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    whole, split = (sorted(map(tuple, embedding_dedup.embedding_links(table, cell_rows=n).collect())) for n in (1000, 20))
    assert split == whole
    assert sum(n for _, n, _, _ in whole) > 10_000


def test_other_lengths_take_no_links(spark):
    """Vectors of 64 and of 65 numbers share many cell numbers."""
    rnd = np.random.default_rng(3)
    tables = []
    for size in (64, 65):
        centres = rnd.normal(size=(60, size))
        vectors = [(c + rnd.normal(size=size) * s).tolist() for c in centres for s in rnd.uniform(0, 0.25, 8)]
        tables.append(spark.createDataFrame([(1000 * size + i, v) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>"))
    alone = [r for table in tables for r in map(tuple, embedding_dedup.embedding_links(table).collect())]
    together = embedding_dedup.embedding_links(tables[0].union(tables[1])).collect()
    assert sorted(map(tuple, together)) == sorted(alone)


def test_no_embeddings(spark):
    assert embedding_dedup.embedding_links(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []
