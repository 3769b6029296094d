"""Spelling variants against comparing all words, on words made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from kinword.llm import word_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def variants(texts, letters=7, least=2, ratio=10):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    n = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= letters)
    n = {w: c for w, c in n.items() if c >= least}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in n}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[word] = best if best and n[best] >= ratio * n[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(13)
    parts = ["ing", "tion", "an", "th", "é", "ÿß", "a", "aa", "ing", "er"]
    words = ["".join(rnd.choices(parts, k=rnd.choice([3, 4, 5]))) for _ in range(120)]
    words += ["x" * 30 + "y" * 33, "x" * 30 + "y" * 34, "x" * 30 + "y" * 35, "q" * 7, "q" * 8, "q" * 200, "q" * 201, "ab" * 90 + "c", "ab" * 90 + "d", "xyabababab", "yxabababab"]
    for word in words[:]:
        for _ in range(4):
            at = rnd.randrange(len(word))
            words.append(word[:at] + rnd.choice(["", "a", word[at] + "n", "É"]) + word[at + 1 :])
    weights = [rnd.choice([1, 1, 10, 150, 2000]) for _ in words]
    made = [rnd.choice([" ", ", ", "\n", "9"]).join(rnd.choices(words, weights, k=400)) for _ in range(60)]
    return [*made, made[0], None, "", "×÷×÷×÷× ×÷×÷×÷×", made[1].upper(), "Ą" + "qqqqqqqq", "a" * 100_000 + " " + "a" * 100_000, "marmalade " * 900 + "marmalad " * 50 + "marmald " * 3]


@pytest.mark.parametrize("frequent", [1000, 30])
def test_equals_comparing_all_words(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(word_variants.frequent_grams, "__defaults__", (frequent,))
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    got = word_variants.group_variants(docs.repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    want = variants(texts)
    assert len(rows) == len(want) > 100 and set(rows) == want
    assert any(form and form != root for _, form, root, *_ in want)


def test_other_limits_and_empty_tables(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts[:20]], "text string").selectExpr("0 AS doc_id", "text")
    got = word_variants.group_variants(docs, least_letters=9, least_count=1, ratio=2).collect()
    assert {tuple(r) for r in got} == variants(texts[:20], 9, 1, 2)
    assert word_variants.group_variants(docs.limit(0)).collect() == []


def test_dictionary_makes_grams_longer():
    letters = next(word_variants._by_length(["thanks"]))[1]
    code = {2: word_variants._grams(letters)[0][0], 3: word_variants._grams(letters)[1][0]}
    known = np.sort(np.array([code[2][1], code[2][2], code[3][1]]))
    _, size, _ = word_variants.decompose(letters, {"gram": known, "n": np.array([5, 5, 5])})
    assert size[0].tolist() == [2, 4, 3, 2, 2, 2, 2]
