"""Likely misspellings against a comparison of all pairs of words."""

import random
import unicodedata

from kinword.operators.spelling import corrections
from kinword.plans import words as plans


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def by_all_pairs(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 4 and all(unicodedata.category(c)[0] in "LM" for c in w)}
    out = set()
    for word, n in words.items():
        found = []
        for other, m in words.items():
            if m < 10 * n or abs(len(word) - len(other)) > 2:
                continue
            distance = edits(word, other)
            if distance == 1 or distance == 2 and min(len(word), len(other)) >= 8:
                found.append((distance, -m, other.encode()))
        if found:
            distance, m, other = min(found)
            out.add((word, n, other.decode(), -m, distance))
    return out


def changed(word, times, rnd, letters):
    for _ in range(times):
        at = rnd.randrange(len(word) + 1)
        word = word[:at] + rnd.choice(["", rnd.choice(letters)]) + word[at + rnd.randrange(2) :]
    return word


def test_every_correction_is_found(spark):
    """Made-up words of all lengths, in which characters were changed."""
    rnd = random.Random(5)
    letters = "abcé́ß中𐐨"
    counts = {"": 5, "abc": 900, "ab1cd": 900, "a-bcd": 3, "abcd\n": 4}
    for _ in range(250):
        length = rnd.choice([3, 4, 5, 7, 8, 9, 17, 18, 19, 20, 21, 22, 23, 24, 60])
        word = "".join(rnd.choices(letters, k=length))
        counts[word] = rnd.choice([9, 10, 100, 1000])
        for _ in range(4):
            counts.setdefault(changed(word, rnd.randint(1, 3), rnd, letters), rnd.choice([1, 1, 2, 10, 99]))
    rows = [*counts.items(), (None, 7)]
    want = by_all_pairs(counts)
    assert {len(w) for w, *_ in want} >= {4, 8, 18, 20, 22, 60} and {d for *_, d in want} == {1, 2}
    got = [tuple(r) for r in corrections(spark.createDataFrame(rows, "word string, count bigint")).collect()]
    assert len(got) == len(want) and set(got) == want


def test_a_very_long_word(spark):
    word = "abcdefghij" * 2000
    rows = [(word, 50), (word[:900] + "x" + word[901:-1], 2)]
    got = corrections(spark.createDataFrame(rows, "word string, count bigint")).collect()
    assert [(r["count"], r.correction_count, r.distance) for r in got] == [(2, 50, 2)]


def test_no_words(spark):
    assert corrections(spark.createDataFrame([], "word string, count bigint")).collect() == []


def test_on_the_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = {r["word"]: r["count"] for r in plans.word_count_normalized(spark, folder).collect()}
    assert {tuple(r) for r in plans.spelling_variants(spark, folder).collect()} == by_all_pairs(counts)
