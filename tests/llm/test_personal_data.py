"""Personal data: certain spans against the plain patterns, and what labelers agree on.

All names, numbers and addresses are made up for the tests.
"""

import random
import re

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from kinword.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_certain_spans_equal_the_plain_patterns():
    rnd = random.Random(11)
    pieces = ["@", "a@b.c", ".", "-", "+", "1", "255", "256", "0007", " ", "(", ")", "é", "x%", "4111111111111111", "+1 (555) 010-9999", "1.2.3.4", "mail", "٣"]
    for _ in range(20_000):
        text = "".join(rnd.choices(pieces, k=rnd.randrange(12)))
        assert personal_data.certain_spans(text) == expected(text), text


@pytest.mark.parametrize("text", ["a" * 300 + "@x.y", "b.c@d.e@f.g" * 50, "a" * 64 + "@x.y", "@@x.y", "é" + "a" * 63 + "@x.y"])
def test_long_names(text):
    assert personal_data.certain_spans(text) == expected(text)


@pytest.mark.parametrize("part", ["1", "a", "+", "@", "a@", "1.", "+1 ", "(at)", "token=", "0:", "a.", "12 "])
def test_long_texts_take_linear_time(part):
    personal_data.label_text(part * (400_000 // len(part)))


def test_estimated_reliability():
    rnd = np.random.default_rng(3)
    right = np.array([0.95, 0.9, 0.85, 0.8, 0.55, 0.5])
    truth = rnd.random(20_000) < 0.6
    said = np.where(rnd.random((20_000, 6)) < right, 1, -1) * np.where(truth, 1, -1)[:, None]
    said[rnd.random(said.shape) < 0.3] = 0
    patterns, of, counts = np.unique(said, axis=0, return_inverse=True, return_counts=True)
    likely, rates = personal_data.estimate(patterns, counts)
    # The best that anyone can do who knows how reliable each labeler is.
    best = said @ np.log(right / (1 - right)) + np.log(0.6 / 0.4) > 0
    assert ((likely[of] > 0.5) == truth).mean() > (best == truth).mean() - 0.005 > 0.9
    assert rates[0][0] > 0.85 > 0.65 > rates[0][5]


def test_votes_decide_on_candidates(spark):
    rnd = random.Random(2)
    number = lambda n: "".join(rnd.choices("0123456789", k=n))
    rows = []
    for i in range(400):
        rows.append((i, f"Pay by card 4{number(15)} or call +1 555 {number(3)} {number(4)}."))
        rows.append((1000 + i, f"Order {number(4)}-{number(3)}-{number(5)}x and version {number(13)}a of the page"))
    rows += [rows[0], (None, rows[0][1]), (2000, None), (2001, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, spans int")
    got = personal_data.find_personal_data(docs.repartition(3)).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in rows)
    texts = dict(rows)
    for row in got:
        text = texts[row.doc_id] or ""
        assert [(s.kind, s.start, s.end) for s in row.spans if s.certain] == expected(text)
        extra = [text[s.start : s.end] for s in row.spans if not s.certain]
        card = re.search("4[0-9]{15}", text)
        assert extra == ([card[0]] if card and "Pay" in text and not luhn(card[0]) else []), text
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []


def test_columns_of_the_document_report(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = personal_data.document_personal_data(spark, folder).collect()
    assert len(got) == len(texts)
    for row in got:
        base = expected(texts[row.doc_id])
        n = Counter(kind for kind, _, _ in base)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (n["email"], n["ip"], n["card"], n["phone"])
        listed = [f"{kind}:{start}:{end}" for kind, start, end in base]
        assert row.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",") if row.spans else [])
