"""Finding personal data in documents by votes of several labelers.

Regular expressions find spans that are certain to be reported, and looser ones find
candidates such as card numbers with a typing mistake. Every span is judged by six
labelers that look at its form, known prefixes and hosts, and the text
around it; each votes for or against personal data or abstains. No labeler is right
all the time, and no text is labelled by hand. Expectation-maximisation estimates how
reliable each labeler is from how often they agree over the whole collection. The
resulting probabilities train a classifier of spans, which looks at the text itself and
decides which candidates are reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.llm.text import documents_of, map_batches
from kinword.session import write_out
from kinword.sources.tables import read_table, with_parallelism

KINDS = ("email", "ip", "card", "phone", "secret")
#: Spans that the classifier is trained on at most, drawn by their hashes.
TRAINING_SPANS = 20_000
#: Candidates are reported from this probability on. It is high, as most numbers that
#: look like a card number but fail its checksum are something else.
REPORTED = 0.9

# Matches that are reported if their numbers are in range.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looser ones, which are only candidates.
_CANDIDATES = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63}){1,8}"),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"),
    "phone": re.compile(r"(?<![0-9+(.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[.-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9.-])"),
    "secret": re.compile(r"(?i:token|secret|api_?key|password|passwd) ?[=:] ?[\"']?([A-Za-z0-9+/_-]{16,200})(?![A-Za-z0-9+/_-])"),
}

# Known starts of card numbers, country codes and top-level domains.
_ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "35", "36", "38", "60", "62", "64", "65")
_COUNTRIES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49", "52", "54", "55", "61", "81", "82", "86", "90", "91")
_DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "nl", "eu", "ch", "at", "us", "ca"}
_CUES = {
    "email": r"mail|contact|write|address|reach",
    "ip": r"\bip\b|host|server|login|address|from",
    "card": r"card|visa|master|credit|debit|pay|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|fax|contact|\btf\b",
    "secret": r"token|secret|key|password",
}
_CUES = {kind: re.compile(cue, re.I) for kind, cue in _CUES.items()}
_DENIALS = re.compile(r"version|release|isbn|issn|order|invoice|article|page|chapter|figure|[$€£%=]\s*\Z", re.I)
#: Characters of context that labelers read, on each side.
CONTEXT = 40

LABELERS = ("checked", "usual_size", "known_start", "cues", "stands_alone", "in_company")
WEIGHTS = 1 << 12


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from each ``@`` outwards."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        # Most names are short; a longer look back is only taken if all of it fits.
        reach = 64
        while (local := _LOCAL_END.search(text[max(done, at - reach) : at])) and len(local[0]) == reach and at - reach > done:
            reach *= 4
        domain = local and _DOMAIN.match(text, at + 1)
        if domain:
            yield at - len(local[0]), domain.end()
            done = at = domain.end()
        else:
            at += 1


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all spans that are reported in any case."""
    found = [("email", a, b) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _NUMBER.finditer(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidate_spans(text: str, certain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Further spans that may be personal data; none overlaps another span."""
    found = [("card", *m.span()) for m in _NUMBER.finditer(text) if m.end() - m.start() >= 12 and 12 <= len(_digits(m[0])) <= 19]
    for kind, pattern in _CANDIDATES.items():
        if kind != "email" or "at)" in text or "at]" in text:
            found += [(kind, *m.span(1 if kind == "secret" else 0)) for m in pattern.finditer(text)]
    kept, taken, done = [], iter([*certain, ("", len(text) + 1, len(text) + 1)]), 0
    ahead = next(taken)
    for span in sorted(found, key=lambda s: (s[1], -s[2])):
        while ahead[1] < span[2]:
            done = max(done, ahead[2])
            ahead = next(taken)
        if span[1] >= done:
            kept.append(span)
            done = span[2]
    return kept


def votes(text: str, kind: str, start: int, end: int, certain: bool, company: bool) -> list[int]:
    """What every labeler says: 1 for personal data, -1 against it, 0 nothing."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + 1]
    digits = _digits(span)
    checked, usual, known = int(certain), 0, 0
    if kind == "card":
        checked = 1 if certain else -1
        usual = 1 if len(digits) in (15, 16) else -1
        known = 1 if digits.startswith(_ISSUERS) else -1
    elif kind == "phone":
        usual = 1 if 10 <= len(digits) <= 13 else -1
        known = 1 if span[0] == "(" or span[0] == "0" or span[0] == "+" and digits.startswith(_COUNTRIES) else 0
    elif kind == "email":
        usual = 1 if len(span) <= 64 else -1
        known = 1 if re.split(r"[^A-Za-z0-9-]+", span)[-1].lower() in _DOMAINS else 0
    elif kind == "ip":
        known = -1 if span.startswith(("0.", "10.", "127.", "192.168.", "255.")) else 1
    else:
        checked = 1 if digits and len(digits) < len(span) else -1
        usual = 1 if len(span) >= 32 else 0
    cue = 1 if _CUES[kind].search(before) else -1 if _DENIALS.search(before) else 0
    glued = before[-1:].isalnum() or after.isalnum() or after == "-"
    return [checked, usual, known, cue, -1 if glued else 1, int(company)]


def describe(text: str, kind: str, start: int, end: int) -> list[int]:
    """Numbers of the classifier's features: form of the span, and its surroundings."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + 1]
    shape = re.sub("[0-9]", "9", re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", span[:80])))
    words = before.lower().split()
    checked = kind == "card" and passes_luhn(_digits(span))
    cued = bool(_CUES[kind].search(before))
    said = [shape, f"checked {checked}", f"cued {cued}", f"size {len(span)}", f"start {span[:1]}", f"sides {before[-1:].isalnum()} {after.isalnum()}", f"word {words[-1] if words else ''}", ""]
    return [crc32(f"{kind} {i} {s}".encode()) % WEIGHTS for i, s in enumerate(said)]


_SPAN = "struct<kind:string, start:bigint, end:bigint, certain:boolean, votes:array<int>, features:array<int>>"
_SPAN_ARROW = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("certain", pa.bool_()),
        ("votes", pa.list_(pa.int32())),
        ("features", pa.list_(pa.int32())),
    ]
)


def label_text(text: str) -> list[dict]:
    """All spans of a text, certain or not, with votes and features."""
    certain = certain_spans(text)
    spans = sorted([(*s, True) for s in certain] + [(*s, False) for s in candidate_spans(text, certain)], key=lambda s: (s[1], KINDS.index(s[0])))
    rows = []
    for i, (kind, start, end, sure) in enumerate(spans):
        company = i > 0 and start - spans[i - 1][2] < 5 * CONTEXT or i + 1 < len(spans) and spans[i + 1][1] - end < 5 * CONTEXT
        said = votes(text, kind, start, end, sure, company)
        rows.append({"kind": kind, "start": start, "end": end, "certain": sure, "votes": said, "features": describe(text, kind, start, end)})
    return rows


def estimate(said: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over the vote patterns of one kind.

    Returns for each pattern the probability of personal data, and for each labeler how
    often it votes for it where it is (first row) and where it is not. All
    labelers start out as right four times in five, which weighs a twentieth of the data,
    so that a majority of weak ones cannot turn the meaning round.
    """
    truth = 1 / (1 + np.exp(-said.sum(1, dtype=float)))
    trust = 1 + counts.sum() / 20
    spoke, yes = said != 0, said > 0
    for _ in range(rounds):
        share = np.clip((counts @ truth + 1) / (counts.sum() + 2), 0.01, 0.99)
        rates = []
        for weight, start in ((counts * truth, 0.8), (counts * (1 - truth), 0.2)):
            rates.append((weight @ yes + trust * start) / (weight @ spoke + trust))
        true, false = rates
        odds = np.where(yes, np.log(true / false), np.where(spoke, np.log((1 - true) / (1 - false)), 0))
        truth = 1 / (1 + np.exp(-(np.log(share / (1 - share)) + odds.sum(1))))
    return truth, np.array(rates)


@dataclass
class SpanClassifier:
    """Logistic regression over the features of a span."""

    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, truth: np.ndarray, rounds: int = 300) -> SpanClassifier:
        weights, seen = np.zeros(WEIGHTS), np.full(WEIGHTS, 1e-6)
        for _ in range(rounds if len(features) else 0):
            slope = cls(weights).score(features) - truth
            down = np.bincount(features.ravel(), np.repeat(slope, features.shape[1]), WEIGHTS) / len(features) + 1e-5 * weights
            seen += down**2
            weights = weights - 0.2 * down / np.sqrt(seen)
        return cls(weights)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.weights[features].sum(1)))


def train(spans: DataFrame, most: int = TRAINING_SPANS) -> SpanClassifier:
    """Fit a classifier to labelled spans (``doc_id`` and the fields of a span).

    The votes of all spans are counted; there are at most 729 patterns for each kind.
    """
    patterns = spans.groupBy("kind", "votes").count().orderBy("kind", "votes").collect()
    truth = {}
    for kind in KINDS:
        mine = [r for r in patterns if r["kind"] == kind]
        if mine:
            likely, _ = estimate(np.array([r["votes"] for r in mine]), np.array([r["count"] for r in mine], float))
            truth |= {(kind, tuple(r["votes"])): p for r, p in zip(mine, likely)}
    # A part of all hashes holds nearly as many spans as are wanted, without sorting them.
    share = min(1.0, 0.95 * most / max(1, sum(r["count"] for r in patterns)))
    drawn = F.pmod(F.xxhash64("doc_id", "start", "kind"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = sorted(spans.where(drawn).select("kind", "votes", "features").limit(most).collect())
    features = np.array([r["features"] for r in sample], np.int64)
    return SpanClassifier.fit(features, np.array([truth[r["kind"], tuple(r["votes"])] for r in sample]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: personal data in every row of ``docs`` (``doc_id, text``).

    A span has a ``kind``, a ``start`` and ``end`` in characters (end exclusive), and
    tells if it was ``certain`` from its form alone. Spans go by start, then kind.
    Certain e-mail and IP addresses, card and phone numbers may overlap those of another
    kind; spans that the classifier adds overlap nothing. Null and empty texts
    have no spans. Repeated rows are each answered.
    """

    def label(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        spans = [label_text(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN_ARROW))], ["doc_id", "spans"])

    labelled = write_out(map_batches(documents_of(docs), label, f"doc_id bigint, spans array<{_SPAN}>"), "labelled-spans")
    classifier = docs.sparkSession.sparkContext.broadcast(train(labelled.select("doc_id", F.explode("spans").alias("s")).select("doc_id", "s.*")))

    def decide(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        kept = []
        for spans in batch.column("spans").to_pylist():
            open_spans = [s for s in spans if not s["certain"]]
            if open_spans:
                likely = classifier.value.score(np.array([s["features"] for s in open_spans]))
                refused = {id(s) for s, p in zip(open_spans, likely) if p < REPORTED}
                spans = [s for s in spans if id(s) not in refused]
            kept.append([{k: s[k] for k in ("kind", "start", "end", "certain")} for s in spans])
        reported = pa.list_(pa.struct(list(_SPAN_ARROW)[:4]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, reported)], ["doc_id", "spans"])

    return map_batches(labelled, decide, "doc_id bigint, spans array<struct<kind:string, start:bigint, end:bigint, certain:boolean>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, counted and listed."""
    found = find_personal_data(with_parallelism(read_table(spark, folder, "documents")))
    certain = F.filter("spans", lambda s: s["certain"])
    counts = [F.size(_of_kind(certain, kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
