"""A text quality classifier: a factorisation machine trained on labelled rows.

A text is described by its distinct words, hashed into a fixed number of
features, and by statistics of its structure and size, each cut into bins.
The machine gives every feature a weight and a short vector; the score adds up
the weights and all pairwise interactions ``<v_i, v_j> x_i x_j``. These cost
linear time, as their sum is half of ``(sum v_i x_i)^2 - sum (v_i x_i)^2``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kinword.llm.text import documents_of, map_batches, text_bytes
from kinword.sources.tables import read_table, with_parallelism

#: Labelled texts that training takes at most (those with the smallest hashes).
TRAINING_ROWS = 8_000
#: Features of those texts that training takes at most. Average texts need a tenth of it;
#: of book-length ones, fewer rows are used.
TRAINING_BYTES = 200_000_000
#: A text is good from this score on.
GOOD_SCORE = 0.3
#: One label in this many is held out of training.
HOLD_OUT = 5

WORD_FEATURES = 1 << 14
BINS = 12
FACTORS = 6
_UPPER, _DIGITS, _SPACE = bytes(range(65, 91)), b"0123456789", b" \t\n\r\x0b\x0c"
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
STATISTICS = (
    "log_bytes",
    "log_words",
    "word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "words_ending_in_symbols",
    "lone_symbol_words",
    "distinct_word_share",
    "commonest_word_share",
    "words_per_line",
    "repeated_line_share",
)
FEATURES = WORD_FEATURES + len(STATISTICS) * BINS


def statistics(text: bytes, words: list[bytes], distinct: dict[bytes, int]) -> list[float]:
    """Structure of a text, every value between 0 and 1."""
    size, n = len(text) or 1, len(words) or 1
    without = lambda drop: size - len(text.translate(None, drop))
    letters, upper, digits = without(_LETTERS), without(_UPPER), without(_DIGITS)
    symbols = len(text.translate(None, _LETTERS + _DIGITS + _SPACE))
    lines = [line for line in text.split(b"\n") if line.strip()]
    marked = lone = 0
    for word, count in distinct.items():
        if not (word[-1:].isalnum() or word[-1] >= 128 or word[-1:] in b".,;:?)\"'"):
            if len(word) == 1:
                lone += count
            else:
                marked += count
    return [
        np.log1p(len(text)) / 16,
        np.log1p(len(words)) / 14,
        min(1.0, (size - n) / n / 16),
        upper / (letters or 1),
        digits / size,
        min(1.0, 2 * symbols / size),
        marked / n,
        min(1.0, 2 * lone / n),
        len(distinct) / n,
        max(distinct.values(), default=0) / n,
        np.log1p(len(words) / (len(lines) or 1)) / 8,
        1 - len(set(lines)) / (len(lines) or 1),
    ]


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, each once, and their values.

    All words together weigh as much as one statistic, whatever the length.
    """
    words = text.split()
    distinct = Counter(words)
    hashed = np.unique(np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % WORD_FEATURES)
    bins = np.minimum((np.array(statistics(text, words, distinct)) * BINS).astype(np.int64), BINS - 1)
    structure = WORD_FEATURES + np.arange(len(STATISTICS)) * BINS + bins
    values = np.concatenate([np.full(len(hashed), 1 / np.sqrt(len(hashed) or 1)), np.ones(len(structure))])
    return np.concatenate([hashed, structure]), values


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 7) -> FactorisationMachine:
        vectors = np.random.default_rng(seed).normal(0, 0.01, (FEATURES, FACTORS))
        return cls(0.0, np.zeros(FEATURES), vectors)

    def _sums(self, at: np.ndarray, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = self.vectors[at] * x[:, None]
        total = np.add.reduceat(parts, starts)
        pairs = 0.5 * (total**2 - np.add.reduceat(parts**2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.weights[at] * x, starts) + pairs, parts, total

    def scores(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of label 1 of every row; no row is without features."""
        if not rows:
            return np.zeros(0)
        at, x = (np.concatenate(c) for c in zip(*rows))
        starts = np.concatenate([[0], np.cumsum([len(r[0]) for r in rows])[:-1]])
        return _sigmoid(self._sums(at, x, starts)[0])

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> None:
        """Logistic loss, lowered in small batches with a step size per weight."""
        order = np.random.default_rng(seed)
        seen_w, seen_v = np.full(FEATURES, 1e-6), np.full((FEATURES, FACTORS), 1e-6)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        for _ in range(epochs):
            shuffled = order.permutation(len(rows))
            for first in range(0, len(rows), batch):
                mine = shuffled[first : first + batch]
                at, x = (np.concatenate(c) for c in zip(*(rows[i] for i in mine)))
                sizes = np.array([len(rows[i][0]) for i in mine])
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                score, parts, total = self._sums(at, x, starts)
                slope = (_sigmoid(score) - labels[mine]) / len(mine)
                each = np.repeat(slope, sizes) * x
                self.bias -= rate * float(slope.sum())
                down = np.bincount(at, each, FEATURES) + decay * self.weights
                seen_w += down**2
                self.weights -= rate * down / np.sqrt(seen_w)
                pull = (np.repeat(total, sizes, 0) - parts) * each[:, None]
                for k in range(FACTORS):
                    down = np.bincount(at, pull[:, k], FEATURES) + decay * self.vectors[:, k]
                    seen_v[:, k] += down**2
                    self.vectors[:, k] -= rate * 0.3 * down / np.sqrt(seen_v[:, k])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def held_out() -> Column:
    """Whether a document's label is kept for measuring the classifier."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % HOLD_OUT == 0


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, most_bytes: int = TRAINING_BYTES) -> FactorisationMachine:
    """Fit the machine on labelled documents that are not held out.

    ``labels`` needs ``doc_id`` and ``quality`` (1 good, 0 not); rows with a
    null in either are left out. At most ``rows`` labels are used, chosen by
    the hash of their ID, and of these the first whose features take up to
    ``most_bytes``, so the sample that reaches the driver is bounded. With
    no labelled document the machine stays untrained and scores 0.5 throughout.
    """
    sample = (
        labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
        .where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(rows)
    )
    picked = documents_of(docs).join(F.broadcast(sample), "doc_id")

    def describe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [features(text) for text in text_bytes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("quality"),
                pa.array([at.astype("<i4").tobytes() for at, _ in found], pa.binary()),
                pa.array([x.astype("<f4").tobytes() for _, x in found], pa.binary()),
            ],
            ["doc_id", "quality", "at", "x"],
        )

    described = map_batches(picked, describe, "doc_id bigint, quality int, at binary, x binary")
    so_far = F.sum(F.octet_length("at") + F.octet_length("x")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "at", "x"))
    described = described.withColumn("_bytes", so_far).where(F.col("_bytes") <= most_bytes)
    known = sorted((r["doc_id"], r["quality"], bytes(r["at"]), bytes(r["x"])) for r in described.collect())
    machine = FactorisationMachine.untrained()
    if known:
        machine.fit(
            [(np.frombuffer(at, "<i4").astype(np.int64), np.frombuffer(x, "<f4").astype(float)) for _, _, at, x in known],
            np.array([quality for _, quality, _, _ in known], float),
        )
    else:
        machine.vectors[:] = 0
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """All columns of ``docs`` with ``quality_score`` from 0 to 1 (higher:
    better), which replaces a column of that name.

    Only the text counts. A null text is scored as an empty one, and equal
    texts score alike.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(machine)
    kept = docs.drop("quality_score")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores, rows = [], []
        for text in text_bytes(batch.column("text")):
            rows.append(features(text))
            if len(rows) == 256:
                scores.append(shipped.value.scores(rows))
                rows = []
        scores.append(shipped.value.scores(rows))
        columns = [*batch.columns, pa.array(np.concatenate(scores))]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "quality_score"])

    return map_batches(kept, score, f"{types}, quality_score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a machine trained on the labels table."""
    docs = documents_of(with_parallelism(read_table(spark, folder, "documents")))
    scored = score_quality(docs, train_quality_model(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
