"""Byte-pair encoding and decoding of whole documents.

The distinct words of a batch of texts are laid out as a trie and visited
depth first. Every node keeps one number: the last token of the encoding of
its prefix. That token follows from those of shorter prefixes alone, since a
token may end a prefix exactly if it stays apart from the last token before
it, so words that begin alike are encoded together up to where they part.
Following the last tokens from the end of a word back to its start gives its
encoding.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.llm.text import Shipped, documents_of, map_batches
from kinword.sources.tables import read_table, with_parallelism

VOCABULARY_FILE = "byte_bpe_50k.json"

#: How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A word never goes on past a character that is followed by a single space.
_CUT = regex.compile(r"(?<=\S) (?=\S)")

#: Characters of text whose words share one trie.
GROUP_CHARS = 2_000_000
#: Encoded words, and pairs of tokens, that a worker remembers before it starts
#: afresh: about 60 MB of each.
REMEMBERED_WORDS = 300_000


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the
    others as characters from U+0100 on, in byte order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Decoder:
    """The tokens of a byte-level BPE vocabulary in JSON form, by ID."""

    def __init__(self, spec: str) -> None:
        content = json.loads(spec)
        of = _byte_of_character()
        self.id_of = {bytes(of[c] for c in token): i for token, i in content["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.token_of = np.full(1 + max([*self.id_of.values(), *self.special.values()]), b"", object)
        for token, i in self.id_of.items():
            self.token_of[i] = token
        for token, i in self.special.items():
            self.token_of[i] = token.encode()

    def decode(self, ids: bytes) -> str:
        """Text of packed IDs; bytes that are no UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids, "<u4")
        numbers = numbers[numbers < len(self.token_of)]
        return b"".join(self.token_of[numbers].tolist()).decode("utf-8", "replace")


class Vocabulary(Decoder):
    """Tokens and merges, and the words encoded with them so far."""

    def __init__(self, spec: str) -> None:
        super().__init__(spec)
        of = _byte_of_character()
        raw = lambda token: bytes(of[c] for c in token)
        self._special_split = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        self._rank: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(json.loads(spec)["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.id_of[raw(left)], self.id_of[raw(right)]
            self._rank[pair] = rank
            self._halves.setdefault(self.id_of[raw(left + right)], (*pair, rank))
        lengths = defaultdict(set)
        for token in self.id_of:
            lengths[token[-1]].add(len(token))
        self._lengths = {last: sorted(sizes) for last, sizes in lengths.items()}
        self._longest = max(map(len, self.id_of))
        self._apart: dict[tuple[int, int], bool] = {}
        self._edges: tuple[dict, dict] = ({}, {})
        self.known: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge (0 left, 1 right) of ``token``
        while it is merged, each with the rank of the merge that ends it."""
        if token not in self._edges[side]:
            steps, part, until = [], token, float("inf")
            while True:
                steps.append((part, until))
                if part not in self._halves:
                    break
                until = self._halves[part][2]
                part = self._halves[part][side]
            self._edges[side][token] = steps
        return self._edges[side][token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens when they stand side by side.

        A merge across the border happens if both of its parts stand there at
        its rank; of equal merges, the one further left comes first.
        """
        known = self._apart.get((left, right))
        if known is None:
            known = True
            for a, a_until in self._edge(left, 1):
                for b, b_until in self._edge(right, 0):
                    rank = self._rank.get((a, b))
                    if rank is not None and rank < a_until and rank <= b_until:
                        known = False
            self._apart[left, right] = known
        return known

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """The encoding of every word, in the order of the trie.

        Sorted words are the leaves of their trie from left to right. Going
        from one to the next returns to the node where they part and descends
        from there, so only the current branch is held: ``last[n]`` is the last
        token of its first ``n`` bytes.
        """
        id_of, lengths, apart = self.id_of, self._lengths, self._apart
        branch = b""
        last: list[int] = [-1]
        for word in sorted(words):
            depth = len(os.path.commonprefix([branch, word])) if branch[:1] == word[:1] else 0
            del last[depth + 1 :]
            for end in range(depth + 1, len(word) + 1):
                token = id_of.get(word[:end]) if end <= self._longest else None
                if token is None:
                    for size in lengths[word[end - 1]]:
                        token = id_of.get(word[end - size : end])
                        if token is not None:
                            pair = last[end - size], token
                            if apart[pair] if pair in apart else self.stay_apart(*pair):
                                break
                last.append(token)
            branch = word
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end -= len(self.token_of[last[end]])
            yield word, ids[::-1]

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not yet known."""
        for memory in (self.known, self._apart):
            if len(memory) > REMEMBERED_WORDS:
                memory.clear()
        new = {word.encode(): word for word in words.difference(self.known)}
        for raw, ids in self.encode_words(new):
            self.known[new[raw]] = np.array(ids, "<u4").tobytes()

    def pieces(self, text: str) -> Iterator[str | int]:
        """Stretches of text of bounded size, and special tokens between them."""
        for part in self._special_split.split(text) if self._special_split else [text]:
            if part in self.special:
                yield self.special[part]
                continue
            start = 0
            while len(part) - start > GROUP_CHARS:
                cut = _CUT.search(part, start + GROUP_CHARS)
                if not cut:
                    break
                yield part[start : cut.start()]
                start = cut.start()
            yield part[start:]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """IDs of every text as little-endian unsigned 32-bit integers.

        Words of short texts are gathered first, so that they share one trie.
        """
        found = []
        for text in texts:
            parts = []
            for piece in self.pieces(text):
                if isinstance(piece, int):
                    parts.append(np.array([piece], "<u4").tobytes())
                    continue
                words = WORDS.findall(piece)
                if len(piece) >= GROUP_CHARS // 2:
                    self.learn(set(words))
                    words = b"".join([self.known[w] for w in words])
                parts.append(words)
            found.append(parts)
        self.learn({w for parts in found for words in parts if isinstance(words, list) for w in words})
        return [
            b"".join([b"".join([self.known[w] for w in p]) if isinstance(p, list) else p for p in parts])
            for parts in found
        ]

    def forget(self) -> None:
        """Give back the memory of all that was learnt."""
        self.known.clear()
        self._apart.clear()


def _ship(spark: SparkSession, vocabulary: str | None, build: type[Decoder]) -> Shipped:
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        return Shipped(spark, file.read(), build)


def _groups(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of at most ``limit`` characters, or of one row."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, ids``: the token IDs of every whole text, packed as
    little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a byte-level BPE file on the driver's
    machine (by default the one in the folder that TOKENIZER_DIR names). Special
    tokens written in a text become their own IDs; none are added. A null text
    counts as empty and has no IDs. Every row of ``docs`` gives one row.
    """
    spec = _ship(docs.sparkSession, vocabulary, Vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = spec.get()
        for batch in batches:
            yield from encode_batch(words, batch)
        # The process lives on for other tasks.
        words.forget()

    def encode_batch(words: Vocabulary, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_pylist()
        for start, end in _groups(sizes, GROUP_CHARS):
            rows = batch.slice(start, end - start)
            ids = words.encode_all([text or "" for text in rows.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents_of(docs).mapInArrow(encode, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, ids, text``: the text that the IDs of every row stand for,
    special tokens included. Null IDs give an empty text."""
    spec = _ship(encoded.sparkSession, vocabulary, Decoder)

    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = spec.get()
        sizes = pc.binary_length(batch.column("ids")).fill_null(0).to_pylist()
        for start, end in _groups(sizes, 4 * GROUP_CHARS):
            rows = batch.slice(start, end - start)
            texts = [words.decode(ids or b"") for ids in rows.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"]
            )

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id bigint, ids binary, text string")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every text; token count and digests of both results."""
    decoded = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(with_parallelism(read_table(spark, folder, "documents")))
