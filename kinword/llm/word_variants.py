"""Grouping the spelling variants of words: rare words under the frequent word
that they differ from by one inserted, deleted or replaced letter.

Words are found through an index of grams of variable length. A dictionary holds
the grams that occur often. From each letter on, a word's gram is the shortest
one that the dictionary does not hold, so common letter sequences make
longer grams than rare ones.

An edit at one place of a word affects only the grams that cover it; two words that
differ there share all others. So for each place a word goes to the merged list of the
rarest grams that stay, and neighbours meet in a list that is short, because
frequent grams are only used where no others are left. Words in one list are
then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinword.functions.runs import whole_runs
from kinword.llm.text import Shipped, documents_of, map_batches, text_bytes
from kinword.session import write_out

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form occurs at least this many times as often as its variant.
FORM_RATIO = 10
#: Longest gram; the shortest has two letters.
GRAM_LETTERS = 4
#: Grams of more word places than this are frequent ...
FREQUENT = 1000
#: ... if they also make up this share, so the dictionary stays under three million grams.
FREQUENT_SHARE = 1_000_000
#: A merged list is that of so many grams.
MERGED_GRAMS = 4
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 300_000
#: Longer words are compared one by one.
WIDE = 64

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BEGIN, _END = 1, 2


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word, n``: runs of ASCII and Latin-1 letters in ``text``, A-Z lower-cased."""
    letters = re.compile("[a-zÀ-ÿ]{%d,}" % least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                found.update(letters.findall(text.translate(_LOWER).decode()))
                if len(found) >= COUNTED_WORDS:
                    yield _counts(found)
                    found = Counter()
        yield _counts(found)

    counted = documents_of(docs).select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(found: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of one length, and their letters between end marks."""
    groups = defaultdict(list)
    for i, word in enumerate(words):
        groups[len(word)].append(i)
    for length, at in groups.items():
        step = max(1, 100_000 // (length + 1))
        for a in range(0, len(at), step):
            some = at[a : a + step]
            letters = np.full((len(some), length + 2), _END, np.uint64)
            letters[:, 0] = _BEGIN
            letters[:, 1:-1] = np.frombuffer("".join(words[i] for i in some).encode("latin-1"), np.uint8).reshape(len(some), length)
            yield np.array(some), letters


def _grams(letters: np.ndarray) -> list[np.ndarray]:
    """Codes of all grams of 2, 3, ... letters, by the place where they begin."""
    out, gram = [], letters
    for size in range(2, min(GRAM_LETTERS, letters.shape[1]) + 1):
        gram = gram[:, :-1] << np.uint64(8) | letters[:, size - 1 :]
        out.append(gram)
    return out


def frequent_grams(words: DataFrame, frequent: int = FREQUENT) -> dict[str, np.ndarray]:
    """The gram dictionary: sorted codes and how many word places hold each."""

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codes = [g.ravel() for _, letters in _by_length(batch.column("word").to_pylist()) for g in _grams(letters)]
        if codes:
            found, n = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])

    counted = map_batches(words.select("word"), count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    kept = counted.where(F.col("n") > max(frequent, places // FREQUENT_SHARE)).orderBy("gram").toArrow()
    return {"gram": kept["gram"].to_numpy().view(np.uint64), "n": kept["n"].to_numpy()}


def _frequency(dictionary: dict[str, np.ndarray], grams: np.ndarray) -> np.ndarray:
    """How often the dictionary says that grams occur; 0 for those it lacks."""
    known = dictionary["gram"]
    if not len(known):
        return np.zeros(grams.shape, np.int64)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return np.where(known[at] == grams, dictionary["n"][at], 0)


def decompose(letters: np.ndarray, dictionary: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code, length and frequency of the gram that begins at each place."""
    code, *longer = _grams(letters)
    size, often = np.full(code.shape, 2), _frequency(dictionary, code)
    for letters_now, gram in enumerate(longer, 3):
        part = np.s_[:, : gram.shape[1]]
        grow = (often[part] > 0) & (size[part] == letters_now - 1)
        code, size = code.copy(), size.copy()
        code[part] = np.where(grow, gram, code[part])
        size[part] += grow
        often[part] = np.where(grow, _frequency(dictionary, gram), often[part])
    return code, size, often


def merged_lists(letters: np.ndarray, dictionary: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For an edit at each place, the list of the rarest grams that it leaves.

    The first result has a column for each letter that may be deleted or replaced,
    the second for each gap that may take a new letter. Two neighbours differ at one place
    of both; there they have the same grams left, so the same list.
    """
    code, size, often = decompose(letters, dictionary)
    mixed = _mixed(code)
    # No place lies in more than GRAM_LETTERS grams, so enough of these always stay.
    rarest = np.lexsort((mixed, often), axis=1)[:, : MERGED_GRAMS + GRAM_LETTERS]
    first, mixed = rarest[:, None], np.take_along_axis(mixed, rarest, 1)[:, None]
    last = first + np.take_along_axis(size, rarest, 1)[:, None] - 1

    def merged(affected: np.ndarray) -> np.ndarray:
        left = ~affected
        left &= np.cumsum(left, 2) <= MERGED_GRAMS
        return (mixed * left).sum(2, dtype=np.uint64)

    place = np.arange(1, letters.shape[1])[:, None]
    return merged((first <= place[:-1]) & (last >= place[:-1])), merged((first < place) & (last >= place))


def _index_rows(batch: pa.RecordBatch, dictionary: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``list, part, places, word, n``: each word once for each of its lists.

    ``places`` has a bit for each letter whose change leads to the list, counted
    from the start of the ``part`` (64 letters each).
    """
    for rows, letters in _by_length(batch.column("word").to_pylist()):
        changed, gaps = merged_lists(letters, dictionary)
        for part in range(0, gaps.shape[1], 64):
            here = np.concatenate([changed[:, part : part + 64], gaps[:, part : part + 64]], 1)
            bits = np.zeros(here.shape[1], np.uint64)
            n = changed[:, part : part + 64].shape[1]
            bits[:n] = np.uint64(1) << np.arange(n, dtype=np.uint64)
            order = np.argsort(here, axis=1)
            here, bits = np.take_along_axis(here, order, 1), bits[order]
            new = np.ones(here.shape, bool)
            new[:, 1:] = here[:, 1:] != here[:, :-1]
            starts = np.flatnonzero(new)
            taken = batch.take(pa.array(rows[starts // here.shape[1]]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(here.ravel()[starts].view(np.int64)),
                    pa.array(np.full(len(starts), part // 64, np.int32)),
                    pa.array(np.bitwise_or.reduceat(bits.ravel(), starts).view(np.int64)),
                    taken.column("word"),
                    taken.column("n"),
                ],
                ["list", "part", "places", "word", "n"],
            )


def edit_place(short: np.ndarray, long: np.ndarray, grown: np.ndarray) -> np.ndarray:
    """Where words of a pair (rows of letters, filled up with zeros) differ; -1 if by
    more than one edit. ``grown`` tells if ``long`` has a letter more."""
    same = short == long
    place = np.argmin(same, 1)
    replaced = same.sum(1) == same.shape[1] - 1
    shifted = np.zeros(same.shape, bool)
    shifted[:, :-1] = short[:, :-1] == long[:, 1:]
    shifted[:, -1] = True
    inserted = (shifted | (np.arange(same.shape[1]) < place[:, None])).all(1)
    return np.where(np.where(grown, inserted, replaced), place, -1)


def _neighbours(table: pa.Table, cuts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words in one list that are one edit apart.

    A pair may meet in several lists. It counts in that of the place where the two differ.
    """
    words = [w.encode("latin-1") for w in table["word"].to_pylist()]
    size = np.array([len(w) for w in words])
    part, places = table["part"].to_numpy(), table["places"].to_numpy().view(np.uint64)
    narrow = np.array([w if len(w) < WIDE else b"" for w in words], f"S{WIDE}").view(np.uint8).reshape(-1, WIDE)
    narrow = narrow[:, : min(WIDE, size.max() + 1)]
    end = np.repeat(cuts[1:], np.diff(cuts))
    left = np.flatnonzero(end - np.arange(len(words)) > 1)
    step = 1
    while len(left):
        for a in range(0, len(left), 50_000):
            i = left[a : a + 50_000]
            j = i + step
            i, j = np.where(size[i] <= size[j], i, j), np.where(size[i] <= size[j], j, i)
            fits = (size[j] - size[i] <= 1) & (part[i] == part[j])
            i, j = i[fits], j[fits]
            place = edit_place(narrow[i], narrow[j], size[j] > size[i])
            for k in np.flatnonzero(size[j] >= WIDE):
                pair = [np.frombuffer(words[x].ljust(size[j[k]] + 1, b"\0"), np.uint8)[None] for x in (i[k], j[k])]
                place[k] = edit_place(*pair, np.array([size[j[k]] > size[i[k]]]))[0]
            here = (place >= 0) & (place // 64 == part[j]) & (places[j] >> (place % 64).astype(np.uint64) & np.uint64(1) > 0)
            yield i[here], j[here]
        step += 1
        left = left[left + step < end[left]]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every word with each word one edit away, for
    distinct words of Latin-1 letters with their counts (``word, n``)."""
    spark = words.sparkSession
    shipped = Shipped(spark, frequent_grams(words), dict)
    index = map_batches(
        words.select("word", "n"),
        lambda batch: _index_rows(batch, shipped.get()),
        "list bigint, part int, places bigint, word string, n bigint",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_runs(batches, ["list"]):
            for i, j in _neighbours(table, cuts):
                both, other = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
                columns = [table["word"].take(both), table["word"].take(other), table["n"].take(other)]
                yield from pa.table(columns, names=["word", "near", "near_n"]).combine_chunks().to_batches()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(parts, "list").sortWithinPartitions("list").mapInArrow(compare, "word string, near string, near_n bigint")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of forms of ``word, form`` end.

    Each round doubles the steps taken. Counts grow tenfold with each step, so there
    are no circles and few rounds.
    """
    roots = write_out(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        moved = write_out(roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")), "word-roots")
        if moved.where("_moved").isEmpty():
            return roots
        roots = moved.select("word", "root")


def group_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``text`` that has
    enough letters and occurs ``n`` times, at least ``least_count``.

    Words are runs of ASCII and Latin-1 letters, A-Z lower-cased. ``n_near`` counts the
    words one edit away. ``form`` is the most frequent of them (the first in code
    point order, if several are), if it occurs ``form_n`` times and that is at least
    ``ratio`` times as often as the word; else both are null. ``root`` follows the forms
    to the last; a word without form is its own root. Null and wordless texts
    add nothing, repeated rows count each, and only ``text`` is read.
    """
    if least_letters < GRAM_LETTERS:
        raise ValueError(f"least_letters must be at least {GRAM_LETTERS}")
    words = write_out(count_words(docs, least_letters).where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("form")))
    found = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.minus") >= ratio * F.col("n")
    chosen = words.join(found, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.minus")).alias("form_n"),
    )
    chosen = write_out(chosen, "word-forms")
    roots = _last_forms(chosen.where(F.col("form").isNotNull()))
    return chosen.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
