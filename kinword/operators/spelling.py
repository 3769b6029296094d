"""Likely misspellings: rare words next to a far more frequent one.

Words are never compared all with all. Two words that differ by up to two
characters give a common string once up to two characters are deleted from each, so
they meet under the hash of that string. Long words have too many such strings.
They are cut into three parts instead: two edits leave one part as it is, at most
two places away. Every pair that meets is then measured exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A correction is at least this many times as frequent as the word.
TIMES_AS_FREQUENT = 10
MIN_LENGTH = 4
#: Words from this length on may differ by two characters.
TWO_EDITS_LENGTH = 8
#: Longer words meet by their parts. At this length a word has 211 strings with up to
#: two characters deleted.
LONGEST_BY_DELETION = 20
EDITS = 2


def _without(word: Column, place: Column) -> Column:
    return F.concat(F.substring(word, F.lit(1), place - 1), F.substring(word, place + 1, F.length(word)))


def _deletions(word: Column) -> Column:
    """Hashes of the word with no character deleted, one or, in longer words, two."""
    places = F.sequence(F.lit(1), F.length(word))
    one = F.transform(places, lambda i: _without(word, i))
    # The second place never lies before the first, so no pair of places comes twice.
    two = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.length(word) - 1),
            lambda i: F.transform(F.sequence(i, F.length(word) - 1), lambda j: _without(_without(word, i), j)),
        )
    )
    every = F.concat(F.array(word), one, F.when(F.length(word) >= TWO_EDITS_LENGTH, two).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.transform(every, lambda s: F.xxhash64(s)))


def _parts(word: Column, length: Column, shift: int) -> list[Column]:
    """Hashes of the three parts that a word of ``length`` has, taken from ``word``
    ``shift`` characters further on."""
    cuts = [F.floor(length * k / 3).cast("int") for k in range(4)]
    return [
        F.when(cuts[k] + shift >= 0, F.xxhash64(length, F.lit(k), F.substring(word, cuts[k] + shift + 1, cuts[k + 1] - cuts[k])))
        for k in range(3)
    ]


def corrections(counts: DataFrame) -> DataFrame:
    """``word, count, correction, correction_count, distance`` of every word with a
    correction, from ``word, count`` with every word once.

    Words of at least four letters take part. A correction is at least ten times as
    frequent and differs by one inserted, deleted or replaced character, or by two
    if both words have eight or more. The nearest is given, then the most frequent,
    then the first in byte order. Null words and counts take no part.
    """
    words = counts.where(F.col("word").rlike(rf"^[\p{{L}}\p{{M}}]{{{MIN_LENGTH},}}\z"))
    # Only words this frequent can correct any other.
    frequent = words.where(F.col("count") >= TIMES_AS_FREQUENT).select(
        F.col("word").alias("correction"), F.col("count").alias("correction_count")
    )
    length, right_length = F.length("word"), F.length("correction")

    short = words.where(length <= LONGEST_BY_DELETION).select("*", F.explode(_deletions(F.col("word"))).alias("_key"))
    short_right = frequent.where(right_length <= LONGEST_BY_DELETION).select("*", F.explode(_deletions(F.col("correction"))).alias("_key"))

    # Pairs of which one word is longer: the other is at most two characters shorter.
    asked = [k for more in range(-EDITS, EDITS + 1) for shift in range(-EDITS, EDITS + 1) for k in _parts(F.col("word"), length + more, shift)]
    long = words.where(length > LONGEST_BY_DELETION - EDITS).select("*", F.explode(F.array_compact(F.array_distinct(F.array(*asked)))).alias("_key"))
    long_right = frequent.where(right_length > LONGEST_BY_DELETION - EDITS).select(
        "*", F.explode(F.array(*_parts(F.col("correction"), right_length, 0))).alias("_key")
    )

    often = F.col("correction_count") >= F.col("count") * TIMES_AS_FREQUENT
    met = short.join(short_right, "_key").where(often).unionByName(long.join(long_right, "_key").where(often))
    distance = F.levenshtein("word", "correction", EDITS)
    both_long = (length >= TWO_EDITS_LENGTH) & (right_length >= TWO_EDITS_LENGTH)
    near = met.withColumn("distance", distance.cast("bigint")).where((F.col("distance") == 1) | (F.col("distance") == 2) & both_long)
    best = F.min(F.struct("distance", (-F.col("correction_count")).alias("_rank"), "correction"))
    return (
        near.groupBy("word", "count")
        .agg(best.alias("best"))
        .select("word", "count", "best.correction", (-F.col("best._rank")).alias("correction_count"), "best.distance")
    )
