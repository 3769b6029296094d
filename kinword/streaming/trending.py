"""Words that are rising right now, from a stream of text lines.

Every use of a word counts less as time passes: once with a short half-life, which tells
how much the word is used now, and once with a long one, which tells what is usual.
Fading counts would have to be lowered all the time. Instead each use is entered with
a weight that *grows* with its time of writing, and all sums are scaled down when they are
read. So both are plain running sums: they are added up before the shuffle, a frequent
word is no hot key, and late lines need no special care.

Weights grow from the start of a period, and each period has sums of its own, so that
numbers stay small and the state of old periods can go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kinword.operators.text import words

#: Hours after which a use counts half, for what is new and for what is usual.
RECENT_HOURS, USUAL_HOURS = 12, 168
#: 56 of the shorter half-lives; weights stay below 2 ** 56.
PERIOD = "28 days"
KEYS = ["period", "word"]
SCHEMA = "period timestamp, word string, recent double, usual double, last_used timestamp"

_hours = lambda later, earlier: (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000)


def fading_counts(lines: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming ``period, word, recent, usual, last_used`` of ``line, written_at``.

    Lines without a time are left out; lines delivered again count again. With a
    watermark, periods that ended before it leave the state store, and lines that
    late are dropped.
    """
    timed = lines.where(F.col("written_at").isNotNull())
    if watermark:
        timed = timed.withWatermark("written_at", watermark)
    placed = timed.withColumn("_window", F.window("written_at", PERIOD))
    age = _hours(F.col("written_at"), F.col("_window.start"))
    # Once for each line, not for each of its words.
    weighed = placed.select("*", F.pow(F.lit(2.0), age / RECENT_HOURS).alias("_recent"), F.pow(F.lit(2.0), age / USUAL_HOURS).alias("_usual"))
    used = words(weighed, keep=("_window", "written_at", "_recent", "_usual"))
    sums = [F.sum("_recent").alias("recent"), F.sum("_usual").alias("usual"), F.max("written_at").alias("last_used")]
    return used.groupBy("_window", "word").agg(*sums).select(F.col("_window.start").alias("period"), "word", "recent", "usual", "last_used")


def trending(counts: DataFrame, n: int = 100) -> DataFrame:
    """``rank, word, recent, expected, score``: the ``n`` words that stand out most at the
    time of the latest line.

    ``recent`` is the faded number of uses, ``expected`` what the word's usual share of
    all words would give. ``score`` is the excess in standard deviations; one more expected
    use is added there, so that a single use of a rare word is no trend. Equal scores go by word.
    """
    now = counts.agg(F.max("last_used").alias("_now"))
    past = _hours(F.col("_now"), F.col("period"))
    faded = lambda name, half_life: F.sum(F.col(name) * F.pow(F.lit(2.0), -past / half_life)).alias(name)
    # One row each: the latest time and the sums over all words.
    by_word = counts.crossJoin(F.broadcast(now)).groupBy("word").agg(faded("recent", RECENT_HOURS), faded("usual", USUAL_HOURS))
    totals = by_word.agg(F.sum("recent").alias("_recent"), F.sum("usual").alias("_usual"))
    expected = F.col("usual") / F.col("_usual") * F.col("_recent")
    compared = by_word.crossJoin(F.broadcast(totals)).select("word", "recent", expected.alias("expected"))
    score = F.round((F.col("recent") - F.col("expected")) / F.sqrt(F.col("expected") + 1), 6)
    rising = compared.withColumn("score", score).where("score > 0").orderBy(F.desc("score"), "word").limit(n)
    return rising.select(F.row_number().over(Window.orderBy(F.desc("score"), "word")).cast("bigint").alias("rank"), "word", "recent", "expected", "score")
