"""Words over time: what rose and fell from week to week, and when a word had its day."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kinword.operators.text import count_by

WEEK = 7 * 86_400_000_000


def week_trends(dated: DataFrame, latest: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` words whose share of all words rose most, and the ``n`` whose share fell
    most, from one week to the next. ``dated`` holds ``word, written_at``; the later week
    ends with the only value of ``latest``, itself included."""
    age = F.floor((F.unix_micros(latest.scalar()) - F.unix_micros("written_at")) / F.lit(WEEK))
    counted = count_by(dated.select("word", age.alias("age")).where(F.col("age") < 2), ["word", "age"])
    of_week = lambda age: F.coalesce(F.sum(F.when(F.col("age") == age, F.col("count"))), F.lit(0))
    words = counted.groupBy("word").agg(of_week(1).alias("earlier_count"), of_week(0).alias("later_count"))
    totals = counted.agg(of_week(1).alias("_earlier"), of_week(0).alias("_later"))
    shared = words.crossJoin(F.broadcast(totals)).where((F.col("_earlier") > 0) & (F.col("_later") > 0))
    # Shares are compared as whole numbers, so equal differences are exactly equal.
    exact = lambda count, total: F.col(count).cast("decimal(19,0)") * F.col(total).cast("decimal(19,0)")
    change = exact("later_count", "_earlier") - exact("earlier_count", "_later")
    ranked = shared.withColumn("_change", change).where(F.col("_change") != 0)
    ranked = ranked.withColumn("direction", F.when(F.col("_change") > 0, F.lit("rise")).otherwise(F.lit("fall")))
    order = Window.partitionBy("direction").orderBy(F.abs("_change").desc(), "word")
    return ranked.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= n).select(
        "direction",
        "rank",
        "word",
        "earlier_count",
        "later_count",
        (F.col("earlier_count") / F.col("_earlier")).alias("earlier_share"),
        (F.col("later_count") / F.col("_later")).alias("later_share"),
    )


def best_runs(excess: np.ndarray, cost: float) -> np.ndarray:
    """For each row, which columns are in the set of greatest sum, when every unbroken run
    costs ``cost``; of equal sets the smallest.

    From column to column two best sets are kept: one that holds the last column, and one
    that does not.
    """
    rows, days = excess.shape
    inside, outside = np.full(rows, -np.inf), np.zeros(rows)
    size_in, size_out = np.zeros(rows, int), np.zeros(rows, int)
    goes_on, was_in = np.zeros((days, rows), bool), np.zeros((days, rows), bool)
    better = lambda a, b, size_a, size_b: (a > b) | (a == b) & (size_a < size_b)
    for day in range(days):
        goes_on[day] = better(inside, outside - cost, size_in, size_out)
        was_in[day] = better(inside, outside, size_in, size_out)
        started, size_started = np.where(goes_on[day], inside, outside - cost), np.where(goes_on[day], size_in, size_out)
        outside, size_out = np.where(was_in[day], inside, outside), np.where(was_in[day], size_in, size_out)
        inside, size_in = started + excess[:, day], size_started + 1
    chosen = np.zeros((rows, days), bool)
    held = better(inside, outside, size_in, size_out)
    for day in range(days - 1, -1, -1):
        chosen[:, day] = held
        held = np.where(held, goes_on[day], was_in[day])
    return chosen


def word_bursts(dated: DataFrame) -> DataFrame:
    """``word, start_date, end_date, count, weight``: the periods in which a word is used
    about twice as often as usual. ``dated`` holds ``word, day`` (a date).

    A day speaks for a burst by how much more likely its count is at twice the word's
    usual share than at the usual one; each period must make up for the logarithm of the
    number of days. Words that make up half of the text or more are left out.
    """
    counts = count_by(dated, ["word", "day"])
    # One row for each day.
    totals = {r["day"]: r["n"] for r in counts.groupBy("day").agg(F.sum("count").alias("n")).collect()}
    first, last = min(totals, default=None), max(totals, default=None)
    days = (last - first).days + 1 if totals else 1
    every = np.zeros(days)
    for day, n in totals.items():
        every[(day - first).days] = n
    total, cost = int(every.sum()), float(np.log(days))
    # No day adds more than ln 2 for each time that the word occurs.
    enough = (F.sum("count") * float(np.log(2)) > cost) & (2 * F.sum("count") < total)
    place = F.struct(F.date_diff("day", F.lit(first)).alias("day"), "count")
    grouped = counts.groupBy("word").agg(F.collect_list(place).alias("days"), enough.alias("enough")).where("enough").select("word", "days")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, 2_000_000 // days)
        for batch in batches:
            for start in range(0, len(batch), step):
                yield _bursts(batch.slice(start, step), every, cost)

    found = grouped.mapInArrow(find, "word string, start int, end int, count bigint, weight double")
    date = lambda name: F.date_add(F.lit(first), F.col(name)).alias(f"{name}_date")
    return found.select("word", date("start"), date("end"), "count", "weight")


def _bursts(batch: pa.RecordBatch, every: np.ndarray, cost: float) -> pa.RecordBatch:
    lists = batch.column("days")
    rows = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
    day, count = (c.to_numpy() for c in lists.flatten().flatten())
    held = np.zeros((len(batch), len(every)))
    held[rows, day] = count
    share = held.sum(1, keepdims=True) / every.sum()
    excess = held * np.log(2) + (every - held) * np.log((1 - 2 * share) / (1 - share))
    chosen = np.pad(best_runs(excess, cost), ((0, 0), (1, 1))).astype(np.int8)
    word, start = np.nonzero(np.diff(chosen, axis=1) == 1)
    _, end = np.nonzero(np.diff(chosen, axis=1) == -1)
    sums = [np.pad(np.cumsum(x, 1), ((0, 0), (1, 0))) for x in (held, excess)]
    n, weight = (s[word, end] - s[word, start] for s in sums)
    columns = [batch.column("word").take(pa.array(word)), pa.array(start.astype(np.int32)), pa.array((end - 1).astype(np.int32)), pa.array(n.astype(np.int64)), pa.array(weight)]
    return pa.RecordBatch.from_arrays(columns, ["word", "start", "end", "count", "weight"])
