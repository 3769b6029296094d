"""Words rising in a stream, against fading counts kept one use at a time."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from kinword.streaming import trending, word_counts


def test_rising_words_over_several_deliveries(spark, scratch):
    rnd = random.Random(8)
    first = datetime(2026, 1, 3, tzinfo=timezone.utc)
    # Made-up lines over 70 days, so over several periods; "storm" comes up on the last day.
    lines = [(rnd.choice(["the the cat", " a\tdog ", "the", "", "cat é"]), first + timedelta(minutes=rnd.randrange(100_000))) for _ in range(900)]
    lines += [("the storm", first + timedelta(minutes=100_000 - 40 * i)) for i in range(12)] + [("storm", None), (None, first)]
    rnd.shuffle(lines)
    lines += lines[:3]
    base = scratch("trending")
    for part in range(3):
        spark.createDataFrame(lines[part::3], "line string, written_at timestamp").write.parquet(f"{base}/in/{part}")
        arriving = spark.readStream.schema("line string, written_at timestamp").parquet(f"{base}/in/*")
        query = word_counts.start(trending.fading_counts(arriving), f"{base}/out", f"{base}/checkpoint", keys=trending.KEYS)
        query.awaitTermination()
    got = trending.trending(word_counts.current_counts(spark, f"{base}/out", trending.KEYS, trending.SCHEMA)).collect()

    uses = [(w, t) for line, t in lines if line and t for w in line.split()]
    now = max(t for _, t in uses)
    faded = lambda word, half: sum(2 ** (-(now - t) / timedelta(hours=half)) for w, t in uses if word in (None, w))
    want = {}
    for word in {w for w, _ in uses}:
        recent = faded(word, trending.RECENT_HOURS)
        expected = faded(word, trending.USUAL_HOURS) / faded(None, trending.USUAL_HOURS) * faded(None, trending.RECENT_HOURS)
        if recent > expected:
            want[word] = (recent, expected, (recent - expected) / (expected + 1) ** 0.5)
    assert got[0].word == "storm"
    assert [r.word for r in got] == sorted(want, key=lambda w: -want[w][2])
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert (r.recent, r.expected, r.score) == pytest.approx(want[r.word], rel=1e-6, abs=1e-6)


def test_no_lines_no_trend(spark):
    assert trending.trending(spark.createDataFrame([], trending.SCHEMA)).collect() == []
