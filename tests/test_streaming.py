import os

import pytest
from pyspark.sql import functions as F

from kinword.operators import text
from kinword.operators import events as ev
from kinword.operators import graph
from kinword.sources.tables import SCHEMAS, read_table
from kinword.streaming import changelog, friendships, lookups, upsert, word_counts


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, in row order, one write per part."""
    n = df.count()
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    ordered = indexed.orderBy("_i").collect()
    step = (n + parts - 1) // parts
    spark = df.sparkSession
    for p in range(parts):
        chunk = ordered[p * step:(p + 1) * step]
        spark.createDataFrame([r[:-1] for r in chunk], df.schema).coalesce(1).write.parquet(f"{folder}/part{p:03d}")


def _stream(spark, folder, schema, files_per_trigger=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).option(
        "recursiveFileLookup", "true"
    ).parquet(folder)


def _drop_last_commit(checkpoint):
    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(scope="module")
def staged(spark, data_dir):
    """The sf0.001 tables cut into several files, staged in two halves."""
    from kinword.session import scratch_path

    base = scratch_path(spark, "stream-input")
    out = {}
    for name, parts in [("corpus_lines", 6), ("friendship_events", 4), ("lookup_requests", 3)]:
        df = read_table(spark, f"{data_dir}/sf0.001", name)
        _split_into_files(df, f"{base}/all/{name}", parts)
        out[name] = (df, f"{base}/all/{name}", parts)
    return base, out


def _stage(base, name, src, upto):
    dst = f"{base}/live/{name}"
    os.makedirs(dst, exist_ok=True)
    for p in range(upto):
        part = f"part{p:03d}"
        if not os.path.exists(f"{dst}/{part}"):
            os.symlink(f"{src}/{part}", f"{dst}/{part}")
    return dst


def test_word_counts_survive_restart_and_replayed_batch(spark, staged, scratch):
    base, tables = staged
    df, src, parts = tables["corpus_lines"]
    live = _stage(base, "corpus_lines", src, parts // 2)
    out, ckpt = scratch("wc-out"), scratch("wc-ckpt")
    for keys in [(), ("input_name",)]:
        out, ckpt = scratch("wc-out"), scratch("wc-ckpt")
        live = _stage(base, "corpus_lines", src, parts // 2)
        word_counts.start(word_counts.running_counts(_stream(spark, live, SCHEMAS["corpus_lines"]), keys), out, ckpt).awaitTermination()
        _stage(base, "corpus_lines", src, parts)
        word_counts.start(word_counts.running_counts(_stream(spark, live, SCHEMAS["corpus_lines"]), keys), out, ckpt).awaitTermination()
        _drop_last_commit(ckpt)  # as if the job died after writing its last batch
        word_counts.start(word_counts.running_counts(_stream(spark, live, SCHEMAS["corpus_lines"]), keys), out, ckpt).awaitTermination()
        names = list(keys) + ["word"]
        schema = ", ".join(f"{k} string" for k in names) + ", count bigint"
        got = word_counts.current_counts(spark, out, names, schema)
        want = text.word_count_by(df, keys[0]) if keys else text.word_count(df)
        assert got.exceptAll(want.select(*got.columns)).count() == 0
        assert want.select(*got.columns).exceptAll(got).count() == 0
        _stage(base, "corpus_lines", src, parts)


def test_hourly_counts_sum_to_corpus_counts(spark, staged, scratch):
    base, tables = staged
    df, src, parts = tables["corpus_lines"]
    live = _stage(base, "corpus_lines", src, parts)
    out, ckpt = scratch("hourly-out"), scratch("hourly-ckpt")
    word_counts.start(word_counts.hourly_counts(_stream(spark, live, SCHEMAS["corpus_lines"], 2)), out, ckpt).awaitTermination()
    got = word_counts.current_counts(spark, out, ["window_start", "word"], "window_start timestamp, word string, count bigint")
    want = text.word_count(df.where(F.col("written_at").isNotNull()))
    summed = got.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
    assert summed.exceptAll(want).count() == 0 and want.exceptAll(summed).count() == 0
    assert got.where(F.minute("window_start") != 0).count() == 0


def test_friendship_stream_equals_batch_after_restart(spark, staged, data_dir, scratch):
    base, tables = staged
    df, src, parts = tables["friendship_events"]
    lists = read_table(spark, f"{data_dir}/sf0.001", "friend_lists")
    live = _stage(base, "friendship_events", src, 1)
    out, ckpt = scratch("fr-out"), scratch("fr-ckpt")
    friendships.start(_stream(spark, live, SCHEMAS["friendship_events"]), out, ckpt).awaitTermination()
    _stage(base, "friendship_events", src, parts)
    friendships.start(_stream(spark, live, SCHEMAS["friendship_events"]), out, ckpt).awaitTermination()
    _drop_last_commit(ckpt)
    friendships.start(_stream(spark, live, SCHEMAS["friendship_events"]), out, ckpt).awaitTermination()
    got = friendships.current_lists(spark, lists, out)
    want = ev.apply_decisions(lists, ev.latest_decisions(df))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    assert quarantined.count() == ev.quarantined_events(df).count()


def test_lookup_stream_answers_every_request_once(spark, staged, data_dir, scratch):
    base, tables = staged
    df, src, parts = tables["lookup_requests"]
    lists = read_table(spark, f"{data_dir}/sf0.001", "friend_lists")
    recs_path = scratch("recs")
    graph.recommend(graph.clean_lists(lists)).write.parquet(recs_path)
    live = _stage(base, "lookup_requests", src, 1)
    out, ckpt = scratch("lk-out"), scratch("lk-ckpt")
    lookups.start(_stream(spark, live, SCHEMAS["lookup_requests"]), recs_path, out, ckpt).awaitTermination()
    _stage(base, "lookup_requests", src, parts)
    lookups.start(_stream(spark, live, SCHEMAS["lookup_requests"]), recs_path, out, ckpt).awaitTermination()
    got = lookups.answers(spark, out)
    want = lookups.answer(df, spark.read.parquet(recs_path))
    assert got.count() == df.where(F.col("user_id").isNotNull()).count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_is_idempotent_per_day(spark, data_dir, scratch):
    lines = read_table(spark, f"{data_dir}/sf0.001", "corpus_lines")
    table = scratch("upsert")
    staged = upsert.stage_daily_counts(spark, lines, scratch("staged"))
    days = sorted((r[0] for r in staged.select("day").distinct().collect()), key=lambda d: (d is None, d))
    for d in days[:3]:
        assert upsert.apply_staged(spark, staged, table, d)
    assert not upsert.apply_staged(spark, staged, table, days[1])
    final = upsert.upsert_all(spark, lines, table)
    assert not upsert.apply_staged(spark, staged, table, days[-1])
    counts = final.select("word", "count")
    want = text.word_count(lines)
    assert counts.exceptAll(want).count() == 0 and want.exceptAll(counts).count() == 0
    tokens = text.words(lines, keep=("written_at",)).groupBy("word").agg(F.max(F.to_date("written_at")).alias("d"))
    mismatched = final.join(tokens, "word").where(~F.col("last_batch").eqNullSafe(F.col("d")))
    assert mismatched.count() == 0


def test_readers_start_from_the_last_snapshot(spark, scratch):
    path, schema = scratch("changes"), "word string, count bigint"
    write = changelog.batch_writer(path, lambda changes: changelog.latest_per_key(changes, ["word"]), every=3)
    want = {}
    for batch in range(8):
        rows = [("all", batch), (f"w{batch % 4}", 10 + batch)]
        want |= dict(rows)
        for _ in range(2 if batch in (5, 7) else 1):  # as if the job died before the commit
            write(spark.createDataFrame(rows, schema), batch)
        changes = changelog.read_changelog(spark, path, schema)
        got = changelog.latest_per_key(changes, ["word"])
        assert {r["word"]: r["count"] for r in got.collect()} == want
        assert {r["batch_id"] for r in changes.collect()} == set(range(max(0, (batch + 1) // 3 * 3 - 1), batch + 1))
