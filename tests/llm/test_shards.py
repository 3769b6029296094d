"""Shards must hold every row once, in an order that is mixed and can be repeated."""

from collections import Counter

import pytest

from kinword.llm import sharding


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text {i} " + "é" * (i % 50), "s") for i in range(1000)]
    rows += [(5, rows[5][1], "s")] * 300 + [(None, None, None), (7, None, "s"), (7, "", "s")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, shard string")


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 3000])
def test_every_row_lands_once(spark, docs, scratch, bucket_bytes):
    path = scratch("shards")
    sharding.write_shuffled_shards(docs, path, shards=7, bucket_bytes=bucket_bytes)
    got = spark.read.parquet(path).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    # Documents that come one after another end up far apart.
    place = {r.doc_id: (r.shard, r.slot) for r in got}
    assert sum(place[i] < place[i + 1] for i in range(999)) in range(400, 600)
    again = scratch("shards")
    sharding.write_shuffled_shards(docs.repartition(3), again, shards=7, bucket_bytes=bucket_bytes)
    assert {(r.doc_id, r.text, r.shard, r.slot) for r in spark.read.parquet(again).collect()} == {
        (r.doc_id, r.text, r.shard, r.slot) for r in got
    }


def test_fewer_rows_than_shards(spark, docs, scratch):
    path = scratch("shards")
    sharding.write_shuffled_shards(docs.where("doc_id < 3"), path)
    assert Counter(r.slot for r in spark.read.parquet(path).collect()) == {0: 3}


def test_no_rows(spark, docs, data_dir, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sharding.document_shards(spark, str(tmp_path)).collect() == []
