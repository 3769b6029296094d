"""Answering a stream of lookup requests from a standing recommendation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def answer(requests: DataFrame, recs: DataFrame) -> DataFrame:
    """``request_id, user_id, found, recommendations`` for non-NULL users.

    The table is first cut down to the users asked about. Spark broadcasts them
    if they are few, so the standing table is not shuffled for every batch.
    """
    asked = requests.where(F.col("user_id").isNotNull()).select("request_id", "user_id")
    wanted = recs.join(asked.select("user_id"), "user_id", "left_semi")
    table = wanted.select("user_id", "recommendations", F.lit(True).alias("_found"))
    joined = asked.join(table, "user_id", "left")
    return joined.select(
        "request_id", "user_id", F.coalesce("_found", F.lit(False)).alias("found"), "recommendations"
    )


def start(
    requests: DataFrame, recs_path: str, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Answer each micro-batch of requests against the table at ``recs_path``."""
    spark = requests.sparkSession

    def respond(batch: DataFrame, batch_id: int) -> None:
        recs = spark.read.parquet(recs_path)
        answer(batch, recs).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = requests.writeStream.foreachBatch(respond).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def answers(spark: SparkSession, output_path: str) -> DataFrame:
    from kinword.streaming.changelog import read_changelog

    schema = "request_id bigint, user_id bigint, found boolean, recommendations array<bigint>"
    return read_changelog(spark, output_path, schema).drop("batch_id")
