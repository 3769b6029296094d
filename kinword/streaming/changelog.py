"""Idempotent micro-batch outputs.

Each micro-batch writes its rows to ``<path>/batch_id=<n>``, replacing that
folder. Spark re-runs a batch that was not committed with the same id and
the same input, so a crash and restart from the checkpoint rewrites the same
folder: no row is lost or written twice. Readers fold the folders into the
current table (latest batch per key, or an idempotent merge such as ``max``).

Every :data:`SNAPSHOT_EVERY` batches the table folded so far is written as a
snapshot, so readers take the last one and the few batches after it, however
long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

#: Batches from one snapshot to the next.
SNAPSHOT_EVERY = 50

Fold = Callable[[DataFrame], DataFrame]


def batch_writer(path: str, fold: Fold, every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch under its own id.

    ``fold`` turns all rows so far, with their ``batch_id``, into the current table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if (batch_id + 1) % every == 0:
            _write_snapshot(batch.sparkSession, path, batch.schema, fold, batch_id)

    return write


def _write_snapshot(spark: SparkSession, path: str, schema: StructType, fold: Fold, batch_id: int) -> None:
    # A batch that is run again finds its snapshot complete and equal.
    if batch_id not in _snapshots(spark, path):
        table = fold(read_changelog(spark, path, schema)).select(*schema.names)
        table.write.mode("overwrite").parquet(f"{path}/_snapshots/upto={batch_id}")


def _numbered(spark: SparkSession, path: str, prefix: str, holding: str = "") -> list[int]:
    """The numbers ``n`` of the folders ``<path>/<prefix>n<holding>``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{prefix}*{holding}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    names = [f.getPath().getParent().getName() if holding else f.getPath().getName() for f in found]
    return [int(name.removeprefix(prefix)) for name in names]


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    return _numbered(spark, f"{path}/_snapshots", "upto=", "/_SUCCESS")


def read_changelog(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The rows of the last snapshot and of all later batches, with their ``batch_id``."""
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    numbered = StructType([*columns.fields]).add("batch_id", IntegerType())
    last = max(_snapshots(spark, path), default=-1)
    later = [f"{path}/batch_id={n}" for n in _numbered(spark, path, "batch_id=") if n > last]
    if later:
        rows = spark.read.schema(numbered).option("basePath", path).parquet(*later)
    else:
        rows = spark.createDataFrame([], numbered)
    if last < 0:
        return rows
    snapshot = spark.read.schema(columns).parquet(f"{path}/_snapshots/upto={last}")
    return snapshot.withColumn("batch_id", F.lit(last)).unionByName(rows)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row of the latest batch (update-mode outputs)."""
    value_cols = [c for c in changes.columns if c not in keys and c != "batch_id"]
    row = F.struct(*value_cols)
    latest = changes.groupBy(*keys).agg(F.max_by(row, F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
