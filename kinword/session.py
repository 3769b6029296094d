"""Session helpers: where jobs keep their working files.

Jobs that must write intermediate or output files (sinks that are read back,
stream checkpoints, lineage cuts of iterative graph jobs) place them under the
shared folder named by ``spark.checkpoint.dir``. The library never invents a
machine-local folder: on a cluster every executor must see the same path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Spark's option to delete the shuffle files of a query when it ends.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an HDFS or object-store path)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under :func:`work_root`."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the working folder."""
    return f"{work_root(spark)}/kinword/{name}-{uuid.uuid4().hex}"


@contextmanager
def _releasing_shuffles(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a query of its own that deletes its shuffle files when it ends.

    ``df`` itself may still be run again.
    """
    conf = df.sparkSession.conf
    before = conf.get(RELEASE_SHUFFLES, "false")
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield df.select("*")
    finally:
        conf.set(RELEASE_SHUFFLES, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and cut its lineage.

    Iterative jobs call this every few rounds so that plans stay small and a
    lost executor only recomputes from the last checkpoint. The shuffle files behind
    it are released at once, not when the JVM next collects its garbage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    with _releasing_shuffles(df) as step:
        return step.checkpoint(eager=True)


def write_out(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table in the working folder and read from there.

    For loops that join their own result with itself. A checkpoint keeps the
    planner's size estimate, which each such join squares, until planning takes longer
    than the work; a written table has its true size.
    """
    path = scratch_path(df.sparkSession, name)
    with _releasing_shuffles(df) as step:
        step.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
