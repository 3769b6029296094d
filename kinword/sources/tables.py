"""Reading the named Parquet tables of a data folder.

Every table lives at ``<folder>/<name>.parquet``. Reads go through
``spark.read.parquet`` so that Catalyst prunes columns and pushes filters
into the scan; nothing here collects or caches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_LINES = "corpus_lines"
SOURCE_FILES = "source_files"
ADJACENCY_LINES = "adjacency_lines"
ADJACENCY_LINES_CLEAN = "adjacency_lines_clean"
FRIEND_LISTS = "friend_lists"
FRIEND_LISTS_PREVIOUS = "friend_lists_previous"
FRIENDSHIP_EVENTS = "friendship_events"
LOOKUP_REQUESTS = "lookup_requests"
INVITE_OUTCOMES = "invite_outcomes"

# Fixed schemas, so that streams and empty inputs keep their types.
SCHEMAS = {
    CORPUS_LINES: "input_name string, line_no bigint, line string, written_at timestamp",
    SOURCE_FILES: "file_id bigint, file_name string, corpus string, raw binary, uploaded_at timestamp",
    ADJACENCY_LINES: "shard string, line_no bigint, line string",
    FRIEND_LISTS: "user_id bigint, friends array<bigint>, updated_at timestamp",
    FRIENDSHIP_EVENTS: (
        "event_id bigint, user_id bigint, friend_id bigint, action string, "
        "event_time timestamp, received_at timestamp"
    ),
    LOOKUP_REQUESTS: "request_id bigint, user_id bigint, channel string, requested_at timestamp",
    INVITE_OUTCOMES: (
        "invite_id bigint, user_id bigint, candidate_id bigint, shown_rank int, "
        "shown_at timestamp, accepted boolean"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def with_parallelism(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than the
    cluster's default parallelism (a small file stored as one row group).

    CPU-heavy steps that follow (tokenizing, parsing) then run in parallel.
    A large input already has more partitions than cores and is returned
    unchanged, so no shuffle is added where the data is big. The round-robin
    repartition is deterministic under task retries (Spark sorts rows before
    distributing them).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a named table as a file stream.

    The folder is watched and only files named ``<name>.parquet`` (or, for a
    table stored as a folder of part files, the files inside it) are taken, so
    new files appended to the table arrive as new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
