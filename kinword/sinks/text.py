"""Line-oriented text sinks.

All writers use ``DataFrameWriter.text``: nothing is quoted or escaped (the
CSV writer would quote and print an empty string as ``""``). Sorted sinks use
a global ``orderBy``, which range-partitions the data, so part file ``i``
holds the ``i``-th key range and the files concatenated in name order are
sorted; ``single_file=True`` adds a ``coalesce(1)`` for small outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _path_helpers(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path_helpers(spark, path)
    return bool(fs.exists(p))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, p = _path_helpers(spark, path)
    fs.delete(p, True)


def qualified(spark: SparkSession, path: str) -> str:
    fs, p = _path_helpers(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def refuse_output_containing_input(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Raise if replacing ``output_path`` would delete ``input_path`` or, where that
    is a glob, anything it matches."""
    out = qualified(spark, output_path)
    fs, pattern = _path_helpers(spark, input_path)
    matches = [str(status.getPath().toString()).rstrip("/") for status in fs.globStatus(pattern) or []]
    for found in [qualified(spark, input_path), *matches]:
        if found == out or found.startswith(out + "/"):
            raise ValueError(f"output location {output_path} contains the input {found}")


def _write_lines(lines: DataFrame, path: str, mode: str, single_file: bool) -> None:
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).option("lineSep", "\n").text(path)


def word_count_lines(counts: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """``word<TAB>count`` lines in ascending UTF-8 byte order of the word."""
    return counts.orderBy(word).select(
        F.concat_ws("\t", F.col(word), F.col(count).cast("string")).alias("value")
    )


def write_word_counts_tsv(counts: DataFrame, path: str, single_file: bool = False) -> None:
    """Write sorted ``word<TAB>count`` text; fails if ``path`` exists."""
    _write_lines(word_count_lines(counts), path, "errorifexists", single_file)


def word_count_records(counts: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """``(word,count)`` records, unescaped, in no particular order."""
    return counts.select(
        F.concat(F.lit("("), F.col(word), F.lit(","), F.col(count).cast("string"), F.lit(")")).alias("value")
    )


def write_word_counts_tuples(counts: DataFrame, path: str) -> None:
    """Write ``(word,count)`` records; fails if ``path`` exists."""
    _write_lines(word_count_records(counts), path, "errorifexists", False)


def id_list_line(key, ids) -> F.Column:
    """``key<TAB>id,id,...``; an empty or NULL list keeps the tab."""
    joined = F.coalesce(F.array_join(F.transform(ids, lambda x: x.cast("string")), ","), F.lit(""))
    return F.concat(F.col(key).cast("string") if isinstance(key, str) else key.cast("string"), F.lit("\t"), joined)


def write_recommendations(recs: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``user<TAB>c1,c2,...`` in numeric user order, replacing ``path``."""
    lines = recs.orderBy("user_id").select(id_list_line("user_id", F.col("recommendations")).alias("value"))
    _write_lines(lines, path, "overwrite", single_file)


def write_adjacency(lists: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``user<TAB>f1,f2,...`` adjacency text; NULL elements are left out."""
    friends = F.filter(F.col("friends"), lambda x: x.isNotNull())
    lines = lists.select(id_list_line("user_id", friends).alias("value"))
    _write_lines(lines, path, mode, False)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text written by these sinks: one row per LF-terminated line.

    ``lineSep`` is fixed to LF so that a CR or form feed inside a word stays
    inside its line.
    """
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read a sorted sink back with ``position``, the 1-based global line order.

    Lines are read with the splittable text reader. Within one input split
    (file, byte offset of the split) ``monotonically_increasing_id`` grows in
    line order, so a line's rank in its split is its id minus the smallest id
    of the split. Splits are ordered by part number and byte offset, and a
    split's offset is the line count of the splits before it; only that
    per-split table (one row per split) is windowed and broadcast.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    part = F.regexp_extract(F.col("file_name"), r"part-(\d+)", 1).cast("bigint")
    splits = lines.groupBy("file_name", "block_start").agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("_first"))
    order = Window.orderBy(part, F.col("file_name"), F.col("block_start")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "block_start", "_first", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("offset")
    )
    return lines.join(F.broadcast(offsets), ["file_name", "block_start"]).select(
        (F.col("offset") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("position"), "line"
    )


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user<TAB>c1,c2`` text back into ``user_id, recommendations``."""
    lines = read_lines(spark, path)
    user = F.substring_index(F.col("line"), "\t", 1)
    rest = F.expr("substr(line, instr(line, '\t') + 1)")
    ids = F.when(rest == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(rest, ",", -1), lambda x: x.cast("bigint"))
    )
    return lines.select(user.cast("bigint").alias("user_id"), ids.alias("recommendations"))
