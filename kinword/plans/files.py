"""Jobs over ``source_files``: raw bytes of uploaded text files.

A file's bytes become lines the way a text-file reader makes them (see
:mod:`kinword.sources.raw_text`), then whitespace tokens as in the corpus jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.operators import text
from kinword.plans.words import write_counts_per_key
from kinword.sources.raw_text import scan_lines, scan_lines_with_errors
from kinword.sources.tables import SOURCE_FILES, read_table, with_parallelism


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return with_parallelism(read_table(spark, folder, SOURCE_FILES))


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id, line_no, line``: one row per line of every uploaded file."""
    return scan_lines(_files(spark, folder))


def word_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """``word, count`` over the lines of all uploaded files (re-uploads included)."""
    return text.word_count(text_scan(spark, folder))


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id, word, count``: a separate table per uploaded file."""
    return text.word_count_by(text_scan(spark, folder), "file_id")


def write_word_count_per_file(spark: SparkSession, folder: str, path: str) -> None:
    """One folder per file holding its ``word<TAB>count`` lines sorted by word."""
    write_counts_per_key(word_count_per_file(spark, folder), "file_id", path)


def distinct_uploads(files: DataFrame, keys: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """One row per distinct (``keys``, content): re-uploads of the same bytes
    under the same name are dropped, keeping the first upload id.

    Uploads are compared by name and a SHA-256 of the bytes, so the shuffle
    carries digests, not file bodies; the kept rows are picked with a semi join.
    """
    keyed = files.select("file_id", *keys, F.sha2(F.col("raw"), 256).alias("_digest"), F.length("raw").alias("_len"))
    first = keyed.groupBy(*keys, "_digest", "_len").agg(F.min("file_id").alias("file_id"))
    return files.join(first.select("file_id"), "file_id", "left_semi")


def _counts_by_corpus(files: DataFrame) -> DataFrame:
    lines = scan_lines(files, keep=("file_id", "corpus"))
    per_file = text.count_by(text.words(lines, keep=("corpus", "file_id")), ["corpus", "file_id", "word"])
    return per_file.groupBy("corpus", "word").agg(
        F.sum("count").cast("bigint").alias("count"), F.count(F.lit(1)).alias("files")
    )


def word_count_by_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``corpus, word, count, files`` with re-uploaded files counted once."""
    return _counts_by_corpus(distinct_uploads(_files(spark, folder)))


def corpus_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred words that most set each collection apart from the others.

    A file that stands in two collections counts in both.
    """
    return text.keywords(_counts_by_corpus(distinct_uploads(_files(spark, folder), ("corpus", "file_name"))), "corpus")


def undecodable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines holding invalid UTF-8: ``file_id, line_no, bad_sequences, line``."""
    lines = scan_lines_with_errors(_files(spark, folder))
    return lines.where(F.col("bad_sequences") > 0)


def flag_undecodable_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id, file_name, has_invalid_utf8, bad_lines`` for every file.

    Validity is checked on the whole body with ``is_valid_utf8`` (no line
    split needed); the count of bad lines comes from the line report.
    """
    files = _files(spark, folder)
    bad_lines = undecodable_lines(spark, folder).groupBy("file_id").agg(F.count(F.lit(1)).alias("bad_lines"))
    return (
        files.select("file_id", "file_name", (~F.is_valid_utf8(F.col("raw").cast("string"))).alias("has_invalid_utf8"))
        .join(bad_lines, "file_id", "left")
        .select("file_id", "file_name", "has_invalid_utf8", F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"))
    )


def run_word_count_files(spark: SparkSession, folder: str, output_path: str) -> None:
    """Count the words of all uploaded files and write sorted
    ``word<TAB>count`` text; fails if ``output_path`` exists."""
    from kinword.sinks.text import write_word_counts_tsv

    write_word_counts_tsv(word_count_files(spark, folder), output_path)


def write_undecodable_report(spark: SparkSession, folder: str, lines_path: str, files_path: str) -> None:
    """Write the undecodable lines and the per-file validity flags as tables."""
    undecodable_lines(spark, folder).write.mode("overwrite").parquet(lines_path)
    flag_undecodable_files(spark, folder).write.mode("overwrite").parquet(files_path)
