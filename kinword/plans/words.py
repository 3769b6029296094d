"""Word-frequency jobs over ``corpus_lines`` (text lines of many input files).

Every row counts, re-delivered copies included, and a NULL line gives no
tokens, unless a job says otherwise. Tokens are whitespace tokens (see
:mod:`kinword.functions.text`) compared as exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.operators import sketches, spelling, text, trends
from kinword.session import scratch_path
from kinword.sinks import text as sinks
from kinword.sources.raw_text import read_text_lines
from kinword.sources.tables import CORPUS_LINES, read_table, with_parallelism
from kinword.streaming.upsert import utc_date


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return with_parallelism(read_table(spark, folder, CORPUS_LINES))


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """One row per whitespace token: input_name, line_no, position, word."""
    return text.tokenize_whitespace(_lines(spark, folder), keep=("input_name", "line_no"))


def tokenize_space(spark: SparkSession, folder: str) -> DataFrame:
    """One row per single-space token (empty tokens kept): input_name, line_no, position, word."""
    return text.tokenize_space(_lines(spark, folder), keep=("input_name", "line_no"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus-wide ``word, count`` over whitespace tokens."""
    return text.word_count(_lines(spark, folder))


def word_count_space(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus-wide ``word, count`` over single-space tokens; the empty word counts."""
    return text.word_count_space(_lines(spark, folder))


def word_count_per_input(spark: SparkSession, folder: str) -> DataFrame:
    """``input_name, word, count``: one frequency table per input file."""
    return text.word_count_by(_lines(spark, folder), "input_name")


def write_counts_per_key(counts: DataFrame, key: str, path: str) -> None:
    """One folder per key value holding ``word<TAB>count`` lines sorted by word.

    A global sort on (key, word) range-partitions the rows, so a key holding
    a large share of the words spreads over several ordered part files
    instead of one task.
    """
    lines = counts.orderBy(key, "word").select(
        key, F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value")
    )
    lines.write.mode("errorifexists").option("lineSep", "\n").partitionBy(key).text(path)


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the per-input partial counts into corpus totals."""
    partials = word_count_per_input(spark, folder)
    return text.sum_by_key(partials.select("word", "count"))


def counts_tsv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus word counts as sorted ``word<TAB>count`` text to a fresh
    location and return the written lines with their global position."""
    path = scratch_path(spark, "word-counts-tsv")
    sinks.write_word_counts_tsv(word_count(spark, folder), path)
    return sinks.read_lines_in_order(spark, path)


def counts_tuple_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write single-space word counts as ``(word,count)`` records and read them back."""
    path = scratch_path(spark, "word-counts-tuples")
    sinks.write_word_counts_tuples(word_count_space(spark, folder), path)
    return sinks.read_lines(spark, path).select(F.col("line").alias("record"))


def top_words(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words: rank, word, count (ties by word bytes)."""
    ranked = text.top_n_global(word_count(spark, folder), n)
    return ranked.select("rank", "word", "count")


def top_words_per_input(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of each input: input_name, rank, word, count."""
    ranked = text.top_n(word_count_per_input(spark, folder), n, partition=["input_name"])
    return ranked.select("input_name", "rank", "word", "count")


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``word, inputs, count``: inputs holding the word and total occurrences."""
    return text.document_frequency(word_count_per_input(spark, folder), "input_name")


def word_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """tf-idf of every word of every input (idf = ln(N / df))."""
    return text.tfidf(word_count_per_input(spark, folder), "input_name")


def word_count_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts ignoring case, Unicode form and edge punctuation."""
    return text.normalized_word_count(word_count(spark, folder))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Likely misspellings: rare words with the far more frequent word that they
    differ from by one or two characters."""
    return spelling.corrections(word_count_normalized(spark, folder))


def word_count_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts with re-delivered copies of a line (same input_name and
    line_no) counted once."""
    lines = _lines(spark, folder).dropDuplicates(["input_name", "line_no"])
    return text.word_count(lines)


def bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """``first, second, count`` of adjacent tokens within lines."""
    return text.count_by(text.bigrams(_lines(spark, folder)), ["first", "second"])


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """``word, postings (input_name, count) sorted by input, total``."""
    return text.inverted_index(word_count_per_input(spark, folder), "input_name")


def input_text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and content profile of each input."""
    return text.text_stats(_lines(spark, folder), "input_name")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Boilerplate: line texts occurring in two or more inputs."""
    return text.repeated_lines(_lines(spark, folder), "input_name")


def approximate_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary per input and (input_name NULL) for the corpus."""
    tokens = text.words(_lines(spark, folder), keep=("input_name",))
    return sketches.distinct_words_estimate(tokens, "input_name")


def approximate_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter words (at least 0.1% of tokens) found with bounded-memory summaries."""
    tokens = text.words(_lines(spark, folder))
    return sketches.heavy_hitters(tokens, "word", support=0.001)


def input_language_profile(spark: SparkSession, folder: str) -> DataFrame:
    """``input_name, script, tokens, share``: which scripts each input is written in."""
    return text.script_profile(word_count_per_input(spark, folder), "input_name")


# File-to-file entry points -------------------------------------------------------


def run_word_count(spark: SparkSession, input_path: str, output_path: str, single_file: bool = False) -> None:
    """Count whitespace tokens of the text files at ``input_path`` and write
    sorted ``word<TAB>count`` text; fails if ``output_path`` exists."""
    counts = text.word_count(read_text_lines(spark, input_path))
    sinks.write_word_counts_tsv(counts, output_path, single_file=single_file)


def run_word_count_space(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count single-space tokens and write ``(word,count)`` records; fails if
    ``output_path`` exists."""
    counts = text.word_count_space(read_text_lines(spark, input_path))
    sinks.write_word_counts_tuples(counts, output_path)


def run_word_count_per_input(spark: SparkSession, input_path: str, output_path: str) -> None:
    """One ``word<TAB>count`` folder per input file of ``input_path``.

    A file is named by its path below ``input_path`` (a file alone or under a
    glob: by its whole path), so files of one name in different folders stay apart.
    """
    root = sinks.qualified(spark, input_path)
    # File paths come URL-encoded; a plus sign stands for itself.
    plain = F.url_decode(F.replace("input_name", F.lit("+"), F.lit("%2B")))
    path, root = (F.regexp_replace(p, "^file:/+", "file:/") for p in (plain, F.lit(root + "/")))
    name = F.when(F.startswith(path, root), F.substr(path, F.length(root) + 1)).otherwise(path)
    lines = read_text_lines(spark, input_path).withColumn("input_name", name)
    write_counts_per_key(text.word_count_by(lines, "input_name"), "input_name", output_path)


def word_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The words whose share rose or fell most from one week of writing to the next."""
    return trends.week_trends(_dated_words(spark, folder), _lines(spark, folder).agg(F.max("written_at")))


def word_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of days in which a word is used unusually often."""
    return trends.word_bursts(_dated_words(spark, folder).select("word", utc_date("written_at").alias("day")))


def _dated_words(spark: SparkSession, folder: str) -> DataFrame:
    lines = with_parallelism(_lines(spark, folder).where(F.col("written_at").isNotNull()))
    return text.words(lines, keep=("written_at",))
