"""Word-frequency operators.

Tokenizing is an ``explode`` of a regex array, counting a ``groupBy`` whose
partial aggregate runs before the shuffle (the map-side combine of classic
word count), so a hot word or a hot input never reaches one reducer as raw
tokens. Nothing here collects to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kinword.functions.text import has_tokens, normalize_word, space_tokens, whitespace_tokens


def tokenize_whitespace(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per whitespace token: ``keep`` columns, ``position`` (from 1), ``word``."""
    return lines.select(*keep, F.posexplode(whitespace_tokens(line_col)).alias("pos", "word")).select(
        *keep, (F.col("pos") + 1).cast("bigint").alias("position"), "word"
    )


def tokenize_space(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per single-space token (empty tokens included)."""
    return lines.select(*keep, F.posexplode(space_tokens(line_col)).alias("pos", "word")).select(
        *keep, (F.col("pos") + 1).cast("bigint").alias("position"), "word"
    )


def words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (), tokens=whitespace_tokens) -> DataFrame:
    """Token occurrences without positions (cheaper than :func:`tokenize_whitespace`)."""
    return lines.select(*keep, F.explode(tokens(line_col)).alias("word"))


def count_by(tokens: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Occurrences per key as ``count bigint``."""
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def sum_by_key(partials: DataFrame, keys: list[str] | tuple[str, ...] = ("word",), value: str = "count") -> DataFrame:
    """Merge partial counts by summing them per key."""
    return partials.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, count`` over whitespace tokens."""
    return count_by(words(lines, line_col), ["word"])


def word_count_space(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, count`` over single-space tokens (the empty word counts)."""
    return count_by(words(lines, line_col, tokens=space_tokens), ["word"])


def word_count_by(lines: DataFrame, key: str, line_col: str = "line") -> DataFrame:
    """``key, word, count``: a separate frequency table for each key value."""
    return count_by(words(lines, line_col, keep=(key,)), [key, "word"])


def top_n(counts: DataFrame, n: int, partition: list[str] | None = None, word: str = "word", count: str = "count") -> DataFrame:
    """The first ``n`` words by count descending, then word ascending, with ``rank``.

    The cut is hard inside ties (``row_number``). With a partition, Spark
    plans a partial ``WindowGroupLimit`` before the shuffle, so each key
    sends at most ``n`` rows per task.
    """
    order = [F.col(count).desc(), F.col(word).asc()]
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= n)


def top_n_global(counts: DataFrame, n: int, word: str = "word", count: str = "count") -> DataFrame:
    """Global top ``n`` with ``rank``.

    ``orderBy`` + ``limit`` plans as ``TakeOrderedAndProject``: each task keeps
    its own best ``n`` and only those are merged, so no single task sees the
    whole vocabulary. The rank is then numbered over the ``n`` kept rows.
    """
    best = counts.orderBy(F.col(count).desc(), F.col(word).asc()).limit(n)
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(count).desc(), F.col(word).asc())).cast("bigint")
    )


def document_frequency(counts_by_input: DataFrame, key: str) -> DataFrame:
    """``word, inputs, count`` from per-input counts."""
    return counts_by_input.groupBy("word").agg(
        F.count(F.lit(1)).alias("inputs"), F.sum("count").cast("bigint").alias("count")
    )


def tfidf(counts_by_input: DataFrame, key: str) -> DataFrame:
    """tf, idf = ln(N / df) and tf * idf for each input and word.

    Three aggregates are derived from the per-input counts -- tokens per
    input and inputs per word, joined back on their keys, and the number of
    inputs, a single row attached to every row by a broadcast (a one-row
    cross join; a scalar subquery would be planned apart and tokenize the
    text again). Every branch reads the ``count`` column of the same
    aggregate, so Catalyst keeps the branches identical and Spark computes the
    per-input counts (and tokenizes the text) once.
    """
    counts = counts_by_input.where(F.col(key).isNotNull() & (F.col("count") > 0))
    totals = counts.groupBy(key).agg(F.sum("count").alias("_tokens"))
    df = counts.groupBy("word").agg(F.count(F.col("count")).alias("_df"))
    n_inputs = counts.agg(F.count_distinct(F.when(F.col("count") > 0, F.col(key))).alias("_n"))
    tf = F.col("count") / F.col("_tokens")
    idf = F.log(F.col("_n") / F.col("_df"))
    return (
        counts.join(totals, key)
        .join(df, "word")
        .crossJoin(F.broadcast(n_inputs))
        .select(key, "word", "count", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tfidf"))
    )


def normalized_word_count(counts: DataFrame) -> DataFrame:
    """Re-key exact word counts by their normalized form and sum.

    The Python normalizer runs on distinct words only, after the exact count
    has collapsed every repetition on the JVM side.
    """
    normalized = counts.select(normalize_word(F.col("word")).alias("word"), "count")
    return sum_by_key(normalized.where(F.col("word") != ""))


def bigrams(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adjacent token pairs within each line: ``first, second``.

    The token array is computed once per line, then zipped with itself
    shifted by one; no bigram crosses a line.
    """
    toks = lines.select(whitespace_tokens(line_col).alias("_t"))
    t = F.col("_t")
    m = F.greatest(F.size(t) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(t, 1, m), F.slice(t, 2, m), lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return toks.select(F.inline(pairs))


def text_stats(lines: DataFrame, key: str, line_col: str = "line", time_col: str = "written_at") -> DataFrame:
    """Size and content profile per key (see the job of the same purpose).

    One pass: each line becomes one *line row* (word NULL, carrying the
    line's measures) plus one row per distinct token of the line. A first
    aggregation by (key, word) sums the line rows of each key and collapses
    the token rows to distinct words; a second, by key, adds them up. Both
    aggregations combine before their shuffle, so a key holding a large
    share of the lines is never gathered as raw rows.
    """
    line = F.col(line_col)
    toks = whitespace_tokens(line)
    per_line = lines.select(
        key,
        F.col("line_no"),
        line.isNull().cast("bigint").alias("_null"),
        (line.isNotNull() & ~has_tokens(line)).cast("bigint").alias("_blank"),
        F.coalesce(F.size(toks), F.lit(0)).cast("bigint").alias("_tokens"),
        F.length(line).cast("bigint").alias("_chars"),
        F.col(time_col).alias("_t"),
        F.array_distinct(F.coalesce(toks, F.array().cast("array<string>"))).alias("_words"),
    )
    line_row = F.struct(
        F.lit(None).cast("string").alias("word"),
        F.col("line_no"), F.col("_null"), F.col("_blank"), F.col("_tokens"), F.col("_chars"), F.col("_t"),
    )
    word_rows = F.transform(
        "_words",
        lambda w: F.struct(
            w.alias("word"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.lit(None).cast("bigint").alias("_null"),
            F.lit(None).cast("bigint").alias("_blank"),
            F.lit(None).cast("bigint").alias("_tokens"),
            F.lit(None).cast("bigint").alias("_chars"),
            F.lit(None).cast("timestamp").alias("_t"),
        ),
    )
    rows = per_line.select(key, F.inline(F.concat(F.array(line_row), word_rows)))
    by_word = rows.groupBy(key, "word").agg(
        F.count("_null").alias("_lines"),
        F.count_distinct("line_no").alias("_distinct_lines"),
        F.sum("_null").alias("_nulls"),
        F.sum("_blank").alias("_blanks"),
        F.sum("_tokens").alias("_tok"),
        F.sum("_chars").alias("_ch"),
        F.max("_chars").alias("_maxch"),
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
    )
    is_line = F.col("word").isNull()
    return by_word.groupBy(key).agg(
        F.sum(F.when(is_line, F.col("_lines"))).cast("bigint").alias("lines"),
        F.sum(F.when(is_line, F.col("_distinct_lines"))).cast("bigint").alias("distinct_lines"),
        F.sum(F.when(is_line, F.col("_nulls"))).cast("bigint").alias("null_lines"),
        F.sum(F.when(is_line, F.col("_blanks"))).cast("bigint").alias("blank_lines"),
        F.sum(F.when(is_line, F.col("_tok"))).cast("bigint").alias("tokens"),
        F.count(F.when(~is_line, F.lit(1))).cast("bigint").alias("distinct_words"),
        F.coalesce(F.sum(F.when(is_line, F.col("_ch"))), F.lit(0)).cast("bigint").alias("chars"),
        F.coalesce(F.max(F.when(is_line, F.col("_maxch"))), F.lit(0)).cast("bigint").alias("max_line_chars"),
        F.max(F.when(is_line, F.col("_first"))).alias("first_written_at"),
        F.max(F.when(is_line, F.col("_last"))).alias("last_written_at"),
    )


def repeated_lines(lines: DataFrame, key: str, line_col: str = "line") -> DataFrame:
    """Line texts found in two or more distinct keys: ``line, inputs, occurrences``.

    Per (line, key) counts are taken first (a partial aggregate), then the
    keys per line are counted, so a boilerplate line held by every input is
    never gathered as raw rows.
    """
    per_key = (
        lines.where(F.col(line_col).isNotNull() & has_tokens(line_col))
        .groupBy(F.col(line_col).alias("line"), key)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_key.groupBy("line")
        .agg(F.count(F.lit(1)).alias("inputs"), F.sum("_n").cast("bigint").alias("occurrences"))
        .where(F.col("inputs") >= 2)
    )


def inverted_index(counts_by_input: DataFrame, key: str) -> DataFrame:
    """``word, postings (key, count) in key order, total``.

    The postings array of a word holds one entry per input containing it,
    so its length is bounded by the number of inputs.
    """
    entry = F.struct(F.col(key).alias(key), F.col("count").alias("count"))
    return counts_by_input.groupBy("word").agg(
        F.array_sort(F.collect_list(entry)).alias("postings"),
        F.sum("count").cast("bigint").alias("total"),
    )


def word_script(word: Column) -> Column:
    """The Unicode script of the first character that belongs to one; Chinese,
    Japanese and Korean scripts are ``CJK``, words without such a character ``Common``."""
    first = F.regexp_extract(word, r"[^\p{IsCommon}\p{IsInherited}\p{IsUnknown}]", 0)
    name = F.java_method(F.lit("java.lang.Character$UnicodeScript"), F.lit("of"), F.ascii(first))
    titled = F.replace(F.initcap(F.replace(name, F.lit("_"), F.lit(" "))), F.lit(" "), F.lit("_"))
    return (
        F.when(first == "", F.lit("Common"))
        .when(titled.isin("Han", "Hiragana", "Katakana", "Bopomofo", "Hangul"), F.lit("CJK"))
        .otherwise(titled)
    )


def script_profile(counts: DataFrame, key: str) -> DataFrame:
    """Tokens of each script per ``key``, and their share, from word counts."""
    scripts = counts.groupBy(key, word_script(F.col("word")).alias("script")).agg(F.sum("count").cast("bigint").alias("tokens"))
    return scripts.withColumn("share", F.col("tokens") / F.sum("tokens").over(Window.partitionBy(key)))


def keywords(counts: DataFrame, key: str, n: int = 100) -> DataFrame:
    """The ``n`` words that most set each ``key`` apart from the others, by log
    likelihood: ``key, rank, word, count, other_count, keyness``."""
    totals = counts.groupBy(key).agg(F.sum("count").alias("c"))
    words_in_all = counts.groupBy("word").agg(F.sum("count").alias("_all"))
    joined = counts.join(words_in_all, "word").join(totals, key).withColumn("_total", totals.agg(F.sum("c")).scalar())
    a, c = F.col("count"), F.col("c")
    b, d = F.col("_all") - a, F.col("_total") - c
    mean = F.col("_all") / F.col("_total")
    other = F.when(b > 0, b * F.ln(b / (d * mean))).otherwise(F.lit(0.0))
    scored = joined.where((d > 0) & (a * d > b * c)).select(
        key, "word", a.cast("bigint").alias("count"), b.cast("bigint").alias("other_count"), (2 * (a * F.ln(a / (c * mean)) + other)).alias("keyness")
    )
    order = Window.partitionBy(key).orderBy(F.col("keyness").desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= n)
    return ranked.select(key, "rank", "word", "count", "other_count", "keyness")
