"""From raw documents to token IDs for training.

Five stages, each written to the shared working folder before the next one
starts, so that a lost executor or a restart repeats one stage at most:

1. ``quality``: documents that the quality classifier rejects go.
2. ``near_duplicates``: of every group of near copies one document stays.
3. ``repeated_strings``: stretches of 100 bytes that stand earlier are cut out.
4. ``benchmark_text``: documents that hold too much benchmark text go.
5. ``tokens``: the texts are encoded, and decoded again as a check.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of the
``documents`` table and ``sf_dir`` is the folder of the other tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinword.llm import bpe, decontamination, quality, simhash, suffix_dedup
from kinword.session import write_out
from kinword.sources.tables import read_table, with_parallelism

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Let a stage see only the columns that it uses under their names, and return all.

    Whatever else ``docs`` holds goes through unread, also if its name is one that the
    stage gives to a result of its own.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        plain = docs.toDF(*(c if c in ("doc_id", "text", "n_chars") else f"given_{i}" for i, c in enumerate(docs.columns)))
        return stage(spark, plain, sf_dir).toDF(*docs.columns)

    return run_stage


@keeps_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on ``labels``, finds good."""
    machine = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score_quality(with_parallelism(docs), machine)
    return scored.where(F.col("quality_score") >= quality.GOOD_SCORE).select(docs.columns)


@keeps_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ID of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


@keeps_columns
def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the strings that stand earlier in the collection.

    A document of which nothing is left stays, with an empty text. Null texts
    stay null.
    """
    cut = suffix_dedup.cut_repeated_bytes(docs, characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return cut.select(*(changed[c].alias(c) if c in changed else c for c in docs.columns))


@keeps_columns
def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items."""
    marked = decontamination.mark_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.where(~decontamination.is_contaminated()).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text``: packed token IDs and what they decode to."""
    decoded = bpe.decode_documents(bpe.encode_documents(docs))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "text")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("benchmark_text", drop_benchmark_text),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir), name)
    return docs
