"""A corpus of documents cleaned and turned into tokens, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of input tables. ``run`` stores what a stage returns and gives the stored
table to the next one, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm import bpe, decontamination, language, lines, simhash
from apportion.llm.shared import read_input, staged


def release_finished_work(spark: SparkSession) -> None:
    """Free what earlier stages left on Spark's driver.

    Spark drops broadcasts and shuffles that nobody refers to only after a garbage collection, which an
    idle driver may not run for half an hour.
    """
    spark.sparkContext._jvm.System.gc()


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or two languages about equally likely."""
    release_finished_work(spark)
    found = language.with_language(docs, language.train(docs), "found language")
    return found.where(~F.col("found language.ambiguous")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that occurred earlier in the corpus, and documents that have no other text."""
    release_finished_work(spark)
    rest = lines.drop_repeated_lines(docs)
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    release_finished_work(spark)
    return simhash.drop_near_copies(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.with_matches(docs, read_input(spark, folder, "benchmark"), "benchmark match")
    return found.where(F.coalesce("benchmark match.n_hit", F.lit(0)) == 0).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document's text, with whether decoding gives the text back."""
    release_finished_work(spark)
    coded = bpe.with_checked_tokens(docs.select("doc_id", "lang", "source", "text"), bpe.codec_from(spark))
    n_tokens = (F.length("encoded.tokens") / 4).cast("long").alias("n_tokens")
    return coded.select("doc_id", "lang", "source", n_tokens, "encoded.tokens", "encoded.restored")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of the folder and return the last one's stored result."""
    docs = read_input(spark, folder, "documents")
    for name, step in STAGES:
        docs = staged(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
