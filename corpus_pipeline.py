"""From raw documents to training tokens.

Low-quality documents go first, as every later stage costs more per document.
Repeated lines are removed before near duplicates are sought, so shared
boilerplate doesn't make documents alike. What is left is freed of benchmark
items and tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import jobs
from eventide.llm.common import stored
from eventide.llm.decontamination import without_leaks
from eventide.llm.line_dedup import remove_repeated_lines
from eventide.llm.line_quality import quality
from eventide.llm.sentencepiece_codec import tokenize
from eventide.llm.simhash import keep_one_of_each


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(quality(F.col("text"), jobs.quality_model(spark, docs, sf_dir)) >= jobs.MIN_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier line."""
    columns = [F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns]
    return remove_repeated_lines(docs).select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates."""
    return keep_one_of_each(docs, shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, jobs.read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text they decode to."""
    return tokenize(docs, jobs.tokenizer_model())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is stored before the next stage reads it."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
