"""Jobs of ``(spark, root)``: each reads its tables below ``root``, runs one operator and returns its result.

``root`` holds ``<name>.parquet`` tables: ``documents`` (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``), ``labels``, ``benchmark``, ``pages`` and
``conversations``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import hidden_markov, html_text
from eventide.llm.chat_format import conversation_digests, format_conversations, text_part
from eventide.llm.decontamination import find_leaks
from eventide.llm.line_dedup import remove_repeated_lines
from eventide.llm.line_quality import Model, in_fold, quality, train
from eventide.llm.quality_rules import judge
from eventide.llm.secret_scan import find_secrets, secret_digests
from eventide.llm.sentencepiece_codec import token_digests, tokenize
from eventide.llm.shingle_join import similar_documents
from eventide.llm.simhash import near_duplicates

#: Documents that score less are of low quality.
MIN_QUALITY = 0.3


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_model(folder: str | None = None) -> bytes:
    """The sentencepiece model in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def sentencepiece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, for every document."""
    return token_digests(tokenize(read(spark, root, "documents"), tokenizer_model()))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> Model:
    """A quality model from the labels of all folds but the held-out one."""
    labels = read(spark, root, "labels")
    return train(docs, labels.where(~in_fold(F.col("doc_id"))))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and class of every document, and whether its label was held out from training."""
    docs = read(spark, root, "documents")
    score = quality(F.col("text"), quality_model(spark, docs, root))
    scored = docs.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read(spark, root, "documents"), shingle=3, radius=2)


def documents_of_similar_shingles(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count of every document, and the component of those that have nine tenths of their shingles in common."""
    return similar_documents(read(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, and how many were removed."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def chat_training_texts(conversations: DataFrame) -> DataFrame:
    """What each conversation of text turns (``conv_id``, ``turn``, ``role``, ``text``) reads back as once formatted."""
    parts = F.array(text_part(F.col("text"))).alias("parts")
    return conversation_digests(format_conversations(conversations.select("conv_id", "turn", "role", parts)))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials; a document is a repository, its source the owner."""
    return secret_digests(find_secrets(read(spark, root, "documents")))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return judge(read(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read(spark, root, "pages")
    return html_text.extract(pages, html_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is under a model of six sevenths of them."""
    return hidden_markov.score(read(spark, root, "documents"), in_fold(F.col("doc_id"), 7, 2))
