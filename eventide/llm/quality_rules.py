"""Document statistics, and a cascade of quality rules.

Rules reject a document by one look at its text. A rejected document needs no
further rule, so the cascade runs them in the order of rejections per cost,
both estimated on a sample of the documents. The order decides how much is
computed, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import let, words

SYMBOLS = "#*$%&|<>"
#: Documents on which cost and selectivity of the rules are estimated.
SAMPLE = 2000


@dataclass(frozen=True)
class Rule:
    """``rejects`` makes a boolean column from the text column."""

    name: str
    rejects: Callable[[Column], Column]


def symbol_count(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""

    def repeats(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    return let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), repeats)


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


#: Applied to texts that pass the fixed limits on length and repetition.
RULES = (
    Rule("symbols", lambda t: _share(symbol_count(t), F.length(t)) > 0.04),
    Rule("capitals", lambda t: _share(F.length(F.regexp_replace(t, "[^A-Z]+", "")), F.length(t)) > 0.4),
    Rule("repeated lines", lambda t: _share(repeated_lines(t), F.size(F.split(t, "\n"))) > 0.3),
    Rule("endless words", lambda t: t.rlike(r"[^\x20\x09-\x0D]{1000}")),
)


def repeated_words(w: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more; ``w`` is the column of words.

    Windows are compared by 64-bit hashes.
    """
    hashes = F.transform(w, lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)))
    hashes = F.slice(hashes, 1, F.greatest(F.size(w) - 2, F.lit(0)))

    def covered(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))), places)
        )

    def places(windows: Column) -> Column:
        """From windows sorted by hash, those with an equal neighbour, back in the order of the text."""
        twice = F.filter(
            windows,
            lambda x, i: F.coalesce(F.get(windows, i - 1)["hash"] == x["hash"], F.lit(False))
            | F.coalesce(F.get(windows, i + 1)["hash"] == x["hash"], F.lit(False)),
        )
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("until"))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["at"])),
            start,
            lambda s, at: F.struct((s["words"] + at + 3 - F.greatest(s["until"], at)).alias("words"), (at + 3).alias("until")),
            lambda s: s["words"],
        )

    return let(hashes, covered)


def measure(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE) -> list[tuple[Rule, float, float]]:
    """The rules in the order of rejections per cost, with the share of texts each rejects and its seconds on a sample."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).limit(sample).persist()
    count, found = texts.count(), []
    for rule in rules:
        began = time.perf_counter()
        rejected = texts.where(rule.rejects(F.col("text"))).count()
        found.append((rule, rejected / max(1, count), time.perf_counter() - began))
    texts.unpersist()
    return sorted(found, key=lambda f: -f[1] / f[2])


def first_failed(text: Column, ordered: list[Rule]) -> Column:
    """The name of the first rule that rejects the text, null if none does; later rules are not evaluated."""
    return F.coalesce(*[F.when(rule.rejects(text), F.lit(rule.name)) for rule in ordered])


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Statistics of every text and whether it is kept.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer
    than 50 words, or more than half of them in repeated three-word windows),
    ``kept`` and ``failed_rule``, the cascade's first objection. Null texts count
    as empty and fail. Repeated rows return as often as they occur.
    """
    ordered = [rule for rule, *_ in measure(docs, rules)]
    text = F.col("text")
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words(text))
    counted = split.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        symbol_count(text).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed)
    judged = judged.withColumn("failed_rule", F.when(~F.col("base_failed"), first_failed(text, ordered)))
    kept = ~F.col("base_failed") & F.col("failed_rule").isNull()
    return judged.withColumn("kept", kept).drop("text")
