"""Text statistics against a plain version, and the cascade's verdicts."""

from __future__ import annotations

import random
from collections import Counter

from eventide.llm.quality_rules import RULES, judge, measure


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_ones(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "b", "é", "𝄞x", " ", "  ", "\n", "\t", "#", "\u00a0"], k=rng.randint(0, 200))) for _ in range(150)]
    texts += [None, "", "x y", "a b a b a b", "w " * 30000, "\n".join(["same line"] * 50)]
    frame = spark.createDataFrame(list(enumerate(texts)) + [(None, "a b"), (0, texts[0])], "doc_id int, text string").selectExpr("*", "1 AS words")
    got = sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judge(frame).collect()), key=str)
    assert got == sorted([(i, *plain(t)) for i, t in [*enumerate(texts), (None, "a b"), (0, texts[0])]], key=str)


def test_clean_text_is_kept_and_each_fault_is_named(spark):
    clean = " ".join(f"Word{i} goes{i % 50}" for i in range(100))
    rows = [(1, clean), (2, clean.replace(" ", "### ")), (3, clean.upper()), (4, clean + " " + "x" * 1500), (5, "too short"), (6, "all the same " * 50)]
    got = {r.doc_id: (r.base_failed, r.kept, r.failed_rule) for r in judge(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {
        1: (False, True, None),
        2: (False, False, "symbols"),
        3: (False, False, "capitals"),
        4: (False, False, "endless words"),
        5: (True, False, None),
        6: (True, False, None),
    }


def test_rules_are_ordered_by_rejections_per_second(spark):
    frame = spark.createDataFrame([(1, "A B C"), (2, "# # #")], "doc_id int, text string")
    ordered = measure(frame)
    assert {r.name for r, *_ in ordered} == {r.name for r in RULES}
    gains = [rejected / seconds for _, rejected, seconds in ordered]
    assert gains == sorted(gains, reverse=True)
    assert judge(frame.limit(0)).collect() == []
