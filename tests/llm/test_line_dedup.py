"""Line removal against a plain all-pairs statement of its rule."""

from __future__ import annotations

import random

import pytest

from eventide.llm import line_dedup
from eventide.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id long, text string, removed string"


def plain(docs: dict[int, str]) -> dict[int, str]:
    """The rule as documented: a removed line still removes later lines similar to it."""
    seen: list[set[str]] = []
    out = {}
    for doc_id in sorted(docs):
        kept = []
        for line in docs[doc_id].split("\n"):
            words = set(line.split())
            if not words or not any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        out[doc_id] = "\n".join(kept)
    return out


@pytest.mark.parametrize("few", [256, 3])
def test_matches_all_pairs_on_generated_lines(spark, monkeypatch, few):
    monkeypatch.setattr(line_dedup, "FEW", few)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [rng.sample(vocabulary, rng.randint(1, 40)) for _ in range(60)]
    docs = {}
    for doc_id in range(80):
        lines = []
        for _ in range(rng.randint(1, 8)):
            line = list(rng.choice(bases))
            for _ in range(rng.randint(0, 5)):
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
            lines.append(" ".join(line))
        docs[doc_id] = "\n".join(lines)
    frame = spark.createDataFrame([(k, v, "x") for k, v in docs.items()], SCHEMA)
    got = {r.doc_id: r.text for r in remove_repeated_lines(frame).collect()}
    assert got == plain(docs)


def test_odd_rows(spark):
    rows = [(1, "a b c\n\n  \na b c", "x"), (2, None, None), (3, "", "y"), (4, "c b a", "z"), (5, "long " * 20000 + "end", "l"), (5, "other line here", "m"), (None, "a b c\nnew words", "n"), (7, "solo", "p"), (7, "solo", "p")]
    got = {(r.doc_id, r.removed): (r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[(None, "n")] == ("a b c\nnew words", 2, 0)
    assert got[(1, "x")] == ("\n  ", 4, 2)
    assert got[(2, None)] == (None, 0, 0)
    assert got[(3, "y")] == ("", 1, 0)
    assert got[(4, "z")] == ("", 1, 1)
    assert got[(5, "l")][1:] == (1, 0) and got[(5, "m")][1:] == (1, 0)
    assert got[(7, "p")] == ("solo", 1, 0)


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
