"""Exact likelihoods by enumeration, base scores by plain counting, and gain on held-out texts."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.hidden_markov import Model, score


def random_model(rng, states: int, classes: int) -> Model:
    draw = lambda *shape: (x := rng.random(shape)) / x.sum(-1, keepdims=True)
    return Model(draw(states), draw(states, states), draw(states, classes))


def paths(model: Model, sequence: list[int]) -> dict[tuple[int, ...], float]:
    out = {}
    for path in product(range(len(model.first)), repeat=len(sequence)):
        p = model.first[path[0]] * model.emit[path[0], sequence[0]]
        for a, b, c in zip(path, path[1:], sequence[1:]):
            p *= model.move[a, b] * model.emit[b, c]
        out[path] = p
    return out


def test_forward_and_expected_counts_equal_enumeration():
    rng = np.random.default_rng(0)
    model, sequences = random_model(rng, 3, 4), [[1], [0, 3, 3, 2, 1], [2, 2]]
    want = [math.log10(sum(paths(model, s).values())) for s in sequences]
    assert np.allclose(model.log_probability([np.array(s) for s in sequences]), want)
    sequence = sequences[1]
    found, total = paths(model, sequence), sum(paths(model, sequence).values())
    first, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 4))
    for path, p in found.items():
        first[path[0]] += p / total
        for a, b in zip(path, path[1:]):
            move[a, b] += p / total
        for state, seen in zip(path, sequence):
            emit[state, seen] += p / total
    assert np.allclose(model.expected_counts(np.array(sequence)), np.concatenate([first, move.ravel(), emit.ravel()]))


def plain(rows, training) -> list[tuple]:
    split = lambda text: (text or "").encode().lower().split() + [b" "]
    counts = Counter(t for d, text in rows if training(d) for t in split(text))
    total = counts.total() + len(counts) + 1
    return [(d, len(split(t)), sum(counts[w] > 0 for w in split(t)), round(sum(math.log10((counts[w] + 1) / total) for w in split(t)), 6)) for d, t in rows]


def test_odd_rows(spark):
    rows = [(1, "A b É\tb"), (1, "A b É\tb"), (2, None), (3, ""), (None, "a É é new"), (4, "x " * 40000), (14, "unseen words b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row")
    out = score(frame, F.coalesce(F.col("doc_id") == 14, F.lit(False))).collect()
    got = sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in out), key=str)
    assert got == sorted(plain(rows, lambda d: d != 14), key=str)
    assert all(r.score < 0 and math.isfinite(r.score) for r in out)
    alone = score(frame.where("doc_id = 14"), F.lit(True)).first()
    assert (alone.n_known, alone.train_tokens, alone.base_score) == (0, 0, 0.0)
    assert score(frame.limit(0), F.lit(False)).collect() == []


def test_held_out_texts_are_likelier_than_by_counts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    out = score(docs, F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2).where("held_out").toPandas()
    assert out.score.sum() > 0.95 * out.base_score.sum()
    assert (out.score > out.base_score).mean() > 0.9
