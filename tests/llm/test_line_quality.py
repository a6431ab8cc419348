"""Marginals by enumeration, and accuracy on documents held out from training."""

from __future__ import annotations

from itertools import product

import numpy as np

from eventide.llm.line_quality import Model, _marginals, in_fold, quality, train


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    pairs, counts = rng.normal(size=(2, 2)), np.array([3, 1, 5, 4])
    starts, scores = np.cumsum(counts) - counts, rng.normal(size=13) * 2
    good, expected = _marginals(scores, pairs, starts, counts)
    want, want_pairs = np.zeros(13), np.zeros((2, 2))
    for start, n in zip(starts, counts):
        weights = {y: np.exp(sum(s * l for s, l in zip(scores[start:], y)) + sum(pairs[a, b] for a, b in zip(y, y[1:]))) for y in product((0, 1), repeat=n)}
        for y, w in weights.items():
            want[start : start + n] += np.array(y) * w / sum(weights.values())
            for a, b in zip(y, y[1:]):
                want_pairs[a, b] += w / sum(weights.values())
    assert np.allclose(good, want) and np.allclose(expected, want_pairs)


def test_held_out_documents_are_told_apart(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    model = train(docs, labels.where(~in_fold(labels.doc_id)))
    scored = docs.join(labels, "doc_id").where(in_fold(docs.doc_id)).select("quality", quality(docs.text, model).alias("score")).collect()
    assert len(scored) > 40
    assert np.mean([(r.score >= 0.3) == bool(r.quality) for r in scored]) >= 0.97


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "\n\n"), (3, "word " * 50000), (4, "a\n" * 20000)], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None), (3, 1), (3, 0)], "doc_id long, quality int")
    scores = [r[0] for r in docs.select(quality(docs.text, train(docs, labels))).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    unlabelled = train(docs, labels.limit(0))
    assert isinstance(unlabelled, Model)
    assert {round(r[0], 9) for r in docs.select(quality(docs.text, unlabelled)).collect()} == {0.5}
    assert docs.limit(0).select(quality(docs.text, unlabelled)).collect() == []
