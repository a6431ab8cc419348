"""Document quality from a conditional random field over the document's lines.

Every line is good or bad. Which one depends on its own features, on those of
the lines next to it, and on the labels of its neighbours (a linear chain).
Training maximizes the likelihood of labelled documents, all lines having the
document's label. A document's score is the mean probability of its lines to be
good, weighted by their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that training reads at most.
TRAINING_DOCUMENTS = 4000
#: Training cuts longer documents into chains of so many lines.
CHAIN = 64

_SYMBOLS = b"#$%&*<>@[\\]^_`{|}~+=/"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = _UPPER.lower()
_DIGITS = b"0123456789"
_STOPS = b".,;:!?"
FEATURES = 9


def line_features(text: str | None) -> np.ndarray:
    """A row for each line of a text: its length in bytes, then its ``FEATURES`` features."""
    rows = []
    for line in (text or "").encode().split(b"\n"):
        words, size = line.split(), len(line) or 1
        n = len(words) or 1
        share = lambda letters: (size - len(line.translate(None, letters))) / size if line else 0.0
        upper = share(_UPPER)
        rows.append(
            (
                size,
                min(n, 50) / 50,
                len(set(words)) / n,
                2 * sum(map(eq, words, words[1:])) / n,
                min(1.0, 10 * share(_SYMBOLS)),
                upper / (upper + share(_LOWER) + 0.01),
                share(_DIGITS),
                min(1.0, 10 * share(_STOPS)),
                min(size / n, 40) / 10,
                not words,
            )
        )
    return np.array(rows, np.float64)


@dataclass
class Model:
    """Weights of the features of a line and its two neighbours, and of label pairs (bad is 0, good 1)."""

    weights: np.ndarray
    pairs: np.ndarray

    def line_scores(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _with_neighbours(features, starts) @ self.weights

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The quality of each text, from 0 to 1. A text without lines counts as one empty line."""
        if not texts:
            return np.empty(0)
        lines = [line_features(t) for t in texts]
        counts = np.array([len(x) for x in lines])
        starts = np.cumsum(counts) - counts
        table = np.concatenate(lines)
        good, _ = _marginals(self.line_scores(table[:, 1:], starts), self.pairs, starts, counts)
        return np.clip(np.add.reduceat(good * table[:, 0], starts) / np.add.reduceat(table[:, 0], starts), 0, 1)


def _with_neighbours(features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after it in its document, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[starts] = 0
    after[starts[1:] - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1))])


def _marginals(scores: np.ndarray, pairs: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: P(good) of every line, and the expected count of each label pair."""
    potential = np.column_stack([1 / (1 + np.exp(np.clip(scores, -30, 30))), 1 / (1 + np.exp(-np.clip(scores, -30, 30)))])
    moves = np.exp(pairs)
    order = np.argsort(-counts, kind="stable")
    chains, longest = starts[order], counts[order]
    alive = np.searchsorted(-longest, -np.arange(1, longest[0] + 1), "right")
    forward = np.empty_like(potential)
    backward = np.ones_like(potential)
    forward[chains] = potential[chains] / potential[chains].sum(1, keepdims=True)
    for t in range(1, longest[0]):
        at = chains[: alive[t]] + t
        now = forward[at - 1] @ moves * potential[at]
        forward[at] = now / now.sum(1, keepdims=True)
    for t in range(longest[0] - 1, 0, -1):
        at = chains[: alive[t]] + t
        now = (backward[at] * potential[at]) @ moves.T
        backward[at - 1] = now / now.sum(1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(scores), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    joint = forward[at - 1][:, :, None] * moves * (backward[at] * potential[at])[:, None, :]
    return both[:, 1] / both.sum(1), (joint / joint.sum((1, 2), keepdims=True)).sum(0)


def fit(features: np.ndarray, starts: np.ndarray, good: np.ndarray, rounds: int = 200) -> Model:
    """Fit by gradient ascent; ``good`` has the label of each chain that begins at ``starts``."""
    counts = np.diff(np.append(starts, len(features)))
    x, y = _with_neighbours(features, starts), np.repeat(good, counts).astype(float)
    seen = np.diag([np.sum((counts - 1)[good == 0]), np.sum((counts - 1)[good == 1])]).astype(float)
    theta, first, second = np.zeros(x.shape[1] + 4), 0.0, 0.0
    for step in range(1, rounds + 1):
        p, expected = _marginals(x @ theta[:-4], theta[-4:].reshape(2, 2), starts, counts)
        slope = np.concatenate([(y - p) @ x, (seen - expected).ravel()]) / len(x) - 1e-4 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Model(theta[:-4], theta[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """A model from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    At most ``limit`` labelled documents are used, chosen by a hash of their
    id. Without any, every score is one half.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [line_features(t)[:, 1:].astype(np.float32).tobytes() for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["quality"], pa.array(features, pa.binary())], ["doc_id", "quality", "features"])

    # the limit bounds what is broadcast and collected
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int"))), "doc_id")
    rows = texts.select("doc_id", "quality", "text").mapInArrow(run, "doc_id long, quality int, features binary").collect()
    chains, good = [], []
    for row in sorted(rows):
        table = np.frombuffer(row.features, np.float32).reshape(-1, FEATURES)
        for at in range(0, len(table), CHAIN):
            chains.append(table[at : at + CHAIN])
            good.append(row.quality)
    if not chains:
        return Model(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)))
    counts = np.array([len(c) for c in chains])
    return fit(np.concatenate(chains).astype(np.float64), np.cumsum(counts) - counts, np.array(good))


def quality(text: Column, model: Model) -> Column:
    """The quality score of a text column; null texts count as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = texts.tolist()
            parts = [model.score(values[i : i + 1000]) for i in range(0, len(values), 1000)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return score(F.coalesce(text, F.lit("")))


def in_fold(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to a fold by a hash of its id; training leaves that fold out. A null id hashes as empty."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds)) == fold
