"""Scoring text with a hidden Markov language model.

Each token comes from a class of words and each class from a hidden state; the
states, which settle on languages and styles, follow one another as a Markov
chain. The commonest words are classes of their own. All others share classes by
their endings, and within a class a word's probability follows its count.

Training is Baum-Welch: every task computes the expected counts of its texts
under the current model, and their sums over all tasks give the next one. A
score is the exact probability of the whole text, by the scaled forward recursion.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored

#: Words with a class of their own, classes that the others share, hidden states.
OWN, SHARED, STATES = 8000, 1024, 8
ROUNDS = 6
#: Training reads texts as sequences of so many tokens.
WINDOW = 128
#: The token that ends every text; no word contains a space.
END = b" "


def tokens(text: str | None) -> list[bytes]:
    """White-space separated words with A-Z as a-z, and the end."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each ``token`` occurs in the texts of ``docs``, as ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text in batch["text"].to_pylist():
                seen.update(tokens(text))
            yield pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["token", "n"])

    return docs.select("text").mapInArrow(run, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The classes of tokens; ``log_count`` has log10(count + 1) of the own ones, ``log_size`` log10 of what shared ones hold."""

    own: dict[bytes, int]
    log_count: np.ndarray
    log_size: np.ndarray
    frequency: np.ndarray

    @property
    def size(self) -> int:
        return len(self.own) + SHARED

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """Class of each token, and the tokens of shared classes."""
        get = self.own.get
        classes = np.array([get(w, -1) for w in words], np.int32)
        shared = np.flatnonzero(classes < 0)
        others = [words[i] for i in shared.tolist()]
        classes[shared] = [len(self.own) + zlib.crc32(w[-2:]) % SHARED for w in others]
        return classes, others


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Classes from the token counts; what reaches the driver is bounded by the number of classes."""
    top = counts.where(F.col("token") != END).orderBy(F.desc("n"), "token").limit(OWN).collect()
    end = counts.where(F.col("token") == END).first()
    own = [(END, end.n if end else 0), *[(bytes(r.token), r.n) for r in top]]
    tail = F.substring("token", -2, 2)
    rest = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(t,) for t, _ in own], "token binary")), "token", "left_anti")
    totals = rest.groupBy(F.pmod(F.crc32(tail), F.lit(SHARED)).alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
    held, kinds = np.zeros(SHARED), np.zeros(SHARED)
    for r in totals:
        held[r.c], kinds[r.c] = r.n, r.kinds
    seen = np.array([n for _, n in own], float)
    frequency = np.concatenate([seen, held]) + 0.5
    return Vocabulary({t: i for i, (t, _) in enumerate(own)}, np.log10(seen + 1), np.log10(held + kinds + 1), frequency / frequency.sum())


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of each class in a state."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def log_probability(self, sequences: list[np.ndarray]) -> np.ndarray:
        """log10 of each class sequence's probability, by the scaled forward recursion over all of it."""
        lengths = np.array([len(s) for s in sequences])
        order = np.argsort(-lengths, kind="stable")
        starts = np.cumsum(lengths) - lengths
        flat, at = np.concatenate(sequences), starts[order]
        alive = np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")
        emit, total = np.ascontiguousarray(self.emit.T), np.zeros(len(sequences))
        state = np.repeat(self.first[None, :], len(sequences), 0)
        for t, n in enumerate(alive.tolist()):
            state = state[:n] if t == 0 else state[:n] @ self.move
            state = state * emit[flat[at[:n] + t]]
            scale = state.sum(1, keepdims=True)
            state /= scale
            total[:n] += np.log10(scale[:, 0])
        out = np.empty(len(sequences))
        out[order] = total
        return out

    def expected_counts(self, flat: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of a stretch of tokens, read in windows: first states, moves and emissions in one array."""
        states, classes = self.emit.shape
        rows = -(-len(flat) // WINDOW)
        padded = np.zeros(rows * WINDOW, np.int32)
        padded[: len(flat)] = flat
        table = np.ascontiguousarray(padded.reshape(rows, WINDOW).T)
        real = (np.arange(rows * WINDOW) < len(flat)).reshape(rows, WINDOW).T
        emitted = self.emit.T[table]
        emitted[~real] = 1
        forward = np.empty_like(emitted)
        for t in range(WINDOW):
            now = (self.first if t == 0 else forward[t - 1] @ self.move) * emitted[t]
            forward[t] = now / now.sum(1, keepdims=True)
        moves, backward = np.zeros((states, states)), np.ones((rows, states), emitted.dtype)
        weight = np.empty_like(emitted)
        for t in range(WINDOW - 1, -1, -1):
            both = forward[t] * backward
            weight[t] = both / both.sum(1, keepdims=True) * real[t][:, None]
            if t:
                ahead = emitted[t] * backward
                backward = ahead @ self.move.T
                share = real[t] / (forward[t - 1] * backward).sum(1)
                moves += (forward[t - 1] * share[:, None]).T @ ahead * self.move
                backward /= backward.sum(1, keepdims=True)
        seen = [np.bincount(table.ravel(), weight[:, :, k].ravel(), classes) for k in range(states)]
        return np.concatenate([weight[0].sum(0), moves.ravel(), *seen])


def initial_model(vocabulary: Vocabulary, seed: int = 1) -> Model:
    rng = np.random.default_rng(seed)
    emit = vocabulary.frequency * rng.lognormal(0, 1, (STATES, vocabulary.size))
    move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    return Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(1, keepdims=True))


def next_model(counts: np.ndarray, vocabulary: Vocabulary) -> Model:
    """The model that expected counts make likeliest, smoothed by one token of the overall frequencies for each state."""
    first, move, emit = np.split(counts, [STATES, STATES + STATES**2])
    move = move.reshape(STATES, STATES) + 0.1
    emit = emit.reshape(STATES, -1) + vocabulary.frequency
    return Model((first + 0.1) / (first + 0.1).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def train(encoded: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over the ``classes`` of all rows of ``encoded``."""
    model = initial_model(vocabulary)
    size = STATES + STATES**2 + STATES * vocabulary.size
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(size)
            # single precision is enough for counts, and faster
            model = Model(*(x.astype(np.float32) for x in (model.first, model.move, model.emit)))
            for batch in batches:
                flat = np.frombuffer(b"".join(batch["classes"].to_pylist()), np.uint16)
                for at in range(0, len(flat), WINDOW * 2048):
                    counts += model.expected_counts(flat[at : at + WINDOW * 2048])
            place = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(place), pa.array(counts[place])], ["place", "n"])

        sums = encoded.select("classes").mapInArrow(run, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(size)
        counts[sums["place"].to_numpy()] = sums["n"].to_numpy()
        model = next_model(counts, vocabulary)
    return model


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    training saw), ``train_tokens``, ``base_score`` (from smoothed token counts
    alone) and ``score`` (the model's). Null texts count as empty: only the end.
    Repeated rows return as often as they occur.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    counts = stored(count_tokens(docs.where(~F.col("held_out"))), "token_counts")
    vocabulary = build_vocabulary(counts)
    n_train, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    columns = ["doc_id", "held_out", "n_tokens", "n_own", "own_sum", "class_sum", "classes", "others"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows, values = batch.slice(at, 1000), []
                for text in rows["text"].to_pylist():
                    classes, others = vocabulary.encode(tokens(text))
                    own = classes[classes < len(vocabulary.own)]
                    shared = classes[classes >= len(vocabulary.own)] - len(vocabulary.own)
                    sums = float(vocabulary.log_count[own].sum()), -float(vocabulary.log_size[shared].sum())
                    values.append((len(classes), len(own), *sums, classes.astype(np.uint16).tobytes(), others))
                types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary()))
                yield pa.record_batch([rows["doc_id"], rows["held_out"], *map(pa.array, zip(*values), types)], columns)

    schema = "doc_id long, held_out boolean, n_tokens long, n_own long, own_sum double, class_sum double, classes binary, others array<binary>"
    # once stored, the row numbers stay what they are
    encoded = stored(docs.mapInArrow(encode, schema).withColumn("row", F.monotonically_increasing_id()), "encoded_texts")
    model = train(encoded.where(~F.col("held_out")), vocabulary)

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = [np.frombuffer(c, np.uint16) for c in batch["classes"].to_pylist()]
            if sequences:
                yield pa.record_batch([batch["row"], pa.array(model.log_probability(sequences))], ["row", "path"])

    paths = encoded.select("row", "classes").mapInArrow(forward, "row long, path double")
    others = encoded.select("row", F.explode("others").alias("token")).join(counts, "token")
    others = others.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("other_sum"), F.count("*").alias("n_other"))
    rows = encoded.drop("classes", "others").join(paths, "row").join(others, "row", "left")
    other = F.coalesce("other_sum", F.lit(0.0))
    unseen_end = F.lit(0 if n_train else 1)
    return rows.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_own") + F.coalesce("n_other", F.lit(0)) - unseen_end).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("own_sum") + other - F.col("n_tokens") * float(np.log10(n_train + kinds + 1))).alias("base_score"),
        (F.col("path") + F.col("class_sum") + other).alias("score"),
    )
