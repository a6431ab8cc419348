"""Hard negatives for contrastive training: near rows of other labels, close to but below each positive.

An anchor's positives are the most similar rows of its label. A hard negative of
a positive is a row of another label whose score lies within a share of the
positive's score: high enough to teach something, not so high that its label is
likely wrong.

Anchors meet all rows in a grid. A cell holds one group of anchors and one chunk
of rows; its task keeps the anchors as one matrix and lets the rows stream past
in the order of their ids. Only each anchor's best few rows leave a cell. They
are then sorted by (anchor, falling score, id), and one pass over them opens a
window at each positive and emits the negatives that fall into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchors that a task holds at most on average, pairs that it compares, and scores in memory at once.
ANCHORS, PAIRS, SCORES = 1 << 14, 1 << 31, 1 << 21
LOWEST = -(1 << 62)
#: Components become whole numbers of this fraction, so that scores are exact.
SCALE = 256


def _matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Whole-number vectors as rows; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), max(width, sizes.max(initial=0))))
    row = np.repeat(np.arange(len(vectors)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, column] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return out


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where all sums fit its whole numbers."""
    width = min(anchors.shape[1], rows.shape[1])
    a, b = anchors[:, :width], rows[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


class _Best:
    """The ``k`` highest scores and their ids for each anchor; ids have to arrive in rising order."""

    def __init__(self, anchors: int, k: int):
        self.scores, self.ids = np.full((anchors, k), LOWEST), np.zeros((anchors, k), np.int64)

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        # an equal score has a larger id than those held, so only higher ones count
        allowed = allowed & (scores > self.scores[:, -1:])
        hit = np.flatnonzero(allowed.any(1))
        if not len(hit):
            return
        k = self.scores.shape[1]
        left = np.where(allowed[hit], scores[hit], LOWEST)
        all_scores, all_ids = [self.scores[hit]], [self.ids[hit]]
        for _ in range(min(k, left.shape[1])):
            at = left.argmax(1)[:, None]  # the first, so the smallest id, of equals
            all_scores.append(np.take_along_axis(left, at, 1).astype(np.int64))
            all_ids.append(ids[at])
            np.put_along_axis(left, at, LOWEST, 1)
        merged, merged_ids = np.hstack(all_scores), np.hstack(all_ids)
        order = np.argsort(-merged, axis=1, kind="stable")[:, :k]
        self.scores[hit], self.ids[hit] = np.take_along_axis(merged, order, 1), np.take_along_axis(merged_ids, order, 1)


def _grid(rows: DataFrame, anchors: DataFrame, groups: int, chunks: int) -> DataFrame:
    """Every pair of an anchor group and a chunk of rows as one ``cell``: its anchors (``kind`` 0) first, then its rows, by id."""
    group, chunk = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (groups, chunks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", F.lit(0).alias("kind"), group.alias("g"), every(chunks).alias("c"))
    right = rows.select("*", F.lit(1).alias("kind"), every(groups).alias("g"), chunk.alias("c"))
    both = left.unionByName(right, allowMissingColumns=True).withColumn("cell", F.col("g") * chunks + F.col("c")).drop("g", "c")
    return both.repartition("cell").sortWithinPartitions("cell", "kind", "vec_id", "label", "vector")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Iterator[pa.RecordBatch]]]:
    """The anchors of each cell, and its rows as they stream past; a repeated id counts once."""
    last = None

    def parts() -> Iterator[tuple[int, int, pa.RecordBatch]]:
        nonlocal last
        for batch in batches:
            keys = np.column_stack([batch[c].to_numpy() for c in ("cell", "kind", "vec_id")])
            if not len(keys):
                continue
            new = np.concatenate([[last is None or (keys[0] != last).any()], (keys[1:] != keys[:-1]).any(1)])
            last = keys[-1]
            batch, keys = batch.filter(pa.array(new)), keys[new]
            cuts = [0, *(np.flatnonzero((keys[1:, :2] != keys[:-1, :2]).any(1)) + 1), len(keys)]
            for at, to in zip(cuts, cuts[1:]):
                if to > at:
                    yield keys[at, 0], keys[at, 1], batch.slice(at, to - at)

    stream = parts()
    held = next(stream, None)
    while held is not None:
        cell, anchors = held[0], []
        while held is not None and held[:2] == (cell, 0):
            anchors.append(held[2])
            held = next(stream, None)

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal held
            while held is not None and held[:2] == (cell, 1):
                yield held[2]
                held = next(stream, None)

        streamed = rows()
        if anchors:
            yield pa.Table.from_batches(anchors), streamed
        for _ in streamed:  # rows without anchors
            pass


def _blocks(anchors: pa.Table, rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scores, ids and equality of labels of all anchors and the next few rows."""
    vectors = _matrix(anchors["vector"].combine_chunks())
    labels = anchors["label"].to_numpy()[:, None]
    step = max(1, SCORES // len(vectors))
    for batch in rows:
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            yield _scores(vectors, _matrix(part["vector"])), part["vec_id"].to_numpy(), labels == part["label"].to_numpy()


def _candidates(ids: np.ndarray, found: list[_Best]) -> pa.RecordBatch:
    """Each anchor's rows in ``found``, once."""
    scores, rows = (np.hstack([getattr(b, name) for b in found]) for name in ("scores", "ids"))
    anchor, column = np.nonzero(scores > LOWEST)
    unique = np.unique(np.column_stack([ids[anchor], scores[anchor, column], rows[anchor, column]]), axis=0)
    return pa.record_batch([pa.array(c) for c in np.ascontiguousarray(unique.T)], ["anchor_id", "score", "id"])


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """The hard negatives of each positive of the rows where ``anchors`` holds.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``. A score is the inner
    product of two vectors in whole multiples of 1/256, which has to fit a long;
    equal scores are ordered by ``vec_id``. For each of an anchor's ``positives``
    nearest rows of its label, returned are the first ``negatives`` rows of other
    labels that score between the two percentages of the positive's score
    (``rank`` counts from 1). Rows without id or label, or with a vector that is null
    or has a null or non-finite component, take no part. A shorter vector counts
    as ending in zeros. Of rows that repeat a ``vec_id`` the first by label and
    vector counts. Anchors without a positive or a negative give no row.
    """
    number = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = rows.where(number & F.coalesce(finite, F.lit(False)))
    valid = valid.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), anchors.alias("anchor"))
    given, own = valid.select("vec_id", "label", "vector"), valid.where("anchor").select("vec_id", "label", "vector")
    n, n_anchors = rows.agg(F.count("*"), F.count_if(anchors)).first()
    groups = -(-n_anchors // ANCHORS) or 1
    enough = -(-3 * rows.sparkSession.sparkContext.defaultParallelism // groups)
    chunks = max(enough, -(-n * min(n_anchors, ANCHORS) // PAIRS))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, streamed in _cells(batches):
            ids = held["vec_id"].to_numpy()
            best = _Best(len(ids), positives)
            for scores, row_ids, same in _blocks(held, streamed):
                best.add(scores, same & (ids[:, None] != row_ids), row_ids)
            yield _candidates(ids, [best])

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, streamed in _cells(batches):
            ids = held["vec_id"].to_numpy()
            own_scores = np.full((len(ids), positives), LOWEST)
            for i, scores in enumerate(held["scores"].to_pylist()):
                own_scores[i, : len(scores)] = scores
            known = own_scores > LOWEST
            most = np.where(known, np.floor_divide(own_scores * known * most_percent, 100), LOWEST)
            least = np.where(known, -np.floor_divide(-own_scores * known * least_percent, 100), 0)
            found = [_Best(len(ids), negatives) for _ in range(positives)]
            for scores, row_ids, same in _blocks(held, streamed):
                for w, best in enumerate(found):
                    best.add(scores, ~same & (scores <= most[:, w, None]) & (scores >= least[:, w, None]), row_ids)
            yield _candidates(ids, found)

    kind = "anchor_id long, score long, id long"
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    top = _grid(given, own, groups, chunks).mapInArrow(nearest, kind).withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives)
    top = top.drop("nth").checkpoint()
    known = top.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("scores"))
    others = _grid(given, own.join(known, "vec_id"), groups, chunks).mapInArrow(below, kind)
    return _in_windows(top, others, negatives, least_percent, most_percent)


def _in_windows(top: DataFrame, others: DataFrame, negatives: int, least_percent: int, most_percent: int) -> DataFrame:
    """One pass over positives and negatives in the order (anchor, falling score, id); it holds only the open windows."""
    both = top.withColumn("negative", F.lit(False)).unionByName(others.withColumn("negative", F.lit(True)))
    keyed = both.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    schema = pa.schema([(n, pa.int32() if n == "rank" else pa.int64()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []  # a window: the positive's id and score, and the negatives found
        for batch in batches:
            out = []
            for a, score, row, negative in zip(*(batch[c].to_pylist() for c in ("anchor_id", "score", "id", "negative"))):
                if a != anchor:
                    anchor, windows = a, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                windows = [w for w in windows if w[2] < negatives and 100 * score >= least_percent * w[1]]
                for w in windows:
                    if 100 * score <= most_percent * w[1]:
                        w[2] += 1
                        out.append((a, w[0], w[2], row, w[1], score))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), schema.types)] if out else [pa.array([], t) for t in schema.types], schema=schema)

    return keyed.mapInArrow(run, ", ".join(f"{n} {'int' if n == 'rank' else 'long'}" for n in names))
