"""Finding benchmark items inside training documents.

The benchmark becomes an inverted index with BM25 weights. Every passage of
every document queries it, and all items that score above the threshold are
retrieved. Each is then verified: its question and answer must reappear in the
document in runs of five words.

An item's weights are divided by their sum, so a passage that holds the whole
item scores 1 whatever the item's length.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored

#: Items are indexed in parts of at most so many words; passages are two parts long and start every part.
PART = 64
#: Postings in a block that shares one maximum weight.
BLOCK = 32
SHINGLE = 5
#: Benchmark words that one index holds at most. More items make more indexes, each searched by all documents.
INDEX_WORDS = 2_000_000

_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """A text's words without case (of A-Z) and ASCII punctuation."""
    return (text or "").encode().lower().translate(_PLAIN).split()


def _shingles(words: list[bytes], size: int = SHINGLE) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(size))))


def _split_item(text: str | None) -> tuple[list[bytes], list[bytes], list[Counter]]:
    """An item's question, its answer, and the word counts of its parts."""
    question, _, answer = (text or "").rstrip().rpartition("\n")
    question, answer = plain_words(question), plain_words(answer)
    if not question:
        question, answer = answer, []
    words = question + answer
    count = -(-len(words) // PART)
    return question, answer, [Counter(words[len(words) * i // count : len(words) * (i + 1) // count]) for i in range(count)]


def _count_parts(parts: Iterable[Counter]) -> Counter:
    """How many parts hold each word; the empty word stands for all parts, and None for all their words."""
    holders = Counter()
    for part in parts:
        holders.update(part.keys())
        holders[b""] += 1
        holders[None] += part.total()
    return holders


class Index:
    """BM25 inverted index of benchmark items with block maxima.

    ``holders`` are the counts of ``_count_parts`` over the whole benchmark if
    ``items`` are only some of it.
    """

    def __init__(self, items: Iterable[tuple[int, str]], threshold: float, k1: float = 1.2, b: float = 0.75, holders: dict | None = None):
        self.threshold = threshold
        self.items, self.owner, parts = [], [], []
        for item_id, text in items:
            question, answer, own = _split_item(text)
            if own:
                parts += own
                self.owner += [len(self.items)] * len(own)
                self.items.append((item_id, question, answer))
        holders = holders or _count_parts(parts)
        count, mean = holders.get(b"", 0), holders.get(None, 0) / max(1, holders.get(b"", 0))
        lists: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        for i, part in enumerate(parts):
            norm = k1 * (1 - b + b * part.total() / mean)
            weight = {w: math.log(1 + (count - holders[w] + 0.5) / (holders[w] + 0.5)) * n * (k1 + 1) / (n + norm) for w, n in part.items()}
            total = sum(weight.values())
            for word, value in weight.items():
                lists[word].append((i, value / total))
        self.terms = {word: t for t, word in enumerate(lists)}
        self.postings = [([i for i, _ in found], [w for _, w in found]) for found in lists.values()]
        self.block_max = [[max(w[i : i + BLOCK]) for i in range(0, len(w), BLOCK)] for _, w in self.postings]
        self.top = [max(m) for m in self.block_max]
        self._split_terms(len(parts))

    def _split_terms(self, parts: int) -> None:
        """Set the commonest terms aside as long as they add at most half the threshold to any part."""
        self.rest = np.zeros(parts)
        common = set()
        for t in sorted(range(len(self.postings)), key=lambda t: -len(self.postings[t][0])):
            ids, weights = self.postings[t]
            if len(ids) == 1 or (self.rest[ids] + weights).max() > self.threshold / 2:
                break
            self.rest[ids] += weights
            common.add(t)
        rare = [([], []) if t in common else p for t, p in enumerate(self.postings)]
        self.rare_from = np.cumsum([0] + [len(ids) for ids, _ in rare])
        self.rare_parts = np.array([i for ids, _ in rare for i in ids], np.int64)
        self.rare_weights = np.array([w for _, weights in rare for w in weights])

    def promising(self, terms: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Passages that may reach the threshold, by an upper bound of every part's score.

        ``terms`` are the known words of many documents and ``block`` the number
        of the PART-word stretch each stands in; passage i is stretches i and
        i + 1. This is the pivot test of the search below, done for all passages at once.
        """
        counts = self.rare_from[terms + 1] - self.rare_from[terms]
        first = np.repeat(self.rare_from[terms] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        key = np.repeat(block, counts) * len(self.rest) + self.rare_parts[first]
        key = np.concatenate([key, key - len(self.rest)])
        keys, place = np.unique(key, return_inverse=True)
        bound = np.bincount(place, np.tile(self.rare_weights[first], 2), len(keys)) + self.rest[keys % len(self.rest)]
        return np.unique(keys[bound >= self.threshold - 1e-9] // len(self.rest))

    def search(self, terms: set[int]) -> list[tuple[int, float]]:
        """All parts that score the threshold or more for a passage's distinct terms, by block-max WAND."""
        threshold, found = self.threshold - 1e-9, []
        # a cursor: current part, term, place in its postings
        cursors = sorted([self.postings[t][0][0], t, 0] for t in terms)
        while cursors:
            bound, pivot = 0.0, -1
            for k, (_, t, _) in enumerate(cursors):
                bound += self.top[t]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                break
            part = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == part:
                pivot += 1
            bound, until = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else math.inf
            for _, t, at in cursors[: pivot + 1]:
                ids = self.postings[t][0]
                block = at // BLOCK
                while block * BLOCK + BLOCK < len(ids) and ids[block * BLOCK + BLOCK - 1] < part:
                    block += 1
                bound += self.block_max[t][block]
                until = min(until, ids[min(len(ids), block * BLOCK + BLOCK) - 1] + 1)
            target = part
            if bound < threshold:
                target = max(part + 1, until)
            elif cursors[0][0] == part:
                score = sum(self.postings[t][1][at] for _, t, at in cursors[: pivot + 1])
                if score >= threshold:
                    found.append((part, score))
                target = part + 1
            moved = []
            for cursor in cursors[: pivot + 1]:
                ids = self.postings[cursor[1]][0]
                while cursor[2] < len(ids) and ids[cursor[2]] < target:
                    cursor[2] += 1
                if cursor[2] < len(ids):
                    cursor[0] = ids[cursor[2]]
                    moved.append(cursor)
            cursors = sorted(moved + cursors[pivot + 1 :])
        return found

    def leaks(self, texts: list[str | None], overlap: float) -> Iterator[tuple]:
        """(row, item_id, score, question_overlap, answer_overlap) of every verified item in a batch of texts."""
        if not self.items:
            return
        get = self.terms.get
        documents, terms, blocks, first = [], [], [], [0]
        for text in texts:
            words = plain_words(text)
            ids = np.array([get(w, -1) for w in words], np.int64)
            documents.append((ids, text))
            known = np.flatnonzero(ids >= 0)
            terms.append(ids[known])
            blocks.append(first[-1] + 1 + known // PART)
            first.append(first[-1] + 2 + len(ids) // PART)
        starts = np.array(first)
        scores: dict[tuple[int, int], float] = {}
        for passage in self.promising(np.concatenate(terms), np.concatenate(blocks)).tolist():
            row = int(np.searchsorted(starts, passage, "right")) - 1
            at = (passage - first[row] - 1) * PART
            for part, score in self.search(set(documents[row][0][max(0, at) : at + 2 * PART].tolist()) - {-1}):
                key = row, self.owner[part]
                scores[key] = max(score, scores.get(key, 0))
        held_row, held = None, {}
        for (row, item), score in sorted(scores.items()):
            if row != held_row:
                held_row, words, held = row, plain_words(documents[row][1]), {}
            item_id, *sides = self.items[item]
            hits, sizes = [], []
            for side in sides:
                size = min(SHINGLE, len(side))
                if size and size not in held:
                    held[size] = _shingles(words, size)
                wanted = _shingles(side, size) if size else set()
                hits.append(len(wanted & held[size]) if size else 0)
                sizes.append(len(wanted))
            if sum(hits) >= overlap * sum(sizes):
                yield row, item_id, score, hits[0] / sizes[0], hits[1] / sizes[1] if sizes[1] else None


def _count_benchmark(items: DataFrame) -> DataFrame:
    """``word``, ``parts`` and ``shards``: ``_count_parts`` of all items, and the shards that have each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_shard = defaultdict(list)
            for shard, text in zip(batch["shard"].to_pylist(), batch["text"].to_pylist()):
                by_shard[shard] += _split_item(text)[2]
            for shard, parts in by_shard.items():
                words, counts = zip(*_count_parts(parts).items()) if parts else ((), ())
                yield pa.record_batch([pa.array([shard] * len(words), pa.int64()), pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["shard", "word", "parts"])

    counted = items.select("shard", "text").mapInArrow(run, "shard long, word binary, parts long")
    return counted.groupBy("word").agg(F.sum("parts").alias("parts"), F.collect_set("shard").alias("shards"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``.

    An item's last line is its answer if it has several, the rest its question.
    At least ``overlap`` of the five-word runs of both together must occur in
    the document (a shorter question or answer is one run); the two shares are
    also returned, the answer's null if there is none. Null and empty texts
    hold and are no items. Repeated rows return as often as they occur.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = 1 + size // (INDEX_WORDS * 6)
    items = items.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("long"))
    # a word is as rare, and a part as long, as in the whole benchmark, whichever index has it
    counted = stored(_count_benchmark(items), "benchmark_words") if shards > 1 else None

    def search(shard: int) -> DataFrame:
        own = items.where(F.col("shard") == shard).select("item_id", "text").collect()
        holders = None
        if counted is not None:
            known = counted.where(F.array_contains("shards", F.lit(shard).cast("long"))).collect()
            holders = {None if r.word is None else bytes(r.word): r.parts for r in known}
        index = docs.sparkSession.sparkContext.broadcast(Index(sorted(map(tuple, own), key=str), threshold, holders=holders))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 512):
                    rows = batch.slice(at, 512)
                    found = list(index.value.leaks(rows["text"].to_pylist(), overlap))
                    if found:
                        row, *values = zip(*found)
                        types = (pa.int64(), *[pa.float64()] * 3)
                        columns = [pa.array(v, t) for v, t in zip(values, types)]
                        yield pa.record_batch([rows["doc_id"].take(pa.array(row)), *columns], names)

        names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
        schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
        return docs.select("doc_id", "text").mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, map(search, range(shards)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """``docs`` without those that contain a benchmark item; all rows of a ``doc_id`` go together."""
    leaks = find_leaks(docs, benchmark, threshold, overlap).select(F.col("doc_id").alias("leaked_id")).distinct()
    packed = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    return packed.join(leaks, F.col("id").eqNullSafe(F.col("leaked_id")), "left_anti").select("row.*")
