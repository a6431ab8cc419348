"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the hashes of its word shingles, so similar texts differ in few bits.
Documents whose fingerprints differ in at most ``radius`` bits are linked, and
links join documents into components.

Fingerprints within the radius agree on two of ``radius + 2`` groups of bits at
least. Those pairs of groups are the keys of the search: only fingerprints that
share one are compared. Each task compares its fingerprints 64 at a time with
bit planes (see ``within_radius``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.llm.components import connected_components

SEED = 42
#: Fingerprints of one key that a task compares at most; larger keys are cut into pairs of parts.
PART = 4096


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Majority vote per bit over the XXH64 of all word shingles; 0 for a text without words.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = zip(*(words[at + i : min(n, at + (1 << 16)) + i] for i in range(shingle))) if n > 1 else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in part], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """All columns but ``text``, and ``fingerprint`` (the 64 bits as a signed long), of every row; a null text counts as empty."""
    kept = docs.drop("text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pa.record_batch([*(batch[c] for c in kept.names), pa.array(found.view(np.int64))], [*kept.names, "fingerprint"])

    schema = StructType([*kept, StructField("fingerprint", LongType())])
    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, schema)


def within_radius(queries: np.ndarray, stored: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, stored) of fingerprints that differ in at most ``radius`` bits.

    The stored fingerprints lie bit-sliced: word w of plane b has bit b of
    fingerprints 64w to 64w + 63. One XOR compares a query's bit with 64
    fingerprints, and carry-save counters, also one bit per fingerprint and
    plane, add it to 64 distances. They start so that they overflow beyond the
    radius. A word whose 64 fingerprints have all overflowed is abandoned.
    """
    blocks = -(-len(stored) // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[: len(stored)] = stored
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sliced = np.packbits(bits.T.reshape(64, blocks, 64), axis=2, bitorder="little")
    planes = np.ascontiguousarray(sliced).view("<u8")[:, :, 0]
    full = ~np.uint64(0)
    query = np.repeat(np.arange(len(queries)), blocks)
    block = np.tile(np.arange(blocks), len(queries))
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    counters = [np.full(len(query), full if start >> i & 1 else 0, np.uint64) for i in range(width)]
    over = np.zeros(len(query), np.uint64)
    if len(stored) % 64:
        over[block == blocks - 1] = full << np.uint64(len(stored) % 64)
    both = np.concatenate([queries, stored])
    varying = int(np.bitwise_or.reduce(both ^ both[0])) if len(both) else 0
    for count, bit in enumerate(b for b in range(64) if varying >> b & 1):
        own = np.where(queries[query] >> np.uint64(bit) & np.uint64(1), full, np.uint64(0))
        carry = planes[bit][block] ^ own
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if count % 4 == 3:
            live = over != full
            if not live.all():
                query, block, over = query[live], block[live], over[live]
                counters = [c[live] for c in counters]
    near = np.unpackbits(np.ascontiguousarray(~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, lane = np.nonzero(near)
    return query[row], block[row] * 64 + lane


def _roots(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of one key, an index in its component among them (links within the radius)."""
    root = np.arange(len(values))
    step = max(1, (1 << 22) // len(values))
    for at in range(0, len(values), step):
        a, b = within_radius(values[at : at + step], values, radius)
        a = a + at
        a, b = a[b < a], b[b < a]
        while len(a):
            ra, rb = root[a], root[b]
            open_ = ra != rb
            if not open_.any():
                break
            a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
    return root


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other, directly or by others.

    ``distinct`` has each ``fingerprint`` once. Per key at most one link is
    returned for each fingerprint, not one for each pair.
    """
    groups = radius + 2
    edges = [64 * i // groups for i in range(groups + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(groups)]
    signed = [(m ^ (1 << 63)) - (1 << 63) for m in (masks[i] | masks[j] for i, j in combinations(range(groups), 2))]
    keys = F.array(*[F.struct(F.lit(i).alias("key"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    keyed = distinct.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.key", "k.bits")
    shared = keyed.groupBy("key", "bits").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART).cast("int")
    mine = F.pmod(F.hash("fingerprint"), parts)
    keyed = (
        keyed.join(shared, ["key", "bits"])
        .withColumns({"parts": parts, "mine": mine})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("fingerprint", "key", "bits", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
    )
    by = ["key", "bits", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 5), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.column_stack([batch[c].to_numpy() for c in ("fingerprint", *by)])])
            starts = np.flatnonzero((held[1:, 1:] != held[:-1, 1:]).any(1)) + 1
            if len(starts):
                yield from links(held[: starts[-1]], starts[:-1])
                held = held[starts[-1] :]
        if len(held):
            yield from links(held, np.empty(0, int))

    def links(rows: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in np.split(rows[:, 0], starts):
            root = _roots(group.view(np.uint64), radius)
            linked = root != np.arange(len(group))
            a.append(group[linked])
            b.append(group[root[linked]])
        yield pa.record_batch([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])

    return keyed.repartition(*by).sortWithinPartitions(*by).mapInArrow(run, "a long, b long")


def _with_roots(distinct: DataFrame, radius: int) -> DataFrame:
    """``distinct``, which has each ``fingerprint`` once, with the ``root`` of each one's component."""
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), radius))
    root = F.coalesce("root", "fingerprint").alias("root")
    return distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(*distinct.columns, root)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to. Repeated
    rows return as often as they occur. Null and empty texts have the
    fingerprint zero and link like any other; a component whose ids are all
    null has a null ``component_id``.
    """
    rows = fingerprints(docs.select("doc_id", "text"), shingle).checkpoint()
    rooted = _with_roots(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), radius)
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = rooted.join(components, "root").select("fingerprint", "component_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return rows.join(ids, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` for each component of near duplicates: that of the smallest ``doc_id``.

    Rows without a ``doc_id`` come after all others. Which texts are alike
    decides alone, so different texts stay even if they share a ``doc_id`` or have none.
    """
    digest = F.md5(F.coalesce("text", F.lit("")))
    rows = fingerprints(docs.select("doc_id", digest.alias("digest"), "text"), shingle).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first")
    rooted = _with_roots(rows.groupBy("fingerprint").agg(first), radius)
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.doc_id").alias("kept_id"), F.col("first.digest").alias("kept_digest"))
    packed = docs.select(F.col("doc_id").alias("id"), digest.alias("digest"), F.struct("*").alias("row"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    return packed.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
