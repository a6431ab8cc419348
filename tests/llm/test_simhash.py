"""Fingerprints, bit-sliced comparison and components against plain versions."""

from __future__ import annotations

import numpy as np
import xxhash

from eventide.llm.components import connected_components
from eventide.llm.simhash import keep_one_of_each, link_fingerprints, near_duplicates, within_radius


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: list[int], radius: int) -> list[int]:
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def near_values(rng, centres: int, each: int) -> np.ndarray:
    out = []
    for c in rng.integers(0, 1 << 63, centres, dtype=np.uint64):
        for _ in range(each):
            for b in rng.integers(0, 64, rng.integers(0, 4)):
                c = c ^ np.uint64(1 << int(b))
            out.append(c)
    return np.unique(np.array(out, np.uint64))


def test_within_radius_is_the_hamming_distance():
    rng = np.random.default_rng(1)
    for radius in (0, 1, 2, 3, 5):
        values = near_values(rng, 9, 20)
        a, b = within_radius(values[:50], values, radius)
        assert set(zip(a.tolist(), b.tolist())) == {
            (i, j) for i, x in enumerate(values[:50].tolist()) for j, y in enumerate(values.tolist()) if (x ^ y).bit_count() <= radius
        }


def test_links_connect_what_plain_comparison_connects(spark):
    values = near_values(np.random.default_rng(2), 12, 8)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = {r.node: r.root for r in connected_components(link_fingerprints(frame, 2)).collect()}
    signed = values.view(np.int64).tolist()
    want = plain_components(values.tolist(), 2)
    groups = lambda keys: {frozenset(v for v, k in zip(signed, keys) if k == key) for key in set(keys)}
    assert groups([found.get(v, v) for v in signed]) == groups(want)


def test_long_chain_is_one_component(spark):
    chain = spark.range(200).selectExpr("id + 1 AS a", "id AS b")
    assert {(r.node, r.root) for r in connected_components(chain).collect()} == {(i, 0) for i in range(1, 201)}


def test_documents_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(70000))
    rows = [(5, "One two three four"), (3, "one TWO three\tfour"), (9, None), (8, " \n "), (None, "É éa xx yy"), (1, "alone"), (1, "alone"), (2, long), (4, "É Éa xx yy")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS fingerprint", "1 AS row")
    got = sorted(((r.doc_id or 0, r.fingerprint, r.component_id) for r in near_duplicates(frame).collect()), key=str)
    first = {5: 3, 3: 3, 9: 8, 8: 8, 0: None, 1: 1, 2: 2, 4: 4}
    assert got == sorted(((d or 0, f"{plain_fingerprint(t):016x}", first[d or 0]) for d, t in rows), key=str)
    kept = keep_one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 8]


def test_one_row_stays_for_each_component(spark):
    rows = [(None, "red green blue"), (None, "one two three"), (None, "One two three"), (None, "north south east"), (7, "spring summer autumn"), (7, "iron copper tin"), (7, "Iron copper tin"), (6, "north south east"), (None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted(((r.doc_id or 0, (r.text or "").lower()) for r in kept))
    assert got == [(0, ""), (0, "one two three"), (0, "red green blue"), (6, "north south east"), (7, "iron copper tin"), (7, "spring summer autumn")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == [] and keep_one_of_each(empty).collect() == []
