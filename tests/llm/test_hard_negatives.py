"""Hard negatives against plain loops over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows: list[tuple]) -> set[tuple]:
    """All results, from a sorted list of every pair."""
    valid = {}
    for i, vector, label in sorted((r for r in rows if None not in r and None not in r[1] and all(map(math.isfinite, r[1]))), key=lambda r: (r[0], r[2], r[1])):
        valid.setdefault(i, ([math.floor(256 * x) for x in vector], label))
    out = set()
    for a, (vector, label) in valid.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in valid.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out |= {(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("anchors, copies", [(1 << 14, 0), (7, 60)])
def test_equals_plain_loops(spark, monkeypatch, anchors, copies):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "SCORES", 100)
    rng = random.Random(anchors)
    single = lambda x: round(x * 1024) / 1024  # exact in single precision
    rows = [(i, [single(rng.gauss(0.2, 0.4)) for _ in range(4)], rng.randrange(3)) for i in range(150)]
    rows += [(1000 + i, rows[5][1], rng.randrange(3)) for i in range(copies)]
    rows += [(200, None, 1), (205, [0.5, None, 0.1, 0.1], 1), (210, [0.5, float("nan"), 0.0, 0.0], 1), (215, [0.5, float("inf"), 0.0, 0.0], 0), (220, [0.1] * 4, None)]
    rows += [(225, [0.0] * 4, 1), (230, [], 2), (235, [0.5, 0.25], 2), (240, [3.0e6] * 4, 2), (None, [0.5] * 4, 1)]
    rows += rows[:20] + [(3, rows[3][1], 2), (10, [0.25] * 4, 0)]
    rng.shuffle(rows)
    rows = [(i, v, l) for i, v, l in rows]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x")), F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain(rows)


def test_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
