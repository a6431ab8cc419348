"""Benchmark search against exhaustive scoring and planted items."""

from __future__ import annotations

import random

import numpy as np

from eventide.llm import decontamination
from eventide.llm.decontamination import Index, find_leaks, without_leaks


def made_items(rng: random.Random, count: int) -> list[tuple[int, str]]:
    words = [f"t{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(4, 150))) for _ in range(count)]
    return [(i, t if i % 2 else t + "\n" + " ".join(rng.choices(words, k=rng.randint(1, 9)))) for i, t in enumerate(texts)]


def test_search_finds_all_above_the_threshold():
    rng = random.Random(3)
    for threshold in (0.15, 0.3, 0.6):
        index = Index(made_items(rng, 300), threshold)
        blocks, terms, passages = [], [], []
        for p in range(120):
            part = rng.randrange(len(index.owner))
            own = [t for t, (ids, _) in enumerate(index.postings) if part in ids]
            passages.append(set(rng.sample(own, rng.randint(1, len(own))) + rng.choices(range(len(index.postings)), k=30)))
            terms += passages[-1]
            blocks += [2 * p + 1] * len(passages[-1])
        promising = set(index.promising(np.array(terms), np.array(blocks)).tolist())
        for p, passage in enumerate(passages):
            scores = np.zeros(len(index.owner))
            for t in passage:
                ids, weights = index.postings[t]
                scores[ids] += weights
            want = {i: round(s, 9) for i, s in enumerate(scores) if s >= threshold}
            assert {i: round(s, 9) for i, s in index.search(passage)} == want
            assert not want or 2 * p + 1 in promising


def test_planted_items_are_found_and_others_left(spark):
    rng = random.Random(4)
    items = made_items(rng, 60)
    filler = lambda n: " ".join(rng.choices([f"t{i}" for i in range(1, 400)], k=n))
    rows = [(i, f"{filler(rng.randint(0, 300))} {text.upper() if i % 3 else text}! {filler(200)}") for i, text in items]
    clean = [(1000 + i, filler(400)) for i in range(60)] + [(2000, None), (2001, ""), (None, "t1 t2")]
    docs = spark.createDataFrame(rows + clean, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS id")
    benchmark = spark.createDataFrame(items + [(99, None), (98, "  ")], "item_id long, text string")
    found = find_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in items}
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(d) for d, _ in clean)


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(20, 60)))) for i in range(60)]
    docs = [(i, "start " + " ".join(text.split()[: rng.randint(12, 50)]) + " end") for i, text in items]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")

    def found():
        return {(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(*frames, overlap=0.5).collect()}

    whole = found()
    assert any(score < 0.99 for score in whole.values())
    monkeypatch.setattr(decontamination, "INDEX_WORDS", 400)
    assert found() == whole


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert find_leaks(docs.limit(0), benchmark).collect() == []
    assert find_leaks(docs, benchmark.limit(0)).collect() == []
    assert find_leaks(docs, benchmark).count() == 1
