"""The size-aware shingle join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from eventide.llm import shingle_join
from eventide.llm.shingle_join import best_boundary, common_in_heads, head_size, similar_documents

SCHEMA = "doc_id long, text string, n string"


def plain_set(text: str | None) -> frozenset:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def plain_components(rows: list[tuple], percent: int) -> list[tuple]:
    sets = [plain_set(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    named = {}
    for i, row in enumerate(rows):
        named.setdefault(find(i), []).append(row[0])
    least = {r: min((d for d in ids if d is not None), default=None) for r, ids in named.items()}
    return sorted(((r[0], len(s), r[0] if not s else least[find(i)]) for i, (r, s) in enumerate(zip(rows, sets))), key=repr)


def near_copies(rng: random.Random, families: int) -> list[str]:
    """Made-up texts: families of copies with few words changed, some with a passage that many share."""
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = []
    for _ in range(families):
        base = rng.choices(vocabulary, k=rng.choice([3, 8, 11, 12, 13, 25, 60, 120, 300]))
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + len(base) // 40)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randrange(2)] = rng.choices(vocabulary, k=rng.randrange(1, 3))
            texts.append(" ".join(copy) + (" " + passage if rng.random() < 0.3 else ""))
    return texts


@pytest.mark.parametrize("percent, key_cost, part", [(90, 100, 4096), (75, 0, 3)])
def test_equals_all_pairs(spark, monkeypatch, percent, key_cost, part):
    monkeypatch.setattr(shingle_join, "KEY_COST", key_cost)
    monkeypatch.setattr(shingle_join, "PART", part)
    rng = random.Random(percent + 1)
    texts = near_copies(rng, 60) + [None, "", " \n\t", "one", "ONE", "one two", "One  two\n", "a " * 50, "A " * 70, "long " + "x" * 100_000]
    rows = [(i, t, "given") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    rows += rows[:15] + [(3, "another text under a known id", None), (None, texts[0], None), (None, "without any id at all", None)]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), similarity_percent=percent).collect()
    assert sorted((tuple(r) for r in found), key=repr) == plain_components(rows, percent)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("percent", [60, 75, 90, 97])
def test_heads_of_similar_sets_have_enough_in_common(percent):
    rng = random.Random(percent)
    for _ in range(3000):
        common = rng.randrange(1, 150)
        more = rng.randrange(0, common * (100 - percent) // percent + 1)
        own = rng.randrange(0, more + 1)
        tokens = rng.sample(range(10_000), common + more)
        a, b = tokens[: common + own], tokens[:common] + tokens[common + own :]
        heads = [set(sorted(s)[: head_size(len(s), percent)]) for s in (a, b)]
        assert len(heads[0] & heads[1]) >= min(common_in_heads(len(s), percent) for s in (a, b))


def test_boundary_between_subsets_and_lists():
    assert best_boundary([]) == 0
    assert best_boundary([(10, 1.0, 9.0), (100, 50.0, 60.0), (1000, 900.0, 20.0)]) == 100
    assert best_boundary([(10, 5.0, 1.0), (20, 9.0, 1.0)]) == 0
