"""Mending the stored dimension where it lags behind the source."""

from __future__ import annotations

import datetime as dt

import pytest

from eventide.operators.users import build_dimension
from eventide.plans.common import Job
from eventide.plans.upkeep import DIMENSION_TABLE, heal_dimension, store_dimension
from eventide.schemas import DIMENSION_COLUMNS, USER_PROFILES
from eventide.sources.store import Store


def users_of(df):
    return {r[0]: tuple(r)[1:] for r in df.select(*DIMENSION_COLUMNS).collect()}


def check(store, source):
    before, there = users_of(store.read(DIMENSION_TABLE, USER_PROFILES)), users_of(source)
    want = {}
    for user, values in there.items():
        if before.get(user) != values:
            want.setdefault(user // 100, []).append((user, user not in before))
    want = {(b, min(u)[0], max(u)[0], sum(m for _, m in u), sum(not m for _, m in u)) for b, u in want.items()}
    versions = store.versions(DIMENSION_TABLE)
    assert {tuple(r) for r in heal_dimension(store, source).collect()} == want
    after = store.read(DIMENSION_TABLE, USER_PROFILES)
    assert users_of(after) == before | there and after.count() == len(before | there)
    touched = {p for p, v in store.versions(DIMENSION_TABLE).items() if versions.get(p) != v}
    assert touched == {b * 100 // 1_000_000 % 1000 for b, *_ in want}
    commits = store.commits()
    assert heal_dimension(store, source).isEmpty() and store.commits() == commits
    return want


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_healing_of_tables(spark, request, folder):
    job = Job(spark, request.getfixturevalue(folder), "test_healing")
    store = Store(spark, job.path("warehouse"))
    store_dimension(store, build_dimension(job.table("user_changes")))
    assert check(store, job.table("user_profiles"))


def test_nulls_negative_ids_and_parts(spark, odd):
    """Made-up users: a value moves from one column to the next, and ids lie far apart."""
    day = dt.date(2024, 1, 1)
    store = Store(spark, Job(spark, odd, "test_healing").path("warehouse"))
    frame = lambda rows: spark.createDataFrame(rows, USER_PROFILES)
    store_dimension(store, frame([(1, day, "x", None), (2, None, None, None), (-1, day, "a", "b"), (5_000_000, day, "a", "b"), (7_000_001, day, "a", "b")]))
    found = check(store, frame([(1, day, None, "x"), (2, None, None, None), (-1, day, "A", "b"), (-100, day, "a", "b"), (5_000_000, day, "a", "b"), (5_000_001, day, "", None)]))
    assert found == {(0, 1, 1, 0, 1), (-1, -100, -1, 1, 1), (50_000, 5_000_001, 5_000_001, 1, 0)}
