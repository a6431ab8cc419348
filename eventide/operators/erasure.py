"""Removing users who were deleted at the source from all stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.dedup import latest_by_key
from eventide.sources.changes import SOURCE_DB, SOURCE_TABLE, change_key, of_table
from eventide.sources.store import Store


def deleted_users(changes: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE) -> DataFrame:
    """``user_id`` of every user whose latest change is a delete; one created again later is not among them."""
    keyed = of_table(changes, db, table).where(F.col("op").isNotNull()).select(change_key().alias("user_id"), "change_seq", "op")
    latest = latest_by_key(keyed.where(F.col("user_id").isNotNull()), ["user_id"], ["change_seq"])
    return latest.where(F.col("op") == "d").select("user_id")


def erase_users(store: Store, users: DataFrame, tables: Mapping[str, tuple[T.StructType, tuple[str, ...]]], counts: Mapping[str, list[str]]) -> DataFrame:
    """Remove all rows of ``users`` from the monthly ``tables``; return how many each user had.

    ``tables`` gives each table's schema and sort key; ``counts`` names the
    columns of the record and the tables they add up. Every user has a row in the
    record, also one without any rows. Only months that hold such rows are written
    again, and all tables lose the users at once. The record is kept in the store.
    A second run finds nothing to remove.
    """
    run = store.run()
    users = users.distinct().persist()
    try:
        hits = None
        for name, (schema, _) in tables.items():
            found = store.read(name, schema).select("user_id", "month").join(users, "user_id", "left_semi")
            found = found.groupBy("user_id", "month").agg(F.count("*").alias("n_rows")).withColumn("name", F.lit(name))
            hits = found if hits is None else hits.unionByName(found)
        hits = hits.persist()
        try:
            months: dict[str, list[int]] = {}
            for r in hits.select("name", "month").distinct().collect():
                months.setdefault(r["name"], []).append(r["month"])
            for name, touched in months.items():
                schema, sort_cols = tables[name]
                run.replace(name, store.read(name, schema, touched).join(users, "user_id", "left_anti"), touched, sort_cols)
            sums = [F.coalesce(F.sum(F.when(F.col("name").isin(names), F.col("n_rows"))), F.lit(0)).alias(c) for c, names in counts.items()]
            record = users.join(hits, "user_id", "left").groupBy("user_id").agg(*sums)
            report = run.report("erased_users", record)  # before the removal can be seen
            run.commit()
            return report
        finally:
            hits.unpersist()
    finally:
        users.unpersist()

