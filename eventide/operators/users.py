"""The user dimension: building it from the change feed, its history and repairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import epoch_days_to_date
from eventide.operators.dedup import latest_by_key
from eventide.schemas import DIMENSION_COLUMNS, USER_IMAGE
from eventide.sources.changes import (
    SOURCE_DB,
    SOURCE_TABLE,
    UPSERT_OPS,
    change_key,
    distinct_deliveries,
    of_table,
)


def _user_columns(image: str = "after") -> list:
    return [
        F.col(f"{image}.user_id").alias("user_id"),
        epoch_days_to_date(F.col(f"{image}.signup_date")).alias("signup_date"),
        F.col(f"{image}.city").alias("city"),
        F.col(f"{image}.device_type").alias("device_type"),
    ]


def latest_user_rows(changes: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE) -> DataFrame:
    """Per user, the newest image among the r, c and u changes, with its ``change_seq``."""
    upserts = of_table(changes, db, table).where(
        F.col("op").isin(*UPSERT_OPS) & F.col("after.user_id").isNotNull()
    )
    latest = latest_by_key(
        upserts.select(F.col("after.user_id").alias("_key"), "change_seq", "after"),
        ["_key"],
        ["change_seq"],
    )
    return latest.select(*_user_columns(), "change_seq")


def build_dimension(changes: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE) -> DataFrame:
    """Current user rows from the change feed, ignoring deletes.

    Deletes and tombstones drop out before choosing, so a deleted user keeps
    its last image. The greatest ``change_seq`` per ``after.user_id`` wins,
    which makes the result independent of batch boundaries and redeliveries.
    """
    return latest_user_rows(changes, db, table).select(*DIMENSION_COLUMNS)


def build_dimension_with_deletes(changes: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE) -> DataFrame:
    """Current user rows where a delete removes the user until a later create."""
    keyed = of_table(changes, db, table).where(F.col("op").isin(*UPSERT_OPS, "d"))
    keyed = keyed.select(change_key().alias("_key"), "change_seq", "op", "after").where(
        F.col("_key").isNotNull()
    )
    latest = latest_by_key(keyed, ["_key"], ["change_seq"])
    return latest.where(F.col("op") != "d").select(*_user_columns())


def merge_snapshot(changes: DataFrame, chunks: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE) -> DataFrame:
    """The user dimension from a snapshot read in chunks while changes went on.

    ``chunks`` are source rows with ``low``, the feed's position just before their
    chunk was read; ``changes`` are all since before the first chunk. A row is at
    least as new as ``low``, so it beats changes up to there, and any later
    change of its user beats it, whether the row already shows that change or
    not. A delete removes the user until a later create. Redelivered changes and
    chunks read twice change nothing.
    """
    read = chunks.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_key"), F.col("low").alias("_seq"), F.lit(1).alias("_read"), F.lit("r").alias("op"), F.struct(*DIMENSION_COLUMNS).alias("_row")
    )
    fed = of_table(changes, db, table).where(F.col("op").isin(*UPSERT_OPS, "d")).select(
        change_key().alias("_key"), F.col("change_seq").alias("_seq"), F.lit(0).alias("_read"), "op", F.struct(*_user_columns()).alias("_row")
    )
    latest = latest_by_key(fed.where(F.col("_key").isNotNull()).unionAll(read), ["_key"], ["_seq", "_read"])
    return latest.where(F.col("op") != "d").select("_row.*")


# Width, in change_seq offsets, of the slices a user's history is split into.
HISTORY_BUCKET = 1_000_000


def dimension_history(
    changes: DataFrame,
    db: str = SOURCE_DB,
    table: str = SOURCE_TABLE,
    bucket_width: int = HISTORY_BUCKET,
) -> DataFrame:
    """Version history per user with validity intervals.

    Rows are ordered by ``change_seq``; each r, c or u row opens version 1, 2,
    ... valid from its ``ts_ms`` until the ``ts_ms`` of the user's next row of
    any operation. A delete opens no version but closes the previous one.

    A user's rows are windowed in slices of ``bucket_width`` consecutive
    offsets (``change_seq`` is unique once redeliveries are dropped, so a slice
    holds at most that many rows), which keeps a user with a large share of
    the feed from landing in one task. A per-user window over the much smaller
    slice summaries then carries the version count and the next row's time
    across slice boundaries.
    """
    rows = distinct_deliveries(
        of_table(changes, db, table).where(F.col("op").isin(*UPSERT_OPS, "d"))
    ).select(change_key().alias("user_key"), "change_seq", "op", "ts_ms", "after")
    rows = rows.where(F.col("user_key").isNotNull()).withColumn(
        "_slice", F.expr(f"change_seq div {int(bucket_width)}")
    )
    is_version = F.when(F.col("op") != "d", 1).otherwise(0)
    in_slice = Window.partitionBy("user_key", "_slice").orderBy("change_seq")
    rows = rows.select(
        "*",
        F.lead("ts_ms").over(in_slice).alias("_next_ts_in"),
        F.lead("change_seq").over(in_slice).isNull().alias("_last_in_slice"),
        F.sum(is_version).over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_v_in"),
    )
    slices = rows.groupBy("user_key", "_slice").agg(
        F.min_by("ts_ms", "change_seq").alias("_first_ts"),
        F.sum(is_version).alias("_versions"),
    )
    across = Window.partitionBy("user_key").orderBy("_slice")
    slices = slices.select(
        "user_key",
        "_slice",
        F.lead("_first_ts").over(across).alias("_next_slice_ts"),
        F.coalesce(
            F.sum("_versions").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_v_before"),
    )
    joined = rows.join(slices, ["user_key", "_slice"])
    next_ts = F.when(F.col("_last_in_slice"), F.col("_next_slice_ts")).otherwise(F.col("_next_ts_in"))
    return joined.where(F.col("op") != "d").select(
        F.col("user_key").alias("user_id"),
        (F.col("_v_before") + F.col("_v_in")).cast("int").alias("version"),
        epoch_days_to_date(F.col("after.signup_date")).alias("signup_date"),
        F.col("after.city").alias("city"),
        F.col("after.device_type").alias("device_type"),
        "op",
        F.timestamp_millis("ts_ms").alias("valid_from"),
        F.timestamp_millis(next_ts).alias("valid_to"),
        next_ts.isNull().alias("is_current"),
    )


def snapshot_since(users: DataFrame, cutoff: dt.date) -> DataFrame:
    """Source users who signed up strictly after ``cutoff``, as snapshot changes.

    Null signup dates are left out. ``signup_date`` travels as epoch days and
    ``__op`` is 'r', the shape the change path consumes.
    """
    return users.where(F.col("signup_date") > F.lit(cutoff)).select(
        "user_id",
        F.unix_date("signup_date").alias("signup_date"),
        "city",
        "device_type",
        F.lit("r").alias("__op"),
    )


def extract_id_range(users: DataFrame, lo: int, hi: int, id_col: str = "user_id") -> DataFrame:
    """Every source row with ``lo <= id <= hi`` (the filter reaches the scan)."""
    return users.where(F.col(id_col).between(lo, hi))


def backfill_range(dimension: DataFrame, source: DataFrame, lo: int, hi: int, key: str = "user_id") -> DataFrame:
    """Repair the dimension for an id range from the source table.

    Source rows of the range win; every other dimension row stays, including
    range users the source no longer has. Applying it twice gives the same
    table, because the repaired rows equal their source rows.
    """
    extract = extract_id_range(source, lo, hi, key).select(*DIMENSION_COLUMNS)
    ranked = dimension.select(*DIMENSION_COLUMNS, F.lit(0).alias("_priority")).unionByName(
        extract.withColumn("_priority", F.lit(1))
    )
    return latest_by_key(ranked, [key], ["_priority"]).drop("_priority")


def snapshot_as_changes(snapshot: DataFrame, after_seq: DataFrame | int, ts_ms: int | None = None) -> DataFrame:
    """Snapshot rows shaped as change-feed rows newer than every existing change.

    ``after_seq`` is the greatest existing ``change_seq``, as a number or a
    one-row, one-column frame (evaluated as a scalar subquery). Each snapshot
    row takes a distinct offset above it, as a second connector writing to the
    same topic would; offsets are assigned per partition, without a global
    ordering step.
    """
    base = F.lit(after_seq).cast("long") if isinstance(after_seq, int) else after_seq.scalar()
    seq = base + 1 + F.monotonically_increasing_id()
    stamp = F.lit(ts_ms).cast("long") if ts_ms is not None else F.unix_millis(F.current_timestamp())
    image = F.struct(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("signup_date").cast("int").alias("signup_date"),
        F.col("city").alias("city"),
        F.col("device_type").alias("device_type"),
    )
    return snapshot.select(
        seq.cast("long").alias("change_seq"),
        F.concat(F.lit("Struct{user_id="), F.col("user_id").cast("string"), F.lit("}")).alias("msg_key"),
        F.col("__op").alias("op"),
        stamp.alias("ts_ms"),
        F.struct(
            F.lit(SOURCE_DB).alias("db"),
            F.lit(SOURCE_TABLE).alias("table"),
            stamp.alias("ts_ms"),
            F.lit("true").alias("snapshot"),
        ).alias("source"),
        F.lit(None).cast(USER_IMAGE).alias("before"),
        image.alias("after"),
    )


def reconcile(source: DataFrame, target: DataFrame, key: str = "user_id") -> DataFrame:
    """Keys that are missing from, extra in, or changed in the target."""
    return compare(source, target, key).where(F.col("status").isNotNull())


def compare(source: DataFrame, target: DataFrame, key: str = "user_id") -> DataFrame:
    """Every key of either side with its ``status``, null where both agree.

    Values compare exactly and two nulls count as equal.
    """
    values = [c for c in source.columns if c != key]
    s = source.select(key, F.struct(*values).alias("_s"), F.lit(True).alias("_in_s"))
    t = target.select(key, F.struct(*values).alias("_t"), F.lit(True).alias("_in_t"))
    joined = s.join(t, key, "full_outer")
    status = (
        F.when(F.col("_in_t").isNull(), F.lit("missing"))
        .when(F.col("_in_s").isNull(), F.lit("extra"))
        .when(~F.col("_s").eqNullSafe(F.col("_t")), F.lit("changed"))
    )
    return joined.select(key, status.alias("status"))


# Zero-width joiner and non-joiner, which some city names carry invisibly.
ZERO_WIDTH = "[\u200c\u200d]"


def city_key(city):
    """A comparison key for city spellings: zero-width marks removed, trimmed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(city, ZERO_WIDTH, "")))


def city_spelling_variants(users: DataFrame) -> DataFrame:
    """City spellings that share a comparison key with another spelling.

    One row per (city_key, city) where the key has two or more distinct raw
    spellings: ``users``, the users holding that spelling, and ``variants``,
    the key's number of spellings.
    """
    per_spelling = (
        users.where(F.col("city").isNotNull())
        .groupBy(city_key(F.col("city")).alias("city_key"), "city")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    variants = per_spelling.groupBy("city_key").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)
    return per_spelling.join(variants, "city_key").select("city_key", "city", "users", "variants")
