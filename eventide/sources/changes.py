"""Change-feed messages of the user table: decoding and flattening.

A change is the usual capture envelope: ``before`` and ``after`` row images,
``op`` (r snapshot, c create, u update, d delete, null for a tombstone),
``ts_ms`` (connector clock) and ``source`` (database, table and commit time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import epoch_days_to_date
from eventide.schemas import USER_CHANGES

SOURCE_DB = "mydb"
SOURCE_TABLE = "users"
UPSERT_OPS = ("r", "c", "u")

# Registry-framed Avro: one magic byte and a four-byte schema id precede the body.
AVRO_FRAME_BYTES = 5


def of_table(changes: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE) -> DataFrame:
    """Changes captured from one table; tombstones (no source) drop out."""
    return changes.where((F.col("source.db") == db) & (F.col("source.table") == table))


def change_key() -> Column:
    """Key of a change: ``after.user_id``, or ``before.user_id`` for a delete."""
    return F.when(F.col("op") == "d", F.col("before.user_id")).otherwise(F.col("after.user_id"))


def image_key() -> Column:
    """User a change touches: ``after.user_id``, or ``before.user_id`` when there is no new image."""
    return F.when(F.col("after").isNull(), F.col("before.user_id")).otherwise(F.col("after.user_id"))


def distinct_deliveries(changes: DataFrame) -> DataFrame:
    """One row per ``change_seq``: redelivered messages are whole-row copies."""
    return changes.dropDuplicates(["change_seq"])


def flatten_changes(changes: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE, deletes: str = "ignore") -> DataFrame:
    """The flat row the warehouse consumes: new image, ``__op`` and both capture times.

    With ``deletes="ignore"`` (the default) deletes and tombstones are
    dropped; with ``deletes="keep"`` a delete stays as a row carrying the key
    of its old image and ``__op = 'd'``, for readers that remove deleted keys.
    Repeats are kept, one row per message.
    """
    if deletes not in ("ignore", "keep"):
        raise ValueError("deletes must be 'ignore' or 'keep'")
    ops = UPSERT_OPS if deletes == "ignore" else (*UPSERT_OPS, "d")
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return of_table(changes, db, table).where(F.col("op").isin(*ops)).select(
        "change_seq",
        F.when(F.col("op") == "d", F.col("before.user_id")).otherwise(F.col("after.user_id")).alias("user_id"),
        F.when(F.col("op") != "d", image.getField("signup_date")).alias("signup_date"),
        F.when(F.col("op") != "d", image.getField("city")).alias("city"),
        F.when(F.col("op") != "d", image.getField("device_type")).alias("device_type"),
        F.col("op").alias("__op"),
        F.col("source.ts_ms").alias("__EVENT_TS"),
        F.col("ts_ms").alias("__KAFKA_EVENT_TS"),
    )


def project_users(flat: DataFrame) -> DataFrame:
    """User columns of flat changes, epoch days turned into a date."""
    return flat.select(
        "user_id",
        epoch_days_to_date("signup_date").alias("signup_date"),
        "city",
        "device_type",
    )


def decode_json_changes(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Change envelopes from JSON text messages with the declared envelope schema."""
    env = F.from_json(F.col(value_col).cast("string"), USER_CHANGES)
    return raw.select(env.alias("_e")).select("_e.*")


def read_change_feed(raw: DataFrame, fmt: str = "table", avro_schema_json: str | None = None, value_col: str = "value") -> DataFrame:
    """Change envelopes from a batch or streaming source, whatever their encoding.

    ``fmt="table"`` takes rows already in envelope shape (as stored), ``"json"``
    decodes a text ``value`` column and ``"avro"`` a registry-framed binary one
    (this needs ``spark-avro`` and the writer schema).
    """
    if fmt == "table":
        return raw.select(*USER_CHANGES.fieldNames())
    if fmt == "json":
        return decode_json_changes(raw, value_col)
    if fmt == "avro":
        if not avro_schema_json:
            raise ValueError("avro decoding needs the writer schema")
        return decode_avro_changes(raw, avro_schema_json, value_col)
    raise ValueError(f"unknown change feed format {fmt!r}")


def strip_registry_frame(value: Column) -> Column:
    """Avro body of a registry-framed message (drops magic byte and schema id)."""
    return F.substr(value, F.lit(AVRO_FRAME_BYTES + 1))


def decode_avro_changes(raw: DataFrame, avro_schema_json: str, value_col: str = "value") -> DataFrame:
    """Change envelopes from registry-framed Avro messages.

    Needs the ``spark-avro`` package on the classpath; the writer schema is
    supplied by the caller (fetched from the registry by the deployment).
    """
    from pyspark.sql.avro.functions import from_avro

    env = from_avro(strip_registry_frame(F.col(value_col)), avro_schema_json, {"mode": "PERMISSIVE"})
    return raw.select(env.alias("_e")).select("_e.*")
