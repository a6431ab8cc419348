"""Loading the user CSV (every cell a string) into the typed user source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.parsing import parse_int64, parse_iso_date
from eventide.schemas import USER_UPLOAD

UPLOAD_COLUMNS = ("user_id", "signup_date", "city", "device_type")


def read_csv_table(spark: SparkSession, path: str, columns=UPLOAD_COLUMNS) -> DataFrame:
    """Read a UTF-8 CSV with a header, every cell as text, binding columns by name.

    Columns are read as strings and then selected by header name, so a file
    with its columns in another order still loads correctly. Quoted cells may
    hold line breaks. A missing file
    raises; an empty file gives no rows.
    """
    raw = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("inferSchema", "false")
        .csv(path)
    )
    missing = [c for c in columns if c not in raw.columns]
    if missing and raw.columns:
        raise ValueError(f"CSV header lacks columns {missing}")
    if not raw.columns:
        return spark.createDataFrame([], USER_UPLOAD)
    return raw.select(*[F.col(c).cast(T.StringType()).alias(c) for c in columns])


def validate_users(upload: DataFrame) -> DataFrame:
    """Each upload row with its typed values and ``reason`` (null when accepted).

    The id is trimmed of spaces and must be a 64-bit base-10 integer; the date
    must be empty or a real yyyy-MM-dd date; empty city or device become null.
    An id on two or more rows that differ in any value rejects all of them,
    while exact repeats count once. Conflicting ids are found with an
    aggregation (combined on the map side) rather than a window, so an id
    repeated on very many rows never lands whole in one task.
    """
    trimmed = F.trim(F.col("user_id"))
    date_empty = F.col("signup_date").isNull() | (F.col("signup_date") == "")
    typed = upload.select(
        *UPLOAD_COLUMNS,
        # 12 and 012 are one id
        F.coalesce(parse_int64(trimmed).cast("string"), trimmed).alias("_id_text"),
        parse_int64(trimmed).alias("_id"),
        F.when(~date_empty, parse_iso_date(F.col("signup_date"))).alias("_date"),
        date_empty.alias("_date_empty"),
    )
    conflicts = (
        typed.select("_id_text", *UPLOAD_COLUMNS)
        .distinct()
        .groupBy("_id_text")
        .agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") > 1)
        .select("_id_text", F.lit(True).alias("_conflict"))
    )
    checked = typed.join(conflicts, "_id_text", "left")
    reason = (
        F.when(F.col("_id").isNull(), F.lit("bad user_id"))
        .when(~F.col("_date_empty") & F.col("_date").isNull(), F.lit("bad signup_date"))
        .when(F.col("_conflict"), F.lit("conflicting rows for user_id"))
    )
    return checked.select(
        *UPLOAD_COLUMNS,
        F.col("_id").alias("typed_user_id"),
        F.col("_date").alias("typed_signup_date"),
        reason.alias("reason"),
    )


def _empty_to_null(name: str):
    return F.when(F.col(name) != "", F.col(name))


def accepted_users(validated: DataFrame) -> DataFrame:
    """Typed user rows of the accepted upload rows, one per id (exact repeats collapse)."""
    return (
        validated.where(F.col("reason").isNull())
        .select(
            F.col("typed_user_id").alias("user_id"),
            F.col("typed_signup_date").alias("signup_date"),
            _empty_to_null("city").alias("city"),
            _empty_to_null("device_type").alias("device_type"),
        )
        .dropDuplicates(["user_id"])
    )


def rejected_users(validated: DataFrame) -> DataFrame:
    """Rejected upload rows as uploaded, with the reason."""
    return validated.where(F.col("reason").isNotNull()).select(*UPLOAD_COLUMNS, "reason")
