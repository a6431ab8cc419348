"""Jobs of the user side: upload load, dimension builds, history, backfills and sync checks.

Each job takes ``(spark, root)`` where ``root`` holds the input tables, and
returns a DataFrame over what it stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import users as U
from eventide.plans.common import Job
from eventide.schemas import DIMENSION_COLUMNS, USER_PROFILES
from eventide.sources import changes as C
from eventide.sources import upload as UP
from eventide.sources.sinks import load_keyed_table

# Backfill range and snapshot cutoff of the repair jobs.
BACKFILL_LO = 100_000
BACKFILL_HI = 150_000
SNAPSHOT_CUTOFF = dt.date(2024, 2, 15)


def load_user_upload(spark: SparkSession, root: str) -> DataFrame:
    """Load the uploaded user rows into the typed user source table.

    Rejected rows go to a quarantine table with their reason; accepted rows
    are written as the keyed user table. An empty upload creates no table.
    Returns the loaded users; the loaded row count is recorded beside them.
    """
    job = Job(spark, root, "load_user_upload")
    validated = UP.validate_users(job.table("user_upload"))
    validated = job.store(validated, "validated_upload")
    accepted = UP.accepted_users(validated)
    job.store(UP.rejected_users(validated), "quarantine")
    loaded = load_keyed_table(spark, accepted, job.path("users"), "user_id")
    spark.createDataFrame([(loaded,)], "loaded_rows long").write.mode("overwrite").json(job.path("load_report"))
    if loaded == 0:
        return spark.createDataFrame([], USER_PROFILES)
    return job.read("users").select(*DIMENSION_COLUMNS)


def flatten_user_changes(spark: SparkSession, root: str) -> DataFrame:
    """User changes of the captured users table, flattened as the warehouse consumes them."""
    job = Job(spark, root, "flatten_user_changes")
    return C.flatten_changes(job.table("user_changes"))


def build_user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Current user dimension from the change feed, ignoring deletes; stored and read back."""
    job = Job(spark, root, "build_user_dimension")
    return job.store(U.build_dimension(job.table("user_changes")), "dim_users")


def build_user_dimension_with_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Current user dimension where a delete removes the user; stored and read back."""
    job = Job(spark, root, "build_user_dimension_with_deletes")
    return job.store(U.build_dimension_with_deletes(job.table("user_changes")), "dim_users")


def user_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Version history of every user with validity intervals."""
    job = Job(spark, root, "user_dimension_history")
    return U.dimension_history(job.table("user_changes"))


def snapshot_users_since(spark: SparkSession, root: str, cutoff: dt.date = SNAPSHOT_CUTOFF) -> DataFrame:
    """Source users who signed up after the cutoff, shaped as snapshot changes."""
    job = Job(spark, root, "snapshot_users_since")
    return U.snapshot_since(job.table("user_profiles"), cutoff)


def extract_user_id_range(spark: SparkSession, root: str, lo: int = BACKFILL_LO, hi: int = BACKFILL_HI) -> DataFrame:
    """Source user rows with ids in the closed range, the extract step of the backfill."""
    job = Job(spark, root, "extract_user_id_range")
    return U.extract_id_range(job.table("user_profiles"), lo, hi)


def backfill_user_range(spark: SparkSession, root: str, lo: int = BACKFILL_LO, hi: int = BACKFILL_HI) -> DataFrame:
    """Repair the stored dimension for an id range from the source table.

    Builds the dimension from the change feed, appends the extracted source
    range, keeps one row per user (source rows win), writes the result to a
    fresh version folder and only then points the table at it.
    """
    job = Job(spark, root, "backfill_user_range")
    dim = job.store(U.build_dimension(job.table("user_changes")), "dim_users/v1")
    repaired = U.backfill_range(dim, job.table("user_profiles"), lo, hi)
    job.store(repaired, "dim_users/v2")
    return swap_table(spark, "dim_users", job.path("dim_users/v2"))


def replay_user_snapshot(spark: SparkSession, root: str, cutoff: dt.date = SNAPSHOT_CUTOFF) -> DataFrame:
    """Repair the dimension by sending a filtered source snapshot through the change path.

    The snapshot rows are appended to the feed as the newest changes, and the
    dimension is rebuilt from the extended feed exactly as from the original.
    """
    job = Job(spark, root, "replay_user_snapshot")
    changes = job.table("user_changes")
    snap = U.snapshot_since(job.table("user_profiles"), cutoff)
    newest = changes.agg(F.max("change_seq").alias("m"))
    replayed = U.snapshot_as_changes(snap, newest)
    job.store(replayed, "user_changes_replay")
    extended = changes.unionByName(job.read("user_changes_replay"))
    return job.store(U.build_dimension(extended), "dim_users")


def reconcile_users(spark: SparkSession, root: str) -> DataFrame:
    """Users missing from, extra in, or changed in the dimension compared with the source."""
    job = Job(spark, root, "reconcile_users")
    dim = U.build_dimension(job.table("user_changes"))
    return U.reconcile(job.table("user_profiles").select(*DIMENSION_COLUMNS), dim)


def swap_table(spark: SparkSession, name: str, path: str, partitioned: bool = False, schema=None) -> DataFrame:
    """Point the catalog table ``name`` at a freshly written folder.

    The new version is complete on disk before the catalog changes, so
    readers see either the old files or the new ones. An unpartitioned table
    moves with one ``ALTER TABLE ... SET LOCATION``; a partitioned one is
    re-registered over the new folder and its partitions recovered. The table
    is external: replacing it never deletes the previous version's files. A table
    that may have no rows needs its ``schema``; a partitioned one is by ``month``.
    """
    quoted = f"`{name}`"
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is a managed table; only external tables are re-pointed")
    if exists and not partitioned:
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {quoted}")
        return spark.table(name)
    if exists:
        spark.sql(f"DROP TABLE {quoted}")
    if schema:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        by = "PARTITIONED BY (month)" if partitioned else ""
        spark.sql(f"CREATE TABLE {quoted} ({columns}) USING parquet {by} LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def city_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Source city spellings that differ only in case, spaces or invisible marks."""
    job = Job(spark, root, "city_spelling_variants")
    return U.city_spelling_variants(job.table("user_profiles"))
