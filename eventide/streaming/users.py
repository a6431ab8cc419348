"""Keeping the user dimension current from the change feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.dedup import latest_by_key
from eventide.operators.users import latest_user_rows
from eventide.schemas import DIMENSION_COLUMNS
from eventide.sources.tables import stream_table
from eventide.streaming.common import run_available, write_batch


def run_user_dimension(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> None:
    """Write each micro-batch's newest user rows to ``out/dim_users_log``.

    A batch stores, per user it touches, its row with the greatest
    ``change_seq`` (deletes ignored), keeping ``change_seq``. Because the
    greatest ``change_seq`` wins regardless of which batch carried it,
    ``current_dimension`` over the log is the same for any batch split, and a
    replayed batch only rewrites its own folder. Redelivered messages are
    whole-row copies and collapse in the same step.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = latest_user_rows(batch)
        write_batch(newest, f"{out}/dim_users_log", batch_id)

    stream = stream_table(spark, root, "user_changes", max_files_per_trigger) if source is None else source
    run_available(stream, handle, f"{out}/_checkpoints/dim_users")


def current_dimension(log: DataFrame) -> DataFrame:
    """The dimension from its per-batch log: the greatest ``change_seq`` per user."""
    return latest_by_key(log, ["user_id"], ["change_seq"]).select(*DIMENSION_COLUMNS)



def compact_dimension(spark: SparkSession, log_path: str, dst: str) -> DataFrame:
    """Fold the per-batch dimension log into one table at a fresh location.

    Readers of the log apply the latest-per-user rule over every batch
    folder; compacting keeps that read small. The compacted table keeps
    ``change_seq`` so later batches still win over it, and the stream must be
    stopped while the log is replaced by the compacted table.
    """
    if log_path.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compact into a fresh location")
    log = spark.read.parquet(log_path)
    latest_by_key(log.drop("batch_id"), ["user_id"], ["change_seq"]).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)
