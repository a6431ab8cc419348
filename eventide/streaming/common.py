"""Structured Streaming plumbing shared by the streaming jobs.

Every streaming job writes through ``foreachBatch`` into folders keyed by the
micro-batch id. A batch that is replayed after a failure (the engine re-runs
the same offsets under the same id) overwrites its own folder instead of
appending twice, which makes the at-least-once ``foreachBatch`` sink
effectively exactly-once. A target folder belongs to one checkpoint, since a
new checkpoint restarts the batch numbering. Give a job the same folder again
and it continues from there. In place of the table it would read, a job takes as
``source`` any stream with that table's columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def batch_path(path: str, batch_id: int) -> str:
    """Folder of one micro-batch's output below ``path``."""
    return f"{path}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(path, batch_id))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``handler`` and stop.

    ``trigger(availableNow=True)`` runs as many micro-batches as the source
    limits ask for, records each in the checkpoint, and ends; running it again
    later continues from the checkpoint with only the new data.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
