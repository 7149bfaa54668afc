"""Structured Streaming runs over record tables.

Jobs read a record table as a file stream with its declared schema and
process it with ``availableNow``: everything present is consumed in
micro-batches, progress is kept in a checkpoint, and a restart continues
after the last committed batch. Sinks are either Spark's file sink, which is
exactly-once through its own commit log, or ``foreachBatch`` functions that
are idempotent per batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchFunction = Callable[[DataFrame, int], None]


def run_batches(stream: DataFrame, process: BatchFunction, checkpoint: str, name: str | None = None) -> None:
    """Consume everything available through ``process(batch, batch_id)`` and stop."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    _await(writer.trigger(availableNow=True).start())


def run_to_files(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()) -> None:
    """Append everything available to a Parquet folder through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _await(writer.outputMode("append").trigger(availableNow=True).start())


def _await(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
