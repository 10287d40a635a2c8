"""Helpers for running streaming queries and detecting replayed micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowlens.sources.day_table import DayTable

# Flow columns required for customer totals. Spark cannot push column pruning through foreachBatch,
# so streams select them up front.
TOTALS_COLUMNS = ["bucket_ts", "customer_id", "flows", "error"]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_PARTITIONS = 8
_conf_lock = Lock()


def run_stream(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> None:
    """Process all available data or, given a trigger interval, run until stopped."""
    _await_and_stop(_start(writer, checkpoint_dir, interval))


def run_small_aggregate(
    aggregated_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> None:
    """Run a low-cardinality streaming aggregation, passing updated rows to ``process_batch``.

    Spark creates one state store per shuffle partition configured at query start and commits all
    of them every micro-batch. The count is capped because the overhead of thousands of partitions
    on a cluster would dominate for such a small state.
    """
    conf = aggregated_df.sparkSession.conf
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch)
    with _conf_lock:
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(
            _SHUFFLE_PARTITIONS_KEY, min(int(original_partitions), _STATE_PARTITIONS)
        )
        try:
            query = _start(writer, checkpoint_dir, interval)
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
    _await_and_stop(query)


def _start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_new_batch(table: DayTable, batch_id: int) -> bool:
    """Return whether ``batch_id`` is newer than the last batch recorded in ``table.progress``.

    After a restart, Spark may replay the last micro-batch with the same ID. Additive writes must
    then be skipped; idempotent steps that recompute their result can safely run again.
    """
    if table.progress is not None and batch_id < table.progress:
        raise RuntimeError(
            f"batch {batch_id} was offered to a table that holds batch {table.progress};"
            " the stream's progress folder no longer belongs to its tables"
        )
    return batch_id != table.progress
