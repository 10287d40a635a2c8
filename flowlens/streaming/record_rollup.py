"""Streaming rollup of connection records into 15-minute counts per customer.

A record can be redelivered at any later time. Duplicates have the same ``client_ts``, so
deduplication only needs to check the stored connections in that hour's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.functions.flows import is_failed, sum_columns
from flowlens.functions.times import HOUR
from flowlens.jobs.rollup import (
    CONNECTION_COLUMNS,
    connection_bucket,
    deduplicate_connections,
    has_required_fields,
)
from flowlens.operators.joins import fits_broadcast
from flowlens.operators.metrics import UNKNOWN
from flowlens.session import cached, resolve_output_dir
from flowlens.sources import files
from flowlens.sources.day_table import DayTable
from flowlens.sources.schemas import TABLE_SCHEMAS
from flowlens.sources.tables import Tables
from flowlens.streaming.runner import is_new_batch, run_stream

_CONNECTION_SCHEMA = StructType(
    [TABLE_SCHEMAS["flow_records"][name] for name in CONNECTION_COLUMNS]
)
_COUNTS_SCHEMA = (
    "customer_id BIGINT, bucket_ts TIMESTAMP,"
    " total_flows BIGINT, failed_flows BIGINT, unknown_flows BIGINT"
)


def count_connections(connections: DataFrame) -> DataFrame:
    """Count connections, failures and unknown-reason failures per customer and 15-minute bucket."""
    return connections.groupBy("customer_id", connection_bucket()).agg(
        F.count("*").alias("total_flows"),
        F.count_if(is_failed()).alias("failed_flows"),
        F.count_if(UNKNOWN.fits_flow()).alias("unknown_flows"),
    )


class LiveRollup:
    """Maintain the deduplicated ``connections``, their ``counts`` and the rejected records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.connections = DayTable(
            spark,
            f"{folder}/connections",
            _CONNECTION_SCHEMA.toDDL(),
            "client_ts",
            HOUR,
        )
        self.counts = DayTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, "bucket_ts", HOUR
        )
        self._rejected = f"{folder}/rejected_records"

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Add a batch's new connections to the counts.

        Connections are stored only after the counts are committed, so a batch replayed after an
        interruption does not drop uncounted connections as duplicates.
        """
        with cached(records):
            rejected = records.filter(~has_required_fields())
            rejected_dir = f"{self._rejected}/batch={batch_id}"
            files.safe_overwrite_writer(rejected, rejected_dir).parquet(rejected_dir)
            batch_hours = self.connections.slots_of(
                records.filter(has_required_fields())
            )
            with cached(self._unseen(records, batch_hours)) as new_connections:
                if is_new_batch(self.counts, batch_id):
                    key_columns = ["customer_id", "bucket_ts"]
                    sum_aggs = sum_columns(
                        "total_flows", "failed_flows", "unknown_flows"
                    )
                    self.counts.accumulate(
                        count_connections(new_connections),
                        batch_hours,
                        key_columns,
                        sum_aggs,
                        batch_id,
                    )
                self.connections.append(new_connections)

    def _unseen(self, records: DataFrame, hours: list[int]) -> DataFrame:
        """Return the deduplicated connections that are not already stored.

        For small batches, a broadcast semi join on ``conn_id`` filters the stored partitions as
        they are read, which avoids shuffling them in full.
        """
        existing = self.connections.read(hours)
        conn_ids = records.select("conn_id")
        if self.connections.slots and fits_broadcast(conn_ids):
            existing = existing.join(F.broadcast(conn_ids), "conn_id", "left_semi")
        return deduplicate_connections(records).subtract(existing)


def stream_flow_record_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate streaming connection records into 15-minute counts, deduplicating redeliveries."""
    folder = f"{resolve_output_dir(spark, output_dir, 'stream')}/record_rollup"
    state = LiveRollup(spark, folder)
    records = Tables(spark, data_dir).stream("flow_records", files_per_batch)
    run_stream(
        records.writeStream.foreachBatch(state.apply), f"{folder}/progress", interval
    )
    return state.counts.read()
