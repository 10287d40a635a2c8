"""Streaming aggregation of the standard failure metrics by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.times import HOUR, floor_time
from flowlens.operators.metrics import (
    unpivot_metrics,
    sum_metrics,
    add_metric_contributions,
)
from flowlens.session import cached, resolve_output_dir
from flowlens.sources.day_table import DayTable
from flowlens.sources.tables import Tables
from flowlens.streaming.runner import run_small_aggregate

_SCHEMA = "hour_ts TIMESTAMP, metric_order INT, flows_count BIGINT, total_flows BIGINT, percentage DOUBLE"


def sum_metrics_by_hour(
    flows: DataFrame, drop_reasons: DataFrame, regions: DataFrame
) -> DataFrame:
    """Sum the metrics by hour. In a streaming query, this needs only one state row per hour."""
    hour_ts = floor_time("bucket_ts", HOUR).alias("hour_ts")
    return sum_metrics(add_metric_contributions(flows, drop_reasons, regions), hour_ts)


class HourlyBreakdown:
    """Maintain the ``metrics`` table for every hour that has flow data."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.metrics = DayTable(spark, f"{folder}/metrics", _SCHEMA, "hour_ts")

    def apply(self, updated_sums: DataFrame, batch_id: int) -> None:
        """Upsert the latest metric sums for the hours updated by a batch."""
        with cached(updated_sums):
            metric_rows = unpivot_metrics(updated_sums, "hour_ts").drop(
                "metric", "metric_rank"
            )
            self.metrics.upsert(
                metric_rows, self.metrics.slots_of(updated_sums), ["hour_ts"], batch_id
            )


def stream_hourly_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the standard failure metrics for each hour as flow rows arrive."""
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_dir(spark, output_dir, 'stream')}/hourly_breakdown"
    state = HourlyBreakdown(spark, folder)
    flows = tables.stream("flow_agg", files_per_batch)
    hourly_sums = sum_metrics_by_hour(flows, tables.drop_reasons(), tables.regions())
    run_small_aggregate(hourly_sums, state.apply, f"{folder}/progress", interval)
    return state.metrics.read()
