"""Alerts for customers with a high connection failure rate over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import (
    failure_percentage,
    flow_sum_aggs,
    is_mostly_failing,
    sum_columns,
)
from flowlens.functions.times import (
    HOUR,
    QUARTER_HOUR,
    add_seconds,
    floor_time,
    is_in_slots,
)
from flowlens.operators.joins import broadcast_if_small
from flowlens.operators.partitions import partitions_for_rows
from flowlens.session import cached, resolve_output_dir
from flowlens.sources.day_table import DayTable
from flowlens.sources.tables import Tables
from flowlens.streaming.runner import TOTALS_COLUMNS, is_new_batch, run_stream

MIN_FLOWS = 100

_TOTALS_SCHEMA = (
    "customer_id BIGINT, quarter_ts TIMESTAMP, total_flows BIGINT, failed_flows BIGINT"
)
_ALERTS_SCHEMA = (
    "customer_id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP,"
    " total_flows BIGINT, failed_flows BIGINT, percentage DOUBLE"
)


def find_failing_windows(
    totals: DataFrame, min_flows: int = MIN_FLOWS, row_count: int | None = None
) -> DataFrame:
    """Find one-hour windows where a customer has at least ``min_flows`` and half or more fail.

    Windows slide every 15 minutes. The quarter-hour totals are shuffled before being exploded into
    their four windows; Spark's built-in sliding window would shuffle all four copies. Partitions
    are sized for the exploded rows from ``row_count``, the number of rows in ``totals``. An upper
    bound is sufficient; if omitted, the rows are counted.
    """
    window_starts = [
        add_seconds("quarter_ts", -offset) for offset in range(0, HOUR, QUARTER_HOUR)
    ]
    exploded_count = len(window_starts) * (
        totals.count() if row_count is None else row_count
    )
    return (
        totals.repartition(
            partitions_for_rows(totals.sparkSession, exploded_count), "customer_id"
        )
        .withColumn("window_start", F.explode(F.array(*window_starts)))
        .groupBy("customer_id", "window_start")
        .agg(*sum_columns("total_flows", "failed_flows"))
        .filter((F.col("total_flows") >= min_flows) & is_mostly_failing())
        .select(
            "customer_id",
            "window_start",
            add_seconds("window_start", HOUR).alias("window_end"),
            "total_flows",
            "failed_flows",
            failure_percentage().alias("percentage"),
        )
    )


class SlidingAlerts:
    """Maintains per-customer quarter-hour ``totals`` and ``alerts``, both partitioned by hour."""

    def __init__(
        self, spark: SparkSession, state_dir: str, min_flows: int = MIN_FLOWS
    ) -> None:
        self.totals = DayTable(
            spark, f"{state_dir}/totals", _TOTALS_SCHEMA, "quarter_ts", HOUR
        )
        self.alerts = DayTable(
            spark, f"{state_dir}/alerts", _ALERTS_SCHEMA, "window_start", HOUR
        )
        self._min_flows = min_flows

    def apply(self, flows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the totals and recompute the affected customers' alerts.

        Alerts are computed from the previous totals plus the batch totals, to avoid reading back
        data that was just written. A replayed batch is already included in the stored totals.
        """
        keys = ["customer_id", "quarter_ts"]
        bucketed_flows = flows.withColumn(
            "quarter_ts", floor_time("bucket_ts", QUARTER_HOUR)
        )
        with cached(
            bucketed_flows.groupBy(*keys).agg(*flow_sum_aggs())
        ) as batch_totals:
            hours = self.totals.slots_of(batch_totals)
            stored_totals = self.totals.read(
                hour + offset for hour in hours for offset in (-1, 0, 1)
            )
            is_new = is_new_batch(self.totals, batch_id)
            if is_new:
                sum_aggs = sum_columns("total_flows", "failed_flows")
                self.totals.accumulate(
                    batch_totals, hours, keys, sum_aggs, batch_id, combined=True
                )
            customers = broadcast_if_small(
                batch_totals.select("customer_id").distinct()
            )
            self._review(
                customers,
                hours,
                stored_totals,
                added=batch_totals if is_new else batch_totals.limit(0),
            )

    def _review(
        self,
        customers: DataFrame,
        hours: list[int],
        stored_totals: DataFrame,
        added: DataFrame,
    ) -> None:
        """Recompute the given customers' alerts for windows overlapping ``hours``.

        A window containing a new row may start in the previous hour or end in the next.
        """
        alert_hours = {hour + offset for hour in hours for offset in (-1, 0)}
        affected_totals = stored_totals.join(
            customers, "customer_id", "left_semi"
        ).unionByName(added.filter(F.col("customer_id").isNotNull()))
        alerts = find_failing_windows(
            affected_totals, self._min_flows, stored_totals.unionByName(added).count()
        )
        recomputed_alerts = alerts.filter(
            is_in_slots("window_start", alert_hours, HOUR)
        )
        unaffected_alerts = self.alerts.read(alert_hours).join(
            customers, "customer_id", "left_anti"
        )
        self.alerts.replace(
            unaffected_alerts.unionByName(recomputed_alerts), alert_hours
        )


def stream_sliding_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_flows: int = MIN_FLOWS,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert when at least half of a customer's flows fail within a one-hour sliding window."""
    state_dir = f"{resolve_output_dir(spark, output_dir, 'stream')}/sliding_alerts"
    state = SlidingAlerts(spark, state_dir, min_flows)
    flows = (
        Tables(spark, data_dir)
        .stream("flow_agg", files_per_batch)
        .select(*TOTALS_COLUMNS)
    )
    run_stream(
        flows.writeStream.foreachBatch(state.apply), f"{state_dir}/progress", interval
    )
    return state.alerts.read()
