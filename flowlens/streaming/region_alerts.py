"""Per-region alerts with hysteresis: open at a high failure rate, close only at a low one.

Late-arriving data can change the rate of a past quarter hour, and with it every subsequent state
transition. Alerts are therefore replayed from stored totals, starting at the earliest changed day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.flows import failure_percentage, flow_sum_aggs
from flowlens.functions.times import (
    DAY,
    QUARTER_HOUR,
    to_epoch_day,
    floor_time,
    epoch_to_timestamp,
    time_slot,
)
from flowlens.session import cached, resolve_output_dir
from flowlens.sources.day_table import DayTable
from flowlens.sources.tables import Tables
from flowlens.streaming.runner import run_small_aggregate

OPEN_THRESHOLD_PERCENT = 50
CLOSE_THRESHOLD_PERCENT = 20

_TOTALS_SCHEMA = (
    "region_code STRING, quarter_ts TIMESTAMP, total_flows BIGINT, failed_flows BIGINT"
)
_ALERTS_SCHEMA = "region_code STRING, opened_ts TIMESTAMP, closed_ts TIMESTAMP, peak_percentage DOUBLE"


def sum_by_region_quarter_hour(flows: DataFrame) -> DataFrame:
    """Aggregate flow totals by region and quarter hour."""
    quarter_ts = floor_time("bucket_ts", QUARTER_HOUR).alias("quarter_ts")
    flows_with_region = flows.filter(F.col("region_code").isNotNull())
    return flows_with_region.groupBy("region_code", quarter_ts).agg(*flow_sum_aggs())


def replay_alerts(quarter_hour_totals: DataFrame) -> DataFrame:
    """Compute alerts from quarter-hour totals, assuming no region starts with an open alert.

    A region is alerting if the latest rate to reach either threshold reached the open threshold.
    """
    failure_rate = failure_percentage()
    signal = F.when(failure_rate >= OPEN_THRESHOLD_PERCENT, True).when(
        failure_rate <= CLOSE_THRESHOLD_PERCENT, False
    )
    region_window = Window.partitionBy("region_code").orderBy("quarter_ts")
    alerting = F.col("alerting")
    was_alerting = F.col("was_alerting")
    latest_signal = F.last(signal, ignorenulls=True).over(region_window)
    opened_ts = F.when(alerting & ~was_alerting, F.col("quarter_ts"))
    return (
        quarter_hour_totals.filter(F.col("total_flows") > 0)
        .withColumn("alerting", F.coalesce(latest_signal, F.lit(False)))
        .withColumn("was_alerting", F.lag(alerting, 1, False).over(region_window))
        .filter(alerting | was_alerting)
        .withColumn("opened_ts", F.max(opened_ts).over(region_window))
        .groupBy("region_code", "opened_ts")
        .agg(
            F.max(F.when(~alerting, F.col("quarter_ts"))).alias("closed_ts"),
            F.max(failure_rate).alias("peak_percentage"),
        )
    )


class RegionAlerts:
    """Maintains the per-region quarter-hour ``totals`` and ``alerts`` tables.

    Alerts are partitioned by close date, with open alerts under ``date.max``, so every alert that
    a change can affect is in the partition for the changed day or a later one.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        partition_ts = F.coalesce(
            "closed_ts", epoch_to_timestamp(to_epoch_day(date.max) * DAY)
        )
        self.totals = DayTable(
            spark, f"{state_dir}/totals", _TOTALS_SCHEMA, "quarter_ts"
        )
        self.alerts = DayTable(
            spark, f"{state_dir}/alerts", _ALERTS_SCHEMA, partition_ts
        )

    def apply(self, updated_totals: DataFrame, batch_id: int) -> None:
        """Upsert the quarter-hour totals updated by a micro-batch, then replay the alerts."""
        with cached(updated_totals):
            days = self.totals.slots_of(updated_totals)
            self.totals.upsert(
                updated_totals, days, ["region_code", "quarter_ts"], batch_id
            )
        if days:
            self._replay_from(days[0])

    def _replay_from(self, first_day: int) -> None:
        """Replay each region from ``first_day``, or from the start of an alert still open then."""
        stale_days = [day for day in self.alerts.slots if day >= first_day]
        start_ts = epoch_to_timestamp(first_day * DAY)
        open_at_start = (
            self.alerts.read(stale_days)
            .filter(F.col("opened_ts") < start_ts)
            .select("region_code", F.col("opened_ts").alias("replay_ts"))
        )
        earliest_ts = F.coalesce(F.min("replay_ts"), start_ts)
        earliest_day = open_at_start.agg(time_slot(earliest_ts, DAY)).first()[0]
        quarter_hour_totals = (
            self.totals.read(day for day in self.totals.slots if day >= earliest_day)
            .join(open_at_start, "region_code", "left")
            .filter(F.col("quarter_ts") >= F.coalesce("replay_ts", start_ts))
        )
        self.alerts.replace(replay_alerts(quarter_hour_totals), stale_days)


def stream_region_alert_states(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Open and close per-region alerts, using separate thresholds to prevent flapping."""
    state_dir = f"{resolve_output_dir(spark, output_dir, 'stream')}/region_alerts"
    state = RegionAlerts(spark, state_dir)
    quarter_hour_totals = sum_by_region_quarter_hour(
        Tables(spark, data_dir).stream("flow_agg", files_per_batch)
    )
    run_small_aggregate(
        quarter_hour_totals, state.apply, f"{state_dir}/progress", interval
    )
    return state.alerts.read()
