"""Late-arriving data metrics, used to decide how long to delay daily reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import (
    flow_sum_aggs,
    flows_if,
    is_failed,
    percentage_or_null,
)
from flowlens.functions.times import HOUR, flow_date, is_loaded_within
from flowlens.sources.tables import Tables

WAIT_HOURS = (0, 1, 6, 24, 72)


def measure_completeness(
    flows: DataFrame, wait_hours: Sequence[int] = WAIT_HOURS
) -> DataFrame:
    """Measure daily flows and failures loaded by each ``wait_hours`` offset from the end of day."""

    def sum_loaded_within(hours: int) -> Column:
        is_loaded = is_loaded_within(hours * HOUR)
        return F.struct(
            F.lit(hours).alias("wait_hours"),
            F.sum(flows_if(is_loaded)).alias("loaded_flows"),
            F.sum(flows_if(is_loaded & is_failed())).alias("loaded_failed_flows"),
        )

    return (
        flows.groupBy(flow_date())
        .agg(
            *flow_sum_aggs(),
            F.array(*map(sum_loaded_within, wait_hours)).alias("waits"),
        )
        .select("flow_date", "total_flows", "failed_flows", F.inline("waits"))
        .select(
            "flow_date",
            "wait_hours",
            "loaded_flows",
            "loaded_failed_flows",
            percentage_or_null("loaded_flows", "total_flows").alias("flows_percentage"),
            percentage_or_null("loaded_failed_flows", "failed_flows").alias(
                "failures_percentage"
            ),
        )
    )


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's data completeness at fixed delays after the end of the day."""
    return measure_completeness(Tables(spark, data_dir).flows())
