"""Rolling failure rate per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from flowlens.arguments import require_positive
from flowlens.functions.flows import failure_percentage, flow_sum_aggs
from flowlens.functions.times import HOUR, MICROS_PER_SECOND
from flowlens.operators.trailing import with_trailing_columns
from flowlens.sources.tables import Tables

ROLLING_HOURS = 24

_SUM_COLUMNS = ["total_flows", "failed_flows"]


def compute_rolling_failure_rate(
    flows: DataFrame, hours: int = ROLLING_HOURS
) -> DataFrame:
    """Compute flow totals and failure rate per customer and bucket over the trailing ``hours``.

    Both window bounds are inclusive. Rows are pre-aggregated by bucket, and each customer's history
    is partitioned by time range to spread it across tasks. Spark recomputes a sliding frame for
    every row, so the rolling sum is calculated as the difference of two cumulative sums.
    """
    require_positive(hours=hours)
    bucket_totals = flows.groupBy("customer_id", "bucket_ts").agg(*flow_sum_aggs())
    bucket_micros = F.unix_micros("bucket_ts")
    window_micros = hours * HOUR * MICROS_PER_SECOND

    def build_rolling_sums(window: WindowSpec) -> dict[str, Column]:
        cumulative = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        expired = window.rangeBetween(Window.unboundedPreceding, -window_micros - 1)
        return {
            name: F.sum(name).over(cumulative)
            - F.coalesce(F.sum(name).over(expired), F.lit(0))
            for name in _SUM_COLUMNS
        }

    rolling_totals = with_trailing_columns(
        bucket_totals, ["customer_id"], bucket_micros, window_micros, build_rolling_sums
    )
    return rolling_totals.withColumn("percentage", failure_percentage())


def rolling_failure_rate(
    spark: SparkSession, data_dir: str, *, hours: int = ROLLING_HOURS
) -> DataFrame:
    """Return each customer's rolling failure rate (default 24 hours) for every bucket with data."""
    return compute_rolling_failure_rate(Tables(spark, data_dir).flows(), hours)
