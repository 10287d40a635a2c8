"""Failure rates with and without each gateway module."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import (
    failure_percentage,
    flow_sum_aggs,
    module_names,
    percentage_or_null,
    sum_columns,
)
from flowlens.functions.times import flow_date
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables


def compare_module_failure_rates(flows: DataFrame) -> DataFrame:
    """Compute daily failure rates for flows processed by each module and for all other flows.

    Rows are pre-aggregated by module list, so each list is split once per day rather than per row.
    """
    module_list_totals = checkpoint(
        flows.groupBy(flow_date(), "modules").agg(*flow_sum_aggs())
    )
    daily_totals = module_list_totals.groupBy("flow_date").agg(
        F.sum("total_flows").alias("day_total"),
        F.sum("failed_flows").alias("day_failed"),
    )
    rate_without = percentage_or_null(
        F.col("day_failed") - F.col("failed_flows"),
        F.col("day_total") - F.col("total_flows"),
    )
    return (
        module_list_totals.withColumn("module_name", F.explode(module_names()))
        .groupBy("flow_date", "module_name")
        .agg(*sum_columns("total_flows", "failed_flows"))
        .join(daily_totals, "flow_date")
        .withColumns(
            {"percentage": failure_percentage(), "percentage_without": rate_without}
        )
        .drop("day_total", "day_failed")
    )


def module_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily failure rates of flows with and without each module."""
    return compare_module_failure_rates(Tables(spark, data_dir).flows())
