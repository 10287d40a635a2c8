"""Failed flows broken down by cause.

A metric's percentage is relative to all flows, not just failed ones. Metrics overlap and some
failures match none, so the percentages may not add up to the failure rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.arguments import (
    DEFAULT_END,
    DEFAULT_START,
    ALL_CUSTOMERS,
    Epoch,
    TimeWindow,
)
from flowlens.functions.text import format_metric_value
from flowlens.operators.filters import filter_customers
from flowlens.operators.lookups import join_drop_reasons, join_regions
from flowlens.operators.metrics import (
    STANDARD_RULES,
    Rules,
    match_categories,
    metric_list,
    unpivot_metrics,
    sum_metrics,
    add_metric_contributions,
)
from flowlens.sources.tables import Tables


def enrich_flows(
    flows: DataFrame,
    drop_reasons: DataFrame,
    regions: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Join flows to the lookups and list their matching metrics, one row per lookup match."""
    categorised_df = join_drop_reasons(flows, match_categories(drop_reasons, rules))
    return join_regions(categorised_df, regions).select(
        "bucket_ts",
        "customer_id",
        "flows",
        "error",
        "modules",
        "category",
        "drop_reason",
        metric_list(rules).alias("metrics"),
    )


def compute_breakdown(
    flows: DataFrame,
    drop_reasons: DataFrame,
    regions: DataFrame,
    *keys: str,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return one ranked row per key and metric. Without keys, aggregate over all flows."""
    totals_df = sum_metrics(
        add_metric_contributions(flows, drop_reasons, regions, rules),
        *keys,
        rules=rules,
    )
    return unpivot_metrics(totals_df, *keys, rules=rules).withColumn(
        "value", format_metric_value("flows_count", "percentage")
    )


def enriched_flows(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Epoch = DEFAULT_START,
    end: Epoch = DEFAULT_END,
    customers: str = ALL_CUSTOMERS,
) -> DataFrame:
    """List the flow rows in a time window with their category and matching metrics."""
    window = TimeWindow.parse(start, end)
    tables = Tables(spark, data_dir)
    flows = filter_customers(tables.flows(window), customers)
    return enrich_flows(flows, tables.drop_reasons(), tables.regions())


def failure_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Epoch = DEFAULT_START,
    end: Epoch = DEFAULT_END,
    customers: str = ALL_CUSTOMERS,
) -> DataFrame:
    """Aggregate the standard failure metrics across some or all customers."""
    window = TimeWindow.parse(start, end)
    tables = Tables(spark, data_dir)
    flows = filter_customers(tables.flows(window), customers)
    return compute_breakdown(flows, tables.drop_reasons(), tables.regions()).select(
        "metric_order", "metric", "flows_count", "value", "metric_rank"
    )


def customer_breakdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Epoch = DEFAULT_START,
    end: Epoch = DEFAULT_END,
) -> DataFrame:
    """Compute and rank the standard metrics for every customer in a time window."""
    window = TimeWindow.parse(start, end)
    tables = Tables(spark, data_dir)
    flows = tables.flows(window)
    breakdowns = compute_breakdown(
        flows, tables.drop_reasons(), tables.regions(), "customer_id"
    )
    return breakdowns.select(
        "customer_id", "metric_order", "flows_count", "percentage", "metric_rank"
    )
