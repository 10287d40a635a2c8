"""Drill-downs into the standard metrics: time series, metric overlap and top drop reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.arguments import DEFAULT_END, DEFAULT_START, Epoch, TimeWindow
from flowlens.functions.flows import (
    failure_percentage,
    flows_if,
    is_failed,
    sum_columns,
)
from flowlens.functions.times import QUARTER_HOUR, flow_date, slot_start, time_slot
from flowlens.operators.metrics import (
    POTENTIAL_MITM,
    match_flows,
    metric_list,
    reason_metrics,
    unpivot_metrics,
    sum_metrics,
    add_metric_contributions,
)
from flowlens.operators.ranking import best_by, top_rows_per_group
from flowlens.sources.tables import Tables

TOP_REASONS = 3
SUSPECT_PERCENT = 5


def build_metric_time_series(
    flows: DataFrame, drop_reasons: DataFrame, regions: DataFrame, window: TimeWindow
) -> DataFrame:
    """Compute the metrics for every quarter hour in the window, filling gaps with zeros."""
    contributions = add_metric_contributions(flows, drop_reasons, regions)
    sums = sum_metrics(
        contributions, time_slot("bucket_ts", QUARTER_HOUR).alias("quarter")
    )
    first_slot = window.start // QUARTER_HOUR
    last_slot = window.end // QUARTER_HOUR
    slots = flows.sparkSession.range(
        first_slot, last_slot + 1 if window.start <= window.end else first_slot
    )
    filled = (
        slots.toDF("quarter")
        .join(sums, "quarter", "left")
        .fillna(0)
        .withColumn("quarter_ts", slot_start("quarter", QUARTER_HOUR))
    )
    return unpivot_metrics(filled, "quarter_ts").select(
        "quarter_ts", "metric_order", "flows_count", "total_flows", "percentage"
    )


def reconcile_metrics(flows: DataFrame, drop_reasons: DataFrame) -> DataFrame:
    """Aggregate failed flows by day and by the exact set of metrics they match."""
    return (
        match_flows(flows.filter(is_failed()), drop_reasons)
        .groupBy(flow_date(), metric_list().alias("metrics"))
        .agg(
            F.sum("flows").alias("failed_flows"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )


def find_top_reasons(
    flows: DataFrame, drop_reasons: DataFrame, limit: int = TOP_REASONS
) -> DataFrame:
    """Return the top drop reasons per customer and category metric, with their share of the metric.

    Only reasons in the lookup table have a category, so its size bounds each ranked group.
    """
    group_keys = ["customer_id", "metric_order"]
    reasons = (
        flows.filter(is_failed())
        .groupBy("customer_id", "drop_reason")
        .agg(F.sum("flows").alias("failed_flows"))
        .filter(F.col("failed_flows") > 0)
        .join(reason_metrics(drop_reasons), "drop_reason")
        .withColumn(
            "metric_flows", F.sum("failed_flows").over(Window.partitionBy(*group_keys))
        )
    )
    sort_keys = [-F.col("failed_flows"), "drop_reason"]
    return top_rows_per_group(
        reasons, group_keys, sort_keys, limit, "reason_rank"
    ).select(
        *group_keys,
        "reason_rank",
        "drop_reason",
        "failed_flows",
        failure_percentage(total="metric_flows").alias("percentage"),
    )


def find_mitm_suspects(
    flows: DataFrame, min_percent: int = SUSPECT_PERCENT
) -> DataFrame:
    """Find customer-days with a high rate of TLS module failures that have no known reason.

    This is how a TLS interception device appears to the gateway.
    """
    is_suspect = POTENTIAL_MITM.fits_flow()
    suspect_region = F.when(is_suspect, F.col("region_code")).alias("suspect_region")
    by_region = flows.groupBy("customer_id", flow_date(), suspect_region).agg(
        F.sum(flows_if(is_suspect)).alias("suspect_flows"),
        F.sum("flows").alias("total_flows"),
    )
    top_region = best_by("suspect_region", "suspect_flows")
    total = F.col("total_flows")
    return (
        by_region.groupBy("customer_id", "flow_date")
        .agg(
            *sum_columns("suspect_flows", "total_flows"),
            top_region.alias("top_region_code"),
        )
        .filter((total > 0) & (F.col("suspect_flows") * 100 >= total * min_percent))
        .select(
            "customer_id",
            "flow_date",
            "suspect_flows",
            "total_flows",
            failure_percentage("suspect_flows").alias("percentage"),
            "top_region_code",
        )
    )


def metric_time_series(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Epoch = DEFAULT_START,
    end: Epoch = DEFAULT_END,
) -> DataFrame:
    """Build a gap-filled, 15-minute time series of the standard metrics over a window."""
    window = TimeWindow.parse(start, end)
    tables = Tables(spark, data_dir)
    return build_metric_time_series(
        tables.flows(window), tables.drop_reasons(), tables.regions(), window
    )


def metric_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failures that match one metric, several metrics or none."""
    tables = Tables(spark, data_dir)
    return reconcile_metrics(tables.flows(), tables.drop_reasons())


def metric_top_reasons(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_REASONS
) -> DataFrame:
    """Drill down from each customer's category metrics to the reasons that contribute most."""
    tables = Tables(spark, data_dir)
    return find_top_reasons(tables.flows(), tables.drop_reasons(), limit)


def mitm_suspects(
    spark: SparkSession, data_dir: str, *, min_percent: int = SUSPECT_PERCENT
) -> DataFrame:
    """Find customer-days with a high rate of suspected TLS interception, and their top region."""
    return find_mitm_suspects(Tables(spark, data_dir).flows(), min_percent)
