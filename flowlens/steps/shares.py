"""Metric steps: aggregate flow rows into ranked failure metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import metrics
from flowlens.plans.report.breakdown import compute_breakdown
from flowlens.plans.report.document import TOP_CAUSES
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables
from flowlens.steps.totals import CUSTOMER_COLUMNS, busiest_customer_ranks

_METRIC_COLUMNS = ["metric", "flows_count", "percentage"]


def overall_breakdown(
    tables: Tables, *keys: str, rules: metrics.Rules = metrics.STANDARD_RULES
) -> DataFrame:
    """Compute the failure breakdown over all flows, with no time filter."""
    return compute_breakdown(
        tables.flows(), tables.drop_reasons(), tables.regions(), *keys, rules=rules
    )


def metric_flow_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed connection count for each standard metric."""
    return overall_breakdown(Tables(spark, data_dir)).select(
        "metric_order", "flows_count"
    )


def metric_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standard metric's unrounded percentage and its denominator, ``total_flows``."""
    breakdown = overall_breakdown(Tables(spark, data_dir))
    return breakdown.select("metric_order", "total_flows", "percentage")


def metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard metrics unpivoted to one labelled row per metric."""
    return overall_breakdown(Tables(spark, data_dir)).select(*_METRIC_COLUMNS)


def metrics_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard metrics ranked by unrounded percentage."""
    breakdown = overall_breakdown(Tables(spark, data_dir))
    return breakdown.select("metric_rank", "metric", "value").orderBy("metric_rank")


def leading_metrics(
    spark: SparkSession, data_dir: str, *, causes: int = TOP_CAUSES
) -> DataFrame:
    """Return each customer's top-ranked metrics, including those with a zero count."""
    breakdowns = overall_breakdown(Tables(spark, data_dir), "customer_id")
    top_metrics = breakdowns.filter(F.col("metric_rank") <= causes)
    return top_metrics.select("customer_id", "metric_rank", *_METRIC_COLUMNS)


def busiest_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics for the top customers by volume, with each customer's rank and name."""
    tables = Tables(spark, data_dir)
    top_customers = busiest_customer_ranks(spark, data_dir)
    top_customers = F.broadcast(checkpoint(top_customers))
    top_customer_flows = tables.flows().join(top_customers, "customer_id", "left_semi")
    breakdowns = compute_breakdown(
        top_customer_flows, tables.drop_reasons(), tables.regions(), "customer_id"
    )
    return breakdowns.join(top_customers, "customer_id").select(
        "customer_rank", *CUSTOMER_COLUMNS, *_METRIC_COLUMNS
    )


def customer_config_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures caused by incomplete customer configuration."""
    return _compute_single_metric(spark, data_dir, metrics.CUSTOMER_CONFIG)


def known_service_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures caused by known service issues."""
    return _compute_single_metric(spark, data_dir, metrics.KNOWN)


def unknown_service_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures with an unknown drop reason."""
    return _compute_single_metric(spark, data_dir, metrics.UNKNOWN)


def potential_mitm_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures with an unknown drop reason that passed through the TLS module."""
    return _compute_single_metric(spark, data_dir, metrics.POTENTIAL_MITM)


def client_app_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures caused by the client or its application."""
    return _compute_single_metric(spark, data_dir, metrics.CLIENT_APP)


def origin_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures caused by the origin server."""
    return _compute_single_metric(spark, data_dir, metrics.ORIGIN)


def policy_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections dropped by a customer's own policy."""
    return _compute_single_metric(spark, data_dir, metrics.POLICY)


def _compute_single_metric(
    spark: SparkSession, data_dir: str, rule: metrics.MetricRule
) -> DataFrame:
    return overall_breakdown(Tables(spark, data_dir), rules=[rule]).select(
        *_METRIC_COLUMNS
    )
