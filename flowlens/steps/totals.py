"""Ranking steps: aggregate flow rows by customer and rank customers by volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import failure_percentage
from flowlens.operators.ranking import rank_rows
from flowlens.plans.report.ranking import (
    TOP_CUSTOMERS,
    customer_rank_order,
    keep_top_customers,
    sum_by_customer,
)
from flowlens.sources.tables import Tables

CUSTOMER_COLUMNS = ["customer_id", "customer_id_name"]


def compute_overall_totals(tables: Tables) -> DataFrame:
    """Compute all-time total flows, failed flows and failure ``percentage`` per named customer."""
    totals = sum_by_customer(tables.flows(), tables.customers())
    return totals.withColumn("percentage", failure_percentage())


def customer_flow_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total connection count."""
    totals = compute_overall_totals(Tables(spark, data_dir))
    return totals.select(*CUSTOMER_COLUMNS, F.col("total_flows").alias("total_conns"))


def customer_failure_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's failed connection count."""
    totals = compute_overall_totals(Tables(spark, data_dir))
    return totals.select(*CUSTOMER_COLUMNS, F.col("failed_flows").alias("false_conns"))


def customer_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's unrounded failure rate."""
    return compute_overall_totals(Tables(spark, data_dir)).select(
        *CUSTOMER_COLUMNS, "percentage"
    )


def customers_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers ranked by flow volume."""
    totals = compute_overall_totals(Tables(spark, data_dir)).select(
        *CUSTOMER_COLUMNS, "total_flows"
    )
    return rank_rows(totals, customer_rank_order(), "customer_rank").orderBy(
        "customer_rank"
    )


def busiest_customers(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top ``limit`` customers by flow volume, as selected for a report."""
    totals = compute_overall_totals(Tables(spark, data_dir))
    return (
        totals.orderBy(*customer_rank_order())
        .limit(limit)
        .select(*CUSTOMER_COLUMNS, "total_flows")
    )


def busiest_customer_ranks(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers by flow volume with their report rank."""
    top_customers = keep_top_customers(
        compute_overall_totals(Tables(spark, data_dir)), limit
    )
    return top_customers.select(
        "customer_rank", *CUSTOMER_COLUMNS, "total_flows", "failed_flows"
    )


def busiest_customer_flows(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Filter flow rows to the top customers by flow volume."""
    top_customers = F.broadcast(busiest_customers(spark, data_dir, limit=limit))
    return (
        Tables(spark, data_dir).flows().join(top_customers, "customer_id", "left_semi")
    )
