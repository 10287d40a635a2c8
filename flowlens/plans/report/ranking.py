"""Customers ranked by traffic, with their failure rates.

The ranking uses total flows rather than failed flows because on-call staff monitor the largest
customers whether or not they have failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import DEFAULT_END, DEFAULT_START, Epoch, TimeWindow
from flowlens.functions.flows import failure_percentage, flow_sum_aggs
from flowlens.functions.text import format_customer_stats, format_ratio
from flowlens.operators.lookups import add_customer_names
from flowlens.operators.ranking import Order, rank_rows, top_rows
from flowlens.sources.tables import Tables

TOP_CUSTOMERS = 5


def customer_rank_order() -> Order:
    """Return the customer sort order: total flows descending, then id and name as tiebreakers."""
    return [-F.col("total_flows"), "customer_id", "customer_id_name"]


def customer_stats() -> Column:
    """Format a customer's summary line from its name and flow totals."""
    ratio = format_ratio("failed_flows", "total_flows")
    line = format_customer_stats("customer_id_name", ratio, failure_percentage())
    return line.alias("customer_stats")


def sum_by_customer(flows: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate ``total_flows`` and ``failed_flows`` per customer id and name.

    Flows are aggregated to one row per customer before the lookup join, which avoids join skew.
    """
    return add_customer_names(
        flows.groupBy("customer_id").agg(*flow_sum_aggs()), customers
    )


def keep_top_customers(totals_df: DataFrame, limit: int = TOP_CUSTOMERS) -> DataFrame:
    """Keep the top customers by total flows and add ``customer_rank``. Requires customer names."""
    return top_rows(totals_df, customer_rank_order(), limit, "customer_rank")


def find_top_customers(
    flows: DataFrame, customers: DataFrame, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers by traffic with their summary lines."""
    return keep_top_customers(sum_by_customer(flows, customers), limit).select(
        "customer_rank", "customer_id", "customer_id_name", customer_stats()
    )


def rank_all_customers(flows: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's failed (``false_conns``) and total connections, rate and rank."""
    return rank_rows(
        sum_by_customer(flows, customers), customer_rank_order(), "customer_rank"
    ).select(
        "customer_id",
        "customer_id_name",
        F.col("failed_flows").alias("false_conns"),
        F.col("total_flows").alias("total_conns"),
        format_ratio("failed_flows", "total_flows").alias("failure_total_conns"),
        failure_percentage().alias("percentage"),
        "customer_rank",
    )


def top_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Epoch = DEFAULT_START,
    end: Epoch = DEFAULT_END,
    limit: int = TOP_CUSTOMERS,
) -> DataFrame:
    """Rank the top customers by traffic in a time window and report their failure rates."""
    window = TimeWindow.parse(start, end)
    tables = Tables(spark, data_dir)
    return find_top_customers(tables.flows(window), tables.customers(), limit)


def customer_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Epoch = DEFAULT_START,
    end: Epoch = DEFAULT_END,
) -> DataFrame:
    """Compute every customer's traffic, failures, failure rate and rank in a time window."""
    window = TimeWindow.parse(start, end)
    tables = Tables(spark, data_dir)
    return rank_all_customers(tables.flows(window), tables.customers())
