"""Analyses driven by the customer table, so customers without traffic are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import DEFAULT_CUTOFF, Epoch, parse_epoch
from flowlens.functions.flows import (
    failure_percentage,
    flow_sum_aggs,
    flows_if,
    has_traffic,
    is_failed,
    sum_columns,
)
from flowlens.functions.text import is_non_empty
from flowlens.functions.times import epoch_to_timestamp
from flowlens.operators.ranking import best_by
from flowlens.sources.tables import Tables


def aggregate_by_account(flows: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate flows by exact account name. An ID shared by two accounts counts fully in both."""
    account_customers = (
        _known_customers(customers).filter(is_non_empty("account")).distinct()
    )
    worst_customer = best_by(
        F.when(F.col("failed_flows") > 0, F.col("customer_id")), "failed_flows"
    )
    return (
        account_customers.join(
            flows.groupBy("customer_id").agg(*flow_sum_aggs()), "customer_id", "left"
        )
        .fillna(0, ["total_flows", "failed_flows"])
        .groupBy("account")
        .agg(
            F.count("*").alias("id_count"),
            *sum_columns("total_flows", "failed_flows"),
            failure_percentage(F.sum("failed_flows"), F.sum("total_flows")).alias(
                "percentage"
            ),
            worst_customer.alias("worst_customer_id"),
        )
    )


def find_inactive_customers(
    flows: DataFrame, customers: DataFrame, cutoff: int
) -> DataFrame:
    """Return known customers with no successful connection at or after the cutoff.

    ``recent_failed_flows`` distinguishes customers whose flows all fail from those that churned.
    """
    is_recent = F.col("bucket_ts") >= epoch_to_timestamp(cutoff)
    activity = flows.groupBy("customer_id").agg(
        F.max(F.when(has_traffic() & ~is_failed(), F.col("bucket_ts"))).alias(
            "last_success_ts"
        ),
        F.sum(flows_if(is_recent & is_failed())).alias("recent_failed_flows"),
        F.sum(flows_if(~is_recent)).alias("earlier_flows"),
    )
    last_success = F.col("last_success_ts")
    return (
        _known_customers(customers)
        .select("customer_id")
        .distinct()
        .join(activity, "customer_id", "left")
        .filter(last_success.isNull() | (last_success < epoch_to_timestamp(cutoff)))
        .fillna(0, ["recent_failed_flows", "earlier_flows"])
    )


def _known_customers(customers: DataFrame) -> DataFrame:
    valid_customers = customers.filter(F.col("config_id").isNotNull())
    return valid_customers.select(F.col("config_id").alias("customer_id"), "account")


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's failure rate across its IDs, and the ID with the most failures."""
    tables = Tables(spark, data_dir)
    return aggregate_by_account(tables.flows(), tables.customers())


def silent_customers(
    spark: SparkSession, data_dir: str, *, cutoff: Epoch = DEFAULT_CUTOFF
) -> DataFrame:
    """Find known customers with no recent successful traffic, which volume rankings miss."""
    cutoff = parse_epoch(cutoff)
    tables = Tables(spark, data_dir)
    return find_inactive_customers(tables.flows(), tables.customers(), cutoff)
