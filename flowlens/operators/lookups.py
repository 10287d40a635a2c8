"""Joins from flow rows to the customer, reason and region lookups.

Lookup keys are not unique, and reports count a flow once for every lookup row that it matches.
The ``join_*`` functions return one row per match. Aggregations instead use pre-aggregated lookups
with one row and a match count per key, so duplicate keys scale the totals without join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import display_name


def join_customers(flows: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join the customer lookup to add ``account``."""
    accounts = customers.select(F.col("config_id").alias("customer_id"), "account")
    return flows.join(accounts, "customer_id", "left")


def join_drop_reasons(flows: DataFrame, drop_reasons: DataFrame) -> DataFrame:
    """Left join the reason lookup on the exact ``drop_reason`` to add ``category``."""
    return flows.join(drop_reasons, "drop_reason", "left")


def join_regions(flows: DataFrame, regions: DataFrame) -> DataFrame:
    """Left join the region lookup to add its columns."""
    return flows.join(with_region_code(regions), "region_code", "left")


def with_region_code(regions: DataFrame) -> DataFrame:
    """Add the region id as a string join key, so code ``07`` does not match region 7."""
    return regions.withColumn("region_code", F.col("region_id").cast("string"))


def known_regions(regions: DataFrame) -> DataFrame:
    """Return each region's ``region_code``, ``region_id`` and lookup row count (``region_rows``)."""
    return (
        with_region_code(regions.filter(F.col("region_id").isNotNull()))
        .groupBy("region_code", "region_id")
        .agg(F.count("*").alias("region_rows"))
    )


def add_customer_names(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_id_name`` to per-customer totals, returning one row per distinct name.

    ``total_flows`` and ``failed_flows`` are multiplied by the number of lookup rows with that name,
    which is equivalent to joining before aggregating. Other columns are unchanged.
    """
    name_counts = customers.groupBy(
        F.col("config_id").alias("customer_id"),
        display_name("account", "config_id").alias("customer_id_name"),
    ).agg(F.count("*").alias("name_rows"))
    match_count = F.coalesce("name_rows", F.lit(1))
    enriched_totals = totals.join(name_counts, "customer_id", "left").withColumns(
        {
            "customer_id_name": display_name("customer_id_name", "customer_id"),
            "total_flows": F.col("total_flows") * match_count,
            "failed_flows": F.col("failed_flows") * match_count,
        }
    )
    return enriched_totals.drop("name_rows")
