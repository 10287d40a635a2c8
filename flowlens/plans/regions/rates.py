"""Failure rates by region, and the top failing customers in each region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.flows import (
    failure_percentage,
    flow_sum_aggs,
    has_failures,
    percentage_or_null,
    sum_columns,
)
from flowlens.operators.lookups import with_region_code
from flowlens.operators.ranking import top_rows_per_group
from flowlens.plans.report.ranking import TOP_CUSTOMERS
from flowlens.sources.tables import Tables

UNKNOWN_GEO = "unknown"


def roll_up_regions(flows: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate flow totals and distinct affected customers per region, per geo and overall.

    A region listed under several geos is assigned to the first by name to avoid double counting.
    """
    geo_lookup = (
        with_region_code(regions).groupBy("region_code").agg(F.min("geo").alias("geo"))
    )
    affected_id = F.when(has_failures(), F.col("customer_id")).alias("affected_id")
    rollup_level = (
        F.when(F.grouping("geo") == 1, "all")
        .when(F.grouping("region_code") == 1, "geo")
        .otherwise("region")
    )
    stat_columns = ["total_flows", "failed_flows", "affected_customers"]
    rollup_df = (
        flows.groupBy("region_code", affected_id)
        .agg(*flow_sum_aggs())
        .join(geo_lookup, "region_code", "left")
        .fillna(UNKNOWN_GEO, ["geo"])
        .rollup("geo", "region_code")
        .agg(
            rollup_level.alias("rollup_level"),
            *sum_columns("total_flows", "failed_flows"),
            F.count_distinct("affected_id").alias("affected_customers"),
        )
    )
    # A rollup of empty input has no grand total, so always union in a zero-valued total row.
    zero_total_df = flows.sparkSession.range(1).select(
        F.lit("all").alias("rollup_level"),
        *(F.lit(0).alias(name) for name in stat_columns),
    )
    group_keys = ["rollup_level", "geo", "region_code"]
    return (
        rollup_df.unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*sum_columns(*stat_columns))
        .withColumn("percentage", failure_percentage())
        .select(
            *group_keys,
            "total_flows",
            "failed_flows",
            "percentage",
            "affected_customers",
        )
    )


def find_top_failing_customers(
    flows: DataFrame, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return each region's top customers by failure count, with their rate in all other regions.

    A low failure rate in other regions suggests a regional issue; a high one, a customer issue.
    """

    def sum_other_regions(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("customer_id")) - F.col(column)

    totals_df = (
        flows.filter(F.col("region_code").isNotNull())
        .groupBy("region_code", "customer_id")
        .agg(*flow_sum_aggs())
        .withColumn(
            "elsewhere_percentage",
            percentage_or_null(
                sum_other_regions("failed_flows"), sum_other_regions("total_flows")
            ),
        )
        .filter(F.col("failed_flows") > 0)
    )
    order_by = [-F.col("failed_flows"), "customer_id"]
    return top_rows_per_group(
        totals_df, ["region_code"], order_by, limit, "failure_rank"
    ).select(
        "region_code",
        "failure_rank",
        "customer_id",
        "total_flows",
        "failed_flows",
        failure_percentage().alias("percentage"),
        "elsewhere_percentage",
    )


def region_failure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates and affected customers per region, per geo and overall."""
    tables = Tables(spark, data_dir)
    return roll_up_regions(tables.flows(), tables.regions())


def region_top_failing_customers(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """List each region's top failing customers, with their failure rate in other regions."""
    return find_top_failing_customers(Tables(spark, data_dir).flows(), limit)
