"""Rankings across all customers: by day, by failures, and before and after late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import (
    failure_percentage,
    flow_sum_aggs,
    flows_if,
    is_failed,
)
from flowlens.functions.times import flow_date, is_loaded_within
from flowlens.operators.joins import broadcast_if_small
from flowlens.operators.ranking import rank_rows, running_totals, top_rows_per_group
from flowlens.plans.report.ranking import TOP_CUSTOMERS
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

REPORT_DELAY_MINUTES = 60


def rank_daily_top_customers(flows: DataFrame, limit: int = TOP_CUSTOMERS) -> DataFrame:
    """Return each day's top customers by volume, with their overall rank on the previous day.

    ``previous_rank`` is the number of customers that sort at or before the given one. Counting
    these for just the top customers avoids a full sort of each day's customers.
    """
    daily = checkpoint(flows.groupBy(flow_date(), "customer_id").agg(*flow_sum_aggs()))
    sort_keys = [-F.col("total_flows"), F.col("customer_id")]
    top_customers = checkpoint(
        top_rows_per_group(daily, ["flow_date"], sort_keys, limit, "customer_rank")
    )

    join_keys = ["flow_date", "customer_id"]
    previous_day = daily.select(
        F.date_add("flow_date", 1).alias("flow_date"),
        "customer_id",
        F.struct(*sort_keys).alias("place"),
    )
    rows_to_rank = checkpoint(
        previous_day.join(broadcast_if_small(top_customers), join_keys, "left_semi")
    )
    previous_ranks = (
        previous_day.select("flow_date", F.col("place").alias("rival_place"))
        .join(broadcast_if_small(rows_to_rank), "flow_date")
        .filter(F.col("rival_place") <= F.col("place"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_customers.join(previous_ranks, join_keys, "left").select(
        "flow_date",
        "customer_rank",
        "customer_id",
        "total_flows",
        "failed_flows",
        failure_percentage().alias("percentage"),
        "previous_rank",
    )


def measure_concentration(flows: DataFrame) -> DataFrame:
    """Rank customers with failures by failed flows, descending, with their cumulative share."""
    failing_customers = (
        flows.groupBy("customer_id")
        .agg(*flow_sum_aggs())
        .filter(F.col("failed_flows") > 0)
    )
    ranked = running_totals(
        failing_customers,
        [-F.col("failed_flows"), "customer_id"],
        {"failure_rank": F.lit(1), "running_failed_flows": F.col("failed_flows")},
    )
    total_failed = ranked.agg(F.sum("failed_flows")).scalar()
    return ranked.withColumn(
        "running_percentage", F.col("running_failed_flows") * 100.0 / total_failed
    )


def find_restatements(
    flows: DataFrame, delay_minutes: int = REPORT_DELAY_MINUTES
) -> DataFrame:
    """Return the reported and final totals and ranks for customer-days with late-arriving rows.

    Each daily report runs ``delay_minutes`` after the day ends, using the rows loaded by then.
    """
    is_on_time = is_loaded_within(delay_minutes * 60)
    measures = {
        "reported_flows": flows_if(is_on_time),
        "reported_failed_flows": flows_if(is_on_time & is_failed()),
        "final_flows": F.col("flows"),
        "final_failed_flows": flows_if(is_failed()),
    }
    daily = flows.groupBy(flow_date(), "customer_id").agg(
        *(F.sum(amount).alias(name) for name, amount in measures.items()),
        F.bool_or(is_on_time).alias("any_seen"),
        F.bool_or(~is_on_time).alias("any_late"),
    )

    # Compute the reported and final rankings in a single sort, as two groups per day.
    is_final = F.col("is_final")
    versions = daily.withColumn("is_final", F.explode(F.lit([False, True])))
    volume = F.when(is_final, F.col("final_flows")).otherwise(F.col("reported_flows"))
    ranked = rank_rows(
        versions.filter(is_final | F.col("any_seen")),
        [-volume, "customer_id"],
        "rank",
        group=["flow_date", "is_final"],
    )

    def rank_where(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("rank")))

    return (
        ranked.filter("any_late")
        .groupBy("flow_date", "customer_id", *measures)
        .agg(
            rank_where(~is_final).alias("reported_rank"),
            rank_where(is_final).alias("final_rank"),
        )
    )


def daily_top_customers(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """List each day's top customers by volume and their rank on the previous day."""
    return rank_daily_top_customers(Tables(spark, data_dir).flows(), limit)


def failure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by failed flows and show how concentrated the failures are."""
    return measure_concentration(Tables(spark, data_dir).flows())


def late_row_restatement(
    spark: SparkSession, data_dir: str, *, delay_minutes: int = REPORT_DELAY_MINUTES
) -> DataFrame:
    """Show how rows arriving after the daily report changed customers' totals and ranks."""
    return find_restatements(Tables(spark, data_dir).flows(), delay_minutes)
