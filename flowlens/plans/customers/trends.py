"""Failure rate trends per customer.

Flows are pre-aggregated by customer and period before applying window functions to avoid data skew.
A customer with a third of all traffic then has no more rows than any other always-active customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from flowlens.functions.flows import failure_percentage, flow_sum_aggs, flows_if
from flowlens.functions.times import HOUR, floor_time, flow_date, time_slot
from flowlens.operators.metrics import KNOWN, UNKNOWN, match_flows
from flowlens.operators.trailing import with_trailing_columns
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

BUDGET_PERCENT = 1.0

# A spike is more than this many standard deviations above the previous week's mean. The baseline
# requires at least 24 hours of data. The standard deviation is floored at one percentage point so
# that an isolated failure does not flag a customer that normally has none.
SPIKE_DEVIATIONS = 3.0
_BASELINE_HOURS = 168
_MIN_BASELINE_HOURS = 24
_MIN_DEVIATION = 1.0


def compare_with_last_week(flows: DataFrame) -> DataFrame:
    """Compare each customer's daily totals with those a week earlier, where either day has data."""
    daily = checkpoint(flows.groupBy("customer_id", flow_date()).agg(*flow_sum_aggs()))
    start_date, end_date = daily.agg(
        F.date_add(F.min("flow_date"), 7), F.max("flow_date")
    ).first()
    previous_week = daily.select(
        "customer_id",
        F.date_add("flow_date", 7).alias("flow_date"),
        F.col("total_flows").alias("previous_total_flows"),
        F.col("failed_flows").alias("previous_failed_flows"),
    )

    # Cross-multiply to compare the two rates exactly, casting to decimal to avoid overflow.
    current_scaled = F.col("failed_flows").cast("decimal(19,0)") * F.col(
        "previous_total_flows"
    )
    previous_scaled = F.col("previous_failed_flows").cast("decimal(19,0)") * F.col(
        "total_flows"
    )
    trend = (
        F.when(F.least("total_flows", "previous_total_flows") <= 0, "no_comparison")
        .when(current_scaled > previous_scaled, "worse")
        .when(current_scaled < previous_scaled, "better")
        .otherwise("same")
    )
    return (
        daily.join(previous_week, ["customer_id", "flow_date"], "full")
        .filter(F.col("flow_date").between(start_date, end_date))
        .fillna(0)
        .withColumn("trend", trend)
    )


def track_error_budget(
    flows: DataFrame, drop_reasons: DataFrame, budget_percent: float = BUDGET_PERCENT
) -> DataFrame:
    """Compute daily and month-to-date service-side failures per customer and flag budget overruns.

    Service-side failures are those caused by known issues and those with an unknown reason.
    """
    daily = (
        match_flows(flows, drop_reasons)
        .groupBy("customer_id", flow_date())
        .agg(
            F.sum(flows_if(KNOWN.applies() | UNKNOWN.applies())).alias("service_flows"),
            F.sum("flows").alias("total_flows"),
        )
    )
    month_to_date = Window.partitionBy(
        "customer_id", F.trunc("flow_date", "month")
    ).orderBy("flow_date")
    budget_used = F.col("month_service_flows").cast("decimal(19,0)") * 100
    budget_limit = F.col("month_total_flows") * F.lit(budget_percent).cast(
        "decimal(9,6)"
    )
    return daily.select(
        "customer_id",
        "flow_date",
        "service_flows",
        F.sum("service_flows").over(month_to_date).alias("month_service_flows"),
        F.sum("total_flows").over(month_to_date).alias("month_total_flows"),
    ).withColumn("over_budget", budget_used > budget_limit)


def find_spikes(flows: DataFrame, deviations: float = SPIKE_DEVIATIONS) -> DataFrame:
    """Return hours when a customer's failure rate exceeds a threshold based on its prior week."""

    def build_baseline_stats(window: WindowSpec) -> dict[str, Column]:
        prior_week = window.rangeBetween(-_BASELINE_HOURS, -1)
        stddev = F.greatest(
            F.stddev_samp("percentage").over(prior_week), F.lit(_MIN_DEVIATION)
        )
        return {
            "baseline_hours": F.count("*").over(prior_week),
            "threshold": F.avg("percentage").over(prior_week) + deviations * stddev,
        }

    hourly = (
        flows.groupBy("customer_id", floor_time("bucket_ts", HOUR).alias("hour_ts"))
        .agg(*flow_sum_aggs())
        .filter(F.col("total_flows") > 0)
        .withColumn("percentage", failure_percentage())
    )
    hour = time_slot("hour_ts", HOUR)
    return (
        with_trailing_columns(
            hourly, ["customer_id"], hour, _BASELINE_HOURS, build_baseline_stats
        )
        .filter(F.col("baseline_hours") >= _MIN_BASELINE_HOURS)
        .filter(F.col("percentage") > F.col("threshold"))
    )


def week_over_week_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every customer's daily traffic and failures with the same weekday a week before."""
    return compare_with_last_week(Tables(spark, data_dir).flows())


def error_budget_burn(
    spark: SparkSession, data_dir: str, *, budget_percent: float = BUDGET_PERCENT
) -> DataFrame:
    """Track service-side failures against each customer's monthly error budget."""
    tables = Tables(spark, data_dir)
    return track_error_budget(tables.flows(), tables.drop_reasons(), budget_percent)


def failure_spikes(
    spark: SparkSession, data_dir: str, *, deviations: float = SPIKE_DEVIATIONS
) -> DataFrame:
    """Detect hourly spikes in each customer's failure rate relative to its previous week."""
    return find_spikes(Tables(spark, data_dir).flows(), deviations)
