"""Pairwise correlation of hourly failure rates between regions.

Flows are pre-aggregated to one rate per region and hour, then repartitioned by hour. Each task
partially aggregates the statistical moments of its region pairs, so only one row per pair and task
is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import flow_sum_aggs
from flowlens.functions.times import HOUR, time_slot
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

MIN_SHARED_HOURS = 24
MIN_CORRELATION = 0.2


def correlate_regions(
    flows: DataFrame,
    min_hours: int = MIN_SHARED_HOURS,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Return region pairs with correlated failure rates over the hours when both had traffic."""
    hourly_rates = checkpoint(
        flows.filter(F.col("region_code").isNotNull())
        .groupBy("region_code", time_slot("bucket_ts", HOUR).alias("hour"))
        .agg(*flow_sum_aggs())
        .filter(F.col("total_flows") > 0)
        .select(
            "region_code",
            "hour",
            (F.col("failed_flows") / F.col("total_flows")).alias("rate"),
        )
    )
    eligible_regions = (
        hourly_rates.groupBy("region_code").count().filter(F.col("count") >= min_hours)
    )
    num_partitions = flows.sparkSession.sparkContext.defaultParallelism
    repartitioned = hourly_rates.join(
        eligible_regions, "region_code", "left_semi"
    ).repartition(num_partitions, "hour")
    rates_a, rates_b = (
        repartitioned.toDF(f"region_{side}", "hour", f"rate_{side}") for side in "ab"
    )

    # Rounding can give a constant rate a nonzero stddev, so compare its min and max instead.
    both_vary = (F.min("rate_a") < F.max("rate_a")) & (
        F.min("rate_b") < F.max("rate_b")
    )
    stddev_product = F.stddev_samp("rate_a") * F.stddev_samp("rate_b")
    pearson = F.when(
        both_vary, F.try_divide(F.covar_samp("rate_a", "rate_b"), stddev_product)
    )
    return (
        rates_a.join(rates_b, "hour")
        .filter(F.col("region_a") < F.col("region_b"))
        .groupBy("region_a", "region_b")
        .agg(F.count("*").alias("shared_hours"), pearson.alias("correlation"))
        .filter(
            (F.col("shared_hours") >= min_hours)
            & (F.col("correlation") >= min_correlation)
        )
    )


def co_failing_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    min_hours: int = MIN_SHARED_HOURS,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Find region pairs with correlated failure rates, which may indicate a shared dependency."""
    return correlate_regions(
        Tables(spark, data_dir).flows(), min_hours, min_correlation
    )
