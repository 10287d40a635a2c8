"""Memory-efficient sketches for distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import require_positive
from flowlens.functions.flows import (
    failure_percentage,
    flow_sum_aggs,
    has_failures,
    min_count_for_percentage,
    sum_columns,
)
from flowlens.functions.times import flow_date
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

HEAVY_HITTER_PERCENT = 0.1

# The theta sketch retains the 2**14 smallest hashes. It is exact up to that many customers and has
# a standard error of about 0.8% at higher cardinalities.
_DISTINCT_BITS = 14

# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_COUNTERS = 2**16


def estimate_affected_customers(flows: DataFrame) -> DataFrame:
    """Return exact failed flow totals and approximate distinct customers per day and reason."""
    customer_count = F.theta_sketch_estimate(
        F.theta_sketch_agg("customer_id", _DISTINCT_BITS)
    )
    return (
        flows.filter(has_failures())
        .groupBy(flow_date(), "drop_reason")
        .agg(
            F.sum("flows").alias("failed_flows"),
            customer_count.alias("affected_customers"),
        )
    )


def estimate_rate_quantiles(flows: DataFrame) -> DataFrame:
    """Estimate quantiles of per-customer, per-bucket failure rates for each region and day."""
    quantiles = F.percentile_approx(
        failure_percentage(), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        flows.filter(F.col("region_code").isNotNull())
        .groupBy("customer_id", "region_code", "bucket_ts")
        .agg(*flow_sum_aggs())
        .filter(F.col("total_flows") > 0)
        .groupBy("region_code", flow_date())
        .agg(
            F.count("*").alias("observations"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitters(
    flows: DataFrame, min_percent: float = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Return (customer, reason) pairs that account for at least ``min_percent`` of failed flows.

    The first pass hashes all pairs into a fixed number of counters. Each counter is an upper bound
    for its pairs, so the second pass only aggregates the few pairs whose counter meets the
    threshold (Fang et al., "Computing Iceberg Queries Efficiently", VLDB 1998). There are no false
    negatives, and most infrequent pairs are never held in memory or shuffled.
    """
    require_positive(min_percent=min_percent)
    group_keys = ["customer_id", "drop_reason"]
    failures = flows.filter(
        has_failures() & F.col("drop_reason").isNotNull()
    ).withColumn("counter", F.pmod(F.xxhash64(*group_keys), F.lit(_COUNTERS)))
    counters = checkpoint(failures.groupBy("counter").agg(*sum_columns("flows")))
    total_failed = counters.agg(F.sum("flows")).first()[0] or 0
    meets_threshold = F.col("flows") >= min_count_for_percentage(
        total_failed, min_percent
    )
    return (
        failures.join(
            F.broadcast(counters.filter(meets_threshold)), "counter", "left_semi"
        )
        .groupBy(*group_keys)
        .agg(*sum_columns("flows"))
        .filter(meets_threshold)
        .withColumnRenamed("flows", "estimated_flows")
    )


def approx_affected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers affected by each failure reason per day."""
    return estimate_affected_customers(Tables(spark, data_dir).flows())


def approx_failure_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 customer failure rates per region and day."""
    return estimate_rate_quantiles(Tables(spark, data_dir).flows())


def approx_heavy_failures(
    spark: SparkSession, data_dir: str, *, min_percent: float = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Find heavy-hitter (customer, reason) pairs among failed flows with low memory usage."""
    return find_heavy_hitters(Tables(spark, data_dir).flows(), min_percent)
