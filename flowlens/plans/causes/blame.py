"""Customer failure rates adjusted for regional effects.

Failed flows are modelled as ``flows * customer_factor * region_factor`` and fitted by iterative
proportional scaling. If a customer fails only because it uses an unreliable region, the customer
gets a small factor and the region a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.arguments import require_positive
from flowlens.functions.flows import flow_sum_aggs, has_traffic, sum_columns
from flowlens.operators.joins import join_strategy
from flowlens.session import cached, checkpoint
from flowlens.sources.tables import Tables

ITERATIONS = 10


def fit_blame_factors(flows: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return one row per customer and per region with its flow totals and fitted ``factor``.

    The customer-region sums are partitioned by customer once. As long as the region factors are
    small enough to broadcast, each iteration shuffles only the partial sums per region.
    """
    require_positive(iterations=iterations)
    sum_aggs = sum_columns("total_flows", "failed_flows")
    sums = checkpoint(
        flows.filter(has_traffic() & F.col("region_code").isNotNull())
        .groupBy("customer_id", "region_code")
        .agg(*flow_sum_aggs())
    )
    # Spark does not coalesce cached partitions, so reuse the partition count it chose for the sums.
    with cached(
        sums.repartition(max(sums.rdd.getNumPartitions(), 1), "customer_id")
    ) as pair_sums:
        regions = checkpoint(
            pair_sums.groupBy("region_code").agg(*sum_aggs, F.lit(1.0).alias("factor"))
        )
        strategy = join_strategy(regions)
        for _ in range(iterations):
            factors = regions.select(
                "region_code", F.col("factor").alias("region_factor")
            )
            fitted = _fit_customer_factors(pair_sums, factors.hint(strategy))
            expected = F.sum(F.col("total_flows") * F.col("customer_factor"))
            factor = _safe_ratio(F.sum("failed_flows"), expected).alias("factor")
            regions = checkpoint(fitted.groupBy("region_code").agg(*sum_aggs, factor))
        customers = checkpoint(
            fitted.groupBy("customer_id").agg(
                *sum_aggs, F.max("customer_factor").alias("factor")
            )
        )
    return _to_subject_rows(customers, "customer", "customer_id").unionByName(
        _to_subject_rows(regions, "region", "region_code")
    )


def _fit_customer_factors(pair_sums: DataFrame, region_factors: DataFrame) -> DataFrame:
    """Add ``customer_factor``. Each customer has one row per region, regardless of its traffic."""
    customer_window = Window.partitionBy("customer_id")
    expected = F.sum(F.col("total_flows") * F.col("region_factor")).over(
        customer_window
    )
    return pair_sums.join(region_factors, "region_code").withColumn(
        "customer_factor",
        _safe_ratio(F.sum("failed_flows").over(customer_window), expected),
    )


def _safe_ratio(failed: Column, expected: Column) -> Column:
    return F.coalesce(F.try_divide(failed, expected), F.lit(0.0))


def _to_subject_rows(factors: DataFrame, kind: str, subject_col: str) -> DataFrame:
    subject = F.col(subject_col).cast("string").alias("subject")
    return factors.select(
        F.lit(kind).alias("kind"), subject, "total_flows", "failed_flows", "factor"
    )


def failure_blame_factors(
    spark: SparkSession, data_dir: str, *, iterations: int = ITERATIONS
) -> DataFrame:
    """Estimate customer failure rates adjusted for the regions they use."""
    return fit_blame_factors(Tables(spark, data_dir).flows(), iterations)
