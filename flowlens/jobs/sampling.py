"""Downsample flow rows for long-term retention and estimate totals from the sample.

Uses threshold sampling (Duffield, Lund and Thorup, "Learn More, Sample Less", 2005). Each row is
sampled with probability proportional to its flow count and weighted to account for dropped rows,
so the sum of weights is an unbiased estimate of total flows for any subset selected later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import require_positive
from flowlens.functions.flows import has_traffic, is_failed
from flowlens.functions.times import flow_date
from flowlens.session import resolve_output_dir
from flowlens.sources.tables import Tables, save_table

SAMPLING_THRESHOLD = 1_000


def sample_flows(
    flows: DataFrame, threshold: int = SAMPLING_THRESHOLD, seed: int = 0
) -> DataFrame:
    """Sample each row with probability ``min(1, flows / threshold)`` and add its ``weight``.

    Sampling uses a hash of the seed and the row, so it is stable across retries and repartitioning.
    Duplicate rows are kept or dropped together unless a unique column distinguishes them.
    """
    require_positive(threshold=threshold)
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), *flows.columns), F.lit(threshold))
    return flows.filter(hash_bucket < F.col("flows")).withColumn(
        "weight", F.greatest("flows", F.lit(threshold))
    )


def estimate_daily_totals(sample: DataFrame, days: DataFrame) -> DataFrame:
    """Estimate traffic and failures for each ``flow_date`` in ``days`` from the sample."""
    estimates = sample.groupBy(flow_date()).agg(
        F.count("*").alias("sampled_rows"),
        F.sum("weight").alias("estimated_flows"),
        F.sum(F.when(is_failed(), F.col("weight"))).alias("estimated_failed_flows"),
    )
    return days.join(estimates, "flow_date", "left").fillna(0)


def sampled_flow_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = SAMPLING_THRESHOLD,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Save a size-weighted sample of flow rows and estimate daily traffic and failures from it.

    Overwrites ``flow_sample/`` with the sampled rows and their weights.
    """
    flows = (
        Tables(spark, data_dir).read_with_row_address("flow_agg").filter(has_traffic())
    )
    path = f"{resolve_output_dir(spark, output_dir, 'sample')}/flow_sample"
    sample = save_table(sample_flows(flows, threshold, seed).drop("row_address"), path)
    return estimate_daily_totals(sample, flows.select(flow_date()).distinct())
