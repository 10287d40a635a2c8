"""Failure episodes: sustained periods in which most of a customer's connections fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import (
    flow_sum_aggs,
    is_failed,
    is_mostly_failing,
    sum_columns,
)
from flowlens.functions.times import QUARTER_HOUR, slot_start, time_slot
from flowlens.operators.joins import broadcast_if_small
from flowlens.operators.ranking import best_by
from flowlens.operators.runs import label_runs
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

MIN_BUCKETS = 3


def find_episodes(flows: DataFrame, min_buckets: int = MIN_BUCKETS) -> DataFrame:
    """Return each customer's failure episodes with their most common drop reason.

    An episode is at least ``min_buckets`` consecutive 15-minute buckets in which most flows fail.
    """
    bucket_keys = ["customer_id", "quarter"]
    episode_keys = ["customer_id", "run_start", "run_end"]
    flows_with_bucket = flows.withColumn(
        "quarter", time_slot("bucket_ts", QUARTER_HOUR)
    )
    failing_buckets = (
        flows_with_bucket.groupBy(*bucket_keys)
        .agg(*flow_sum_aggs())
        .filter(is_mostly_failing())
    )
    episode_buckets = checkpoint(
        label_runs(failing_buckets, ["customer_id"], "quarter").filter(
            F.col("run_end") - F.col("run_start") >= min_buckets
        )
    )
    main_reasons = (
        flows_with_bucket.filter(is_failed() & F.col("drop_reason").isNotNull())
        .join(
            broadcast_if_small(episode_buckets.select("quarter", *episode_keys)),
            bucket_keys,
        )
        .groupBy(*episode_keys, "drop_reason")
        .agg(*sum_columns("flows"))
        .groupBy(*episode_keys)
        .agg(best_by("drop_reason", "flows").alias("main_reason"))
    )
    return (
        episode_buckets.groupBy(*episode_keys)
        .agg(*sum_columns("total_flows", "failed_flows"))
        .join(main_reasons, episode_keys, "left")
        .select(
            "customer_id",
            slot_start("run_start", QUARTER_HOUR).alias("start_ts"),
            slot_start("run_end", QUARTER_HOUR).alias("end_ts"),
            "total_flows",
            "failed_flows",
            "main_reason",
        )
    )


def failure_episodes(
    spark: SparkSession, data_dir: str, *, min_buckets: int = MIN_BUCKETS
) -> DataFrame:
    """Find each customer's failure episodes, with their time range and most common drop reason."""
    return find_episodes(Tables(spark, data_dir).flows(), min_buckets)
