"""Drop reasons that need attention: those not mapped to any metric, and newly seen ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import (
    has_failures,
    is_failed,
    is_unknown_reason,
    sum_columns,
)
from flowlens.functions.text import is_non_empty
from flowlens.functions.times import DAY, add_seconds
from flowlens.operators.metrics import reason_metrics
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables


def find_unexplained_reasons(flows: DataFrame, drop_reasons: DataFrame) -> DataFrame:
    """Return the drop reasons that map to no metric, and why each is unmapped.

    A reason missing from the lookup table gets a ``similar_reason`` if an entry differs from it
    only in case or surrounding spaces.
    """
    normalized_reason = F.lower(F.trim("drop_reason")).alias("spelling")
    known_reasons = drop_reasons.groupBy("drop_reason").agg(F.lit(True).alias("listed"))
    similar_reasons = drop_reasons.groupBy(normalized_reason).agg(
        F.min("drop_reason").alias("similar_reason")
    )
    problem = (
        F.when(F.col("drop_reason").isNull(), "null_reason")
        .when(F.col("listed"), "other_category")
        .otherwise("not_in_lookup")
    )
    return (
        flows.filter(is_failed() & ~is_unknown_reason())
        .join(reason_metrics(drop_reasons), "drop_reason", "left_anti")
        .groupBy("drop_reason")
        .agg(
            F.sum("flows").alias("failed_flows"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .withColumn("spelling", normalized_reason)
        .join(known_reasons, "drop_reason", "left")
        .join(similar_reasons, "spelling", "left")
        .select(
            "drop_reason",
            problem.alias("problem"),
            "failed_flows",
            "customer_count",
            F.when(F.col("listed").isNull(), F.col("similar_reason")).alias(
                "similar_reason"
            ),
        )
    )


def find_first_occurrences(flows: DataFrame) -> DataFrame:
    """Return when and where each drop reason first appeared, and how many customers it affected."""
    occurrences = checkpoint(
        flows.filter(has_failures() & is_non_empty("drop_reason"))
        .groupBy("drop_reason", "customer_id", "region_code")
        .agg(
            F.min("bucket_ts").alias("seen_ts"),
            F.max("bucket_ts").alias("last_ts"),
            F.sum("flows").alias("failed_flows"),
        )
    )
    earliest = F.min(F.struct("seen_ts", F.col("region_code").isNull(), "region_code"))
    reason_stats = occurrences.groupBy("drop_reason").agg(
        earliest["seen_ts"].alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        earliest["region_code"].alias("first_region_code"),
        *sum_columns("failed_flows"),
    )
    return (
        occurrences.groupBy("drop_reason", "customer_id")
        .agg(F.min("seen_ts").alias("reached_ts"))
        .groupBy("drop_reason", "reached_ts")
        .agg(F.count("*").alias("customers"))
        .join(reason_stats, "drop_reason")
        .withColumn("on_first_day", F.col("reached_ts") < add_seconds("first_ts", DAY))
        .groupBy(*reason_stats.columns)
        .agg(
            F.sum("customers").alias("customer_count"),
            F.sum(F.when(F.col("on_first_day"), F.col("customers"))).alias(
                "first_day_customers"
            ),
        )
    )


def unexplained_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drop reasons that map to no metric, so the lookup table can be corrected."""
    tables = Tables(spark, data_dir)
    return find_unexplained_reasons(tables.flows(), tables.drop_reasons())


def drop_reason_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show when and where each reason first appeared and how fast it spread, e.g. post-release."""
    return find_first_occurrences(Tables(spark, data_dir).flows())
