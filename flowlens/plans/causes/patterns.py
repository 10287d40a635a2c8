"""Frequent combinations of reason, region and modules among failed flows.

This is frequent-itemset mining weighted by flow count, which Spark's FP-growth does not support.
Patterns start from a reason, a region, both or neither, and are extended by one module per pass.
Infrequent patterns are pruned, which avoids enumerating every subset of a long module list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import require_positive
from flowlens.functions.flows import (
    failure_percentage,
    has_failures,
    min_count_for_percentage,
    module_names,
    sum_columns,
)
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

MIN_SUPPORT_PERCENT = 1.0


def mine_patterns(
    flows: DataFrame, min_percent: float = MIN_SUPPORT_PERCENT
) -> DataFrame:
    """Return every pattern that matches at least ``min_percent`` of the failed flows."""
    require_positive(min_percent=min_percent)
    failures = checkpoint(
        flows.filter(has_failures())
        .groupBy("drop_reason", "region_code", "modules")
        .agg(F.sum("flows").alias("failed_flows"))
        .withColumn("modules", module_names())
    )
    total_failed = failures.agg(F.sum("failed_flows")).first()[0] or 0
    is_frequent = F.col("failed_flows") >= min_count_for_percentage(
        total_failed, min_percent
    )

    # Each candidate holds a pattern, the remaining modules that can extend it, and its flow count.
    candidates = _aggregate_candidates(_initial_candidates(failures, is_frequent))
    levels = [_find_frequent_patterns(candidates, is_frequent)]
    while not (
        candidates := _aggregate_candidates(_extend_candidates(candidates, levels[-1]))
    ).isEmpty():
        levels.append(_find_frequent_patterns(candidates, is_frequent))

    patterns = reduce(DataFrame.unionByName, levels).select("pattern.*", "failed_flows")
    first_item = F.coalesce("drop_reason", "region_code", F.get("modules", 0))
    return patterns.filter(first_item.isNotNull()).select(
        "drop_reason",
        "region_code",
        F.array_join("modules", ",").alias("module_names"),
        "failed_flows",
        failure_percentage(total=F.lit(total_failed)).alias("percentage"),
    )


def _initial_candidates(failures: DataFrame, is_frequent: Column) -> DataFrame:
    """Build the seed patterns, which have no modules. Infrequent modules are pruned up front."""
    frequent_modules = (
        failures.select(F.explode("modules").alias("name"), "failed_flows")
        .groupBy("name")
        .agg(*sum_columns("failed_flows"))
        .filter(is_frequent)
        .agg(F.collect_list("name"))
    )
    seeds = failures.withColumn(
        "extensions", F.array_intersect("modules", frequent_modules.scalar())
    )
    for name in ("drop_reason", "region_code"):
        seeds = seeds.withColumn(
            name, F.explode(F.array_distinct(F.array(F.lit(None), name)))
        )
    return seeds.withColumn("pattern", _pattern(F.array().cast("array<string>")))


def _extend_candidates(
    candidates: DataFrame, frequent_patterns: DataFrame
) -> DataFrame:
    """Extend frequent patterns by one module, in module order to avoid duplicate itemsets."""
    exploded = candidates.join(frequent_patterns, "pattern", "left_semi").select(
        "pattern.*",
        "extensions",
        "failed_flows",
        F.posexplode("extensions").alias("index", "name"),
    )
    return exploded.select(
        _pattern(F.array_append("modules", F.col("name"))).alias("pattern"),
        F.slice("extensions", F.col("index") + 2, F.size("extensions")).alias(
            "extensions"
        ),
        "failed_flows",
    )


def _pattern(modules: Column) -> Column:
    return F.struct("drop_reason", "region_code", modules.alias("modules"))


def _aggregate_candidates(candidates: DataFrame) -> DataFrame:
    return checkpoint(
        candidates.groupBy("pattern", "extensions").agg(*sum_columns("failed_flows"))
    )


def _find_frequent_patterns(candidates: DataFrame, is_frequent: Column) -> DataFrame:
    return (
        candidates.groupBy("pattern")
        .agg(*sum_columns("failed_flows"))
        .filter(is_frequent)
    )


def frequent_failure_patterns(
    spark: SparkSession, data_dir: str, *, min_percent: float = MIN_SUPPORT_PERCENT
) -> DataFrame:
    """Mine frequent combinations of reason, region and modules from failed flows."""
    return mine_patterns(Tables(spark, data_dir).flows(), min_percent)
