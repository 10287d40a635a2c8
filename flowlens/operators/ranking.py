"""Ranks and running totals that never sort a whole table or group in one task.

``sort_keys`` are applied in ascending order and must leave no ties. Negate a numeric key to sort
it in descending order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.arguments import require_positive
from flowlens.functions import ColumnOrName, as_column
from flowlens.session import checkpoint

Order = Sequence[ColumnOrName]


def top_rows(df: DataFrame, sort_keys: Order, limit: int, rank_col: str) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task emits at most ``limit`` rows."""
    require_positive(limit=limit)
    key_cols = [
        as_column(key).alias(f"key_{index}") for index, key in enumerate(sort_keys)
    ]
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*key_cols, F.struct("*").alias("row")))
    )
    return (
        df.orderBy(*sort_keys)
        .limit(limit)
        .agg(sorted_rows.alias("leaders"))
        .select(F.posexplode("leaders.row").alias("position", "row"))
        .select((F.col("position") + 1).alias(rank_col), "row.*")
    )


def top_rows_per_group(
    df: DataFrame, group: Sequence[str], sort_keys: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark applies limits of up to 1,000 in every task before the shuffle, so even a very large group
    shuffles only a few rows per task.
    """
    require_positive(limit=limit)
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*sort_keys))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def best_by(value: ColumnOrName, score: ColumnOrName) -> Column:
    """Aggregate to the non-null value with the highest score, breaking ties by smallest value."""
    value = as_column(value)
    candidate = F.struct((-as_column(score)).alias("sort_key"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]


def running_totals(
    df: DataFrame,
    sort_keys: Order,
    measures: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum of each named measure, including the current row.

    Rows are range-partitioned by group and sort keys. Each partition is summed locally and then
    offset by the totals of preceding partitions, so only one row per partition and group is
    combined in a single task. Range boundaries are sampled, so the checkpoint keeps them
    consistent across both reads and task retries.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group, *sort_keys).withColumns(
            {
                "_group": F.struct(*group) if group else F.lit(0),
                "_range": F.spark_partition_id(),
            }
        )
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(name)
        for name in measures
    ]
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select("_group", "_range", F.struct(*offset_cols).alias("_offset"))
    )
    cumulative_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_cols = [
        (F.col("_offset")[name] + F.sum(measure).over(cumulative_window)).alias(name)
        for name, measure in measures.items()
    ]
    return partitioned.join(offsets, ["_group", "_range"]).select(
        *df.columns, *total_cols
    )


def rank_rows(
    df: DataFrame, sort_keys: Order, rank_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Assign 1-based row numbers within each group. Scales to groups of any size."""
    return running_totals(df, sort_keys, {rank_col: F.lit(1)}, group)
