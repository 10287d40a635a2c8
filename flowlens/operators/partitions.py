"""Partition counts based on data size, for operations that hold a whole partition in memory.

Spark's own partition count has a fixed upper bound, below which it is based on compressed shuffle
size. That is a poor estimate of hash table or sort buffer memory, especially after an explode.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import SparkSession

ROWS_PER_TASK = 1_000_000

# In a hash table, narrow rows take about 40 times their Parquet size.
STORED_BYTES_PER_TASK = 4 * 1024 * 1024

# Split small inputs further to use idle cores, down to this fraction of the target partition size.
_MIN_PARTITION_LOAD = 0.1


def partitions_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that targets at most ``ROWS_PER_TASK`` rows per task."""
    return _partition_count(spark, row_count / ROWS_PER_TASK)


def partitions_for_files(spark: SparkSession, stored_bytes: int) -> int:
    """Return a partition count based on Parquet file size, for when the row count is unknown."""
    return _partition_count(spark, stored_bytes / STORED_BYTES_PER_TASK)


def _partition_count(spark: SparkSession, estimated_tasks: float) -> int:
    usable_cores = min(
        spark.sparkContext.defaultParallelism,
        ceil(estimated_tasks / _MIN_PARTITION_LOAD),
    )
    return max(1, usable_cores, ceil(estimated_tasks))
