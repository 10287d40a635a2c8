"""Runs of consecutive time slots (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_runs(df: DataFrame, keys: Sequence[str], slot_col: str) -> DataFrame:
    """Add the bounds of each row's run: ``run_start`` (inclusive) and ``run_end`` (exclusive).

    The input must have at most one row per key and slot. Window partition size is therefore
    bounded by the time range, regardless of traffic skew.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(slot_col)
    run_window = Window.partitionBy(*keys, "_run")
    return (
        df.withColumn("_run", F.col(slot_col) - F.row_number().over(ordered_window))
        .withColumns(
            {
                "run_start": F.min(slot_col).over(run_window),
                "run_end": F.max(slot_col).over(run_window) + 1,
            }
        )
        .drop("_run")
    )
