"""Join strategy selection based on measured data size.

Spark estimates the size of a derived table from its sources. The estimate is far too high after an
aggregation, causing an unnecessary shuffle, and too low after an explode, causing an oversized
broadcast. These helpers measure the size instead. That triggers an extra evaluation, so the input
should be checkpointed, cached or cheap to recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's size, serialised as JSON, is within the broadcast limit."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def join_strategy(df: DataFrame) -> str:
    """Return the join hint: broadcast if the DataFrame is small enough, otherwise sort-merge."""
    return "broadcast" if fits_broadcast(df) else "merge"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Apply the join hint selected by ``join_strategy``."""
    return df.hint(join_strategy(df))
