"""Trailing window functions that split each key's history across tasks to avoid skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Each chunk spans N lookback periods, so about 1/N of the rows are duplicated.
_LOOKBACKS_PER_CHUNK = 8


def with_trailing_columns(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns whose frames extend back at most ``lookback`` along ``position``.

    ``build_columns`` receives a window spec ordered by ``position``. Each key's history is split
    into independent chunks; the tail of each is copied into the next to cover its lookback.
    """
    chunk_size = lookback * _LOOKBACKS_PER_CHUNK
    row_chunk = F.floor(position / chunk_size)
    last_chunk = F.floor((position + lookback) / chunk_size)
    window = Window.partitionBy(*keys, "_stretch").orderBy("_position")
    return (
        df.withColumn("_position", position)
        .withColumn("_stretch", F.explode(F.sequence(row_chunk, last_chunk)))
        .withColumns(dict(build_columns(window)))
        .filter(F.col("_stretch") == row_chunk)
        .drop("_position", "_stretch")
    )
