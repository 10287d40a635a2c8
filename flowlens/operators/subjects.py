"""Single-pass aggregation over multiple dimensions using grouping sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_subject(
    df: DataFrame,
    dimensions: Mapping[str, str],
    aggregates: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``keys`` plus each dimension column, with one grouping set per dimension.

    ``dimensions`` maps dimension names to columns. Each output row holds the dimension name in
    ``kind`` and the column's value, cast to a string, in ``subject``.
    """
    columns = list(dimensions.values())
    dimension_name = F.coalesce(
        *(F.when(F.grouping(column) == 0, name) for name, column in dimensions.items())
    )
    return (
        df.groupingSets([[*keys, column] for column in columns], *keys, *columns)
        .agg(dimension_name.alias("kind"), *aggregates)
        .withColumn(
            "subject", F.coalesce(*(F.col(column).cast("string") for column in columns))
        )
        .drop(*columns)
    )
