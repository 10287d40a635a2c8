"""Per-key checksums that let a load job detect changes since its last run.

Arrival times are unreliable for change detection: new rows may have an equal or earlier timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_checksums(df: DataFrame, key: Column) -> dict[str, str]:
    """Return an order-independent checksum (row count and sum of row hashes) for each key.

    Scans the input once and shuffles one row per key per task. Results are collected to the
    driver, so the key must have low cardinality, such as a date.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    checksum = F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(20, 0)")))
    return dict(df.groupBy(key.cast("string")).agg(checksum).collect())


def row_count_from_checksum(checksum: str) -> int:
    """Extract the row count from a checksum."""
    return int(checksum.partition(":")[0])


def changed_keys(current: Mapping[str, str], previous: Mapping[str, str]) -> list[str]:
    """Return the sorted keys in ``current`` that are new or whose checksum has changed."""
    return sorted(
        key for key, checksum in current.items() if previous.get(key) != checksum
    )
