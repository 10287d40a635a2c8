"""Predicates, aggregates and rate expressions for flow rows.

Each row represents ``flows`` connections, so traffic must be computed as a sum, not a row count.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions import ColumnOrName, as_column


def is_failed() -> Column:
    """Check whether the row's connections failed. A null ``error`` flag is not a failure."""
    return F.col("error").eqNullSafe(True)


def has_traffic() -> Column:
    """Check whether the row represents at least one connection."""
    return F.col("flows") > 0


def has_failures() -> Column:
    """Check whether the row represents at least one failed connection."""
    return is_failed() & has_traffic()


def is_unknown_reason() -> Column:
    """Check whether the gateway reported an unknown (empty) drop reason. Null does not match."""
    return F.col("drop_reason").eqNullSafe("")


def contains_ignoring_case(text: ColumnOrName, substring: str) -> Column:
    """Match a substring case-insensitively. ``%`` and ``_`` are literal; null returns false."""
    return F.coalesce(F.lower(text).contains(F.lower(F.lit(substring))), F.lit(False))


def module_names(modules: ColumnOrName = "modules") -> Column:
    """Split a comma-separated module list into distinct, trimmed, lowercase, sorted names."""
    names = F.transform(F.split(F.lower(modules), ","), lambda name: F.trim(name))
    return F.coalesce(
        F.sort_array(F.array_distinct(F.array_remove(names, ""))), F.array()
    )


def flows_if(condition: Column) -> Column:
    """Return the row's ``flows`` if the condition is true, otherwise 0."""
    return F.when(condition, F.col("flows")).otherwise(0)


def flow_sum_aggs() -> list[Column]:
    """Return the ``total_flows`` and ``failed_flows`` aggregate expressions for flow rows."""
    return [
        F.sum("flows").alias("total_flows"),
        F.sum(flows_if(is_failed())).alias("failed_flows"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return aggregate expressions that combine partial sums, preserving the column names."""
    return [F.sum(name).alias(name) for name in names]


def percentage_or_null(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is not positive."""
    return F.when(as_column(total) > 0, as_column(part) * 100.0 / as_column(total))


def failure_percentage(
    failed: ColumnOrName = "failed_flows", total: ColumnOrName = "total_flows"
) -> Column:
    """Return the failure rate as a percentage, or 0 if the total is not positive."""
    return F.coalesce(percentage_or_null(failed, total), F.lit(0.0))


def share_percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return a metric's percentage of total flows, or 0 if either value is zero."""
    part, total = as_column(part), as_column(total)
    return F.when((part != 0) & (total != 0), part * 100.0 / total).otherwise(0.0)


def min_count_for_percentage(total: int, percent: float) -> int:
    """Return the minimum flow count that reaches ``percent`` of ``total``, computed exactly."""
    return math.ceil(total * Fraction(str(percent)) / 100)


def is_mostly_failing() -> Column:
    """Check whether a ``flow_sum_aggs`` group has traffic and a failure rate of at least 50%."""
    return (F.col("total_flows") > 0) & (
        F.col("failed_flows") * 2 >= F.col("total_flows")
    )
