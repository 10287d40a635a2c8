"""Row filters and projections that reach the file scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.arguments import TimeWindow, parse_customer_ids
from flowlens.functions.times import epoch_to_timestamp, utc_date


def project_columns(
    rows: DataFrame, names: Mapping[str, str], labels: Mapping[str, str]
) -> DataFrame:
    """Constant labels, followed by just the columns in ``names`` under their new names."""
    constants = [F.lit(text).alias(name) for name, text in labels.items()]
    return rows.select(
        *constants, *(F.col(old).alias(new) for old, new in names.items())
    )


def filter_time_range(flows: DataFrame, window: TimeWindow) -> DataFrame:
    """Keep the rows whose bucket lies in the window, both ends included.

    A table stored by day is also filtered on ``flow_date``, so that other days are not opened.
    """
    first = epoch_to_timestamp(window.start)
    last = epoch_to_timestamp(window.end)
    if "flow_date" in flows.columns:
        flows = flows.filter(
            F.col("flow_date").between(utc_date(first), utc_date(last))
        )
    return flows.filter(F.col("bucket_ts").between(first, last))


def filter_customers(
    flows: DataFrame, customers: str | Iterable[int] | None
) -> DataFrame:
    """Keep the rows of the listed customers; ``"-1"`` and None keep everyone's."""
    ids = parse_customer_ids(customers)
    return flows if ids is None else flows.filter(F.col("customer_id").isin(ids))
