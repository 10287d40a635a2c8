"""Daily customer totals, updated incrementally as loads arrive.

A load is the set of flow rows that arrived on one UTC date. Late-arriving rows belong to earlier
days, so applying a load is an upsert. A checksum per load and day is committed together with the
totals. This prevents double counting and detects loads that have grown since they were applied.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import parse_date, require_positive
from flowlens.functions.flows import flow_sum_aggs, sum_columns
from flowlens.functions.times import (
    DAY,
    day_date,
    day_start,
    flow_date,
    is_in_slots,
    utc_midnight,
    time_slot,
)
from flowlens.operators.checksums import changed_keys, compute_checksums
from flowlens.session import checkpoint, resolve_output_dir
from flowlens.sources.day_table import DayTable
from flowlens.sources.tables import Tables

LOADS_PER_COMMIT = 14

_SUMMARY_KEY = ["customer_id", "flow_date"]
_SOURCE_COLUMNS = ["bucket_ts", "customer_id", "flows", "error", "loaded_ts"]
_SCHEMA = (
    "customer_id BIGINT, flow_date DATE, total_flows BIGINT, failed_flows BIGINT,"
    " load_count BIGINT, last_loaded_ts TIMESTAMP"
)

# Checksums keyed by "<load>/<day>", both as epoch days.
LoadDayChecksums = dict[str, str]


def open_summary(spark: SparkSession, path: str) -> DayTable:
    """Open the summary table stored at ``path``."""
    return DayTable(spark, path, _SCHEMA, day_start("flow_date"))


def get_applied_loads(summary: DayTable) -> list[date]:
    """Return the sorted dates of the loads already applied to the summary."""
    return sorted(map(day_date, _get_loads(summary.progress or {})))


def apply_loads(
    summary: DayTable, flows: DataFrame, loads_per_commit: int = LOADS_PER_COMMIT
) -> list[date]:
    """Upsert the new loads in ``flows`` into the summary, oldest first, and return their dates.

    A backlog is committed in batches to avoid rewriting a day once per load. If an applied load
    has changed, the affected days are recomputed first; ``flows`` must then contain every load for
    those days.
    """
    require_positive(loads_per_commit=loads_per_commit)
    load_day_key = F.concat_ws(
        "/", time_slot("loaded_ts", DAY), time_slot("bucket_ts", DAY)
    )
    incoming = compute_checksums(flows.select(*_SOURCE_COLUMNS), load_day_key)
    _recompute_changed_days(summary, flows, incoming)

    pending_loads = sorted(_get_loads(incoming) - _get_loads(summary.progress or {}))
    load_totals = checkpoint(_aggregate_by_load(flows, pending_loads))
    for offset in range(0, len(pending_loads), loads_per_commit):
        loads = pending_loads[offset : offset + loads_per_commit]
        rows = load_totals.filter(F.col("load").between(loads[0], loads[-1])).drop(
            "load"
        )
        batch = _filter_by_loads(incoming, loads)
        progress = (summary.progress or {}) | batch
        summary.accumulate(
            rows, sorted(_get_days(batch)), _SUMMARY_KEY, _summary_aggs(), progress
        )
    return [day_date(load) for load in pending_loads]


def _recompute_changed_days(
    summary: DayTable, flows: DataFrame, incoming: LoadDayChecksums
) -> None:
    applied = summary.progress or {}
    current = _filter_by_loads(incoming, _get_loads(applied))
    previous = _filter_by_loads(applied, _get_loads(incoming))
    days = _get_days(changed_keys(current, previous) + changed_keys(previous, current))
    if not days:
        return
    retained = {key: applied[key] for key in applied.keys() - previous.keys()}
    if days & _get_days(retained):
        raise ValueError(
            "an applied load has changed; offer it with all other loads of its days"
        )
    sums = _aggregate_by_load(
        flows.filter(is_in_slots("bucket_ts", days, DAY)), _get_loads(current)
    )
    summary.replace(
        sums.groupBy(*_SUMMARY_KEY).agg(*_summary_aggs()), days, retained | current
    )


def _aggregate_by_load(flows: DataFrame, loads: Iterable[int]) -> DataFrame:
    return (
        flows.filter(is_in_slots("loaded_ts", loads, DAY))
        .groupBy(time_slot("loaded_ts", DAY).alias("load"), "customer_id", flow_date())
        .agg(
            *flow_sum_aggs(),
            F.lit(1).alias("load_count"),
            F.max("loaded_ts").alias("last_loaded_ts"),
        )
    )


def _summary_aggs() -> list[Column]:
    last_loaded_ts = F.max("last_loaded_ts").alias("last_loaded_ts")
    return [*sum_columns("total_flows", "failed_flows", "load_count"), last_loaded_ts]


def _get_loads(load_day_keys: Iterable[str]) -> set[int]:
    return {int(key.partition("/")[0]) for key in load_day_keys}


def _get_days(load_day_keys: Iterable[str]) -> set[int]:
    return {int(key.partition("/")[2]) for key in load_day_keys}


def _filter_by_loads(
    checksums: LoadDayChecksums, loads: Iterable[int]
) -> LoadDayChecksums:
    selected = set(loads)
    return {
        key: checksum
        for key, checksum in checksums.items()
        if _get_loads([key]) <= selected
    }


def daily_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    before: str | None = None,
    loads_per_commit: int = LOADS_PER_COMMIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert daily customer totals, updating earlier days when rows arrive late.

    Writes to ``daily_summary/``. An in-progress load is applied with the rows received so far, and
    the next run recomputes its days. Pass its date as ``before`` to skip it and avoid that work.
    """
    flows = Tables(spark, data_dir).flows()
    if before:
        flows = flows.filter(F.col("loaded_ts") < utc_midnight(parse_date(before)))
    summary = open_summary(
        spark, f"{resolve_output_dir(spark, output_dir, 'summary')}/daily_summary"
    )
    apply_loads(summary, flows, loads_per_commit)
    return summary.read()
