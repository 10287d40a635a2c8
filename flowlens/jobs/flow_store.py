"""Store and compact the flow table as plain Parquet partitioned by UTC date.

``Tables`` recognises this layout, so reports prune partitions outside their time window.

Partition overwrites are not atomic, so the store's journal records a day and its input checksum
only after the write completes. Retrying an interrupted run reprocesses only the unrecorded days.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import TimeWindow, parse_date
from flowlens.functions.flows import contains_ignoring_case, flow_sum_aggs, sum_columns
from flowlens.functions.times import (
    DAY,
    to_epoch_day,
    floor_time,
    flow_date,
    is_in_slots,
)
from flowlens.operators.checksums import changed_keys, compute_checksums
from flowlens.operators.filters import filter_time_range
from flowlens.operators.metrics import POTENTIAL_MITM
from flowlens.session import resolve_output_dir
from flowlens.sources import files
from flowlens.sources.journal import Journal
from flowlens.sources.schemas import TABLE_SCHEMAS
from flowlens.sources.tables import Tables, require_columns

_FLOW_SCHEMA = TABLE_SCHEMAS["flow_agg"]
_DONE = "done"


class FlowStore:
    """A date-partitioned flow table. Concurrent writers are not supported.

    In the journal, ``loaded`` maps each day to its input checksum. ``compacted`` maps a day to
    "done" or, while a swap is in progress, to the staging directory with its compacted rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.folder = spark, path
        self._journal = Journal(spark, f"{path}/_journal")
        self._loaded: dict[str, str] = self._journal.state.get("loaded", {})
        self._compacted: dict[str, str] = self._journal.state.get("compacted", {})

    def read(self, window: TimeWindow | None = None) -> DataFrame:
        """Read rows with ``flow_date``, filtering and pruning partitions by ``window`` if given."""
        reader = self._spark.read.schema(f"{_FLOW_SCHEMA.toDDL()}, flow_date DATE")
        flows = reader.parquet(self.folder)
        return flows if window is None else filter_time_range(flows, window)

    def load(self, flows: DataFrame) -> list[date]:
        """Write the new or changed days in ``flows`` and return their dates.

        The input must contain complete days. Partitions absent from the input are preserved.
        """
        require_columns(flows.columns, "flow_agg")
        checksums = compute_checksums(flows.select(*_FLOW_SCHEMA.names), flow_date())
        days = changed_keys(checksums, self._loaded)
        self._store(flows, days, checksums)
        return [date.fromisoformat(day) for day in days]

    def reload_day(self, flows: DataFrame, day: date) -> None:
        """Overwrite one day's partition with its rows from ``flows``, even if there are none."""
        require_columns(flows.columns, "flow_agg")
        day_flows = _filter_by_days(flows, [day.isoformat()])
        checksums = compute_checksums(day_flows, flow_date())
        self._store(day_flows, [day.isoformat()], checksums)
        if not checksums:
            # Dynamic overwrite skips partitions with no input rows, so clear this one explicitly.
            partition_path = f"{self.folder}/flow_date={day}"
            files.safe_overwrite_writer(day_flows, partition_path).parquet(
                partition_path
            )

    def compact(self, cutoff: date) -> None:
        """Rewrite the partitions before ``cutoff`` using ``compact_flows``.

        Compacted rows are staged and recorded in the journal first. If a run is interrupted during
        the swap, the next run completes it, even if the original rows have already been deleted.
        """
        for staging_dir in sorted(set(self._compacted.values()) - {_DONE}):
            self._swap_in(staging_dir)
        partition_names = files.list_names(self._spark, self.folder)
        stored_days = {name.removeprefix("flow_date=") for name in partition_names}
        days = [
            day
            for day in stored_days - self._compacted.keys()
            if day < cutoff.isoformat()
        ]
        if not days:
            return
        staging_dir = f"_compacted-{uuid.uuid4().hex}"
        old_flows = self.read().filter(F.col("flow_date").cast("string").isin(days))
        compact_flows(old_flows).write.parquet(f"{self.folder}/{staging_dir}")
        self._compacted |= dict.fromkeys(days, staging_dir)
        self._save()
        self._swap_in(staging_dir)
        files.delete_working_dir(self._spark, f"{self.folder}/{staging_dir}")

    def _swap_in(self, staging_dir: str) -> None:
        days = [
            day for day, location in self._compacted.items() if location == staging_dir
        ]
        staged_flows = self._spark.read.schema(_FLOW_SCHEMA).parquet(
            f"{self.folder}/{staging_dir}"
        )
        self._overwrite_days(_filter_by_days(staged_flows, days))
        self._compacted |= dict.fromkeys(days, _DONE)
        self._save()

    def _store(
        self, flows: DataFrame, days: list[str], checksums: dict[str, str]
    ) -> None:
        for day in days:
            self._loaded.pop(day, None)
            self._compacted.pop(day, None)
        self._save()
        if days:
            self._overwrite_days(_filter_by_days(flows, days))
            self._loaded |= checksums
            self._save()

    def _overwrite_days(self, flows: DataFrame) -> None:
        """Overwrite date partitions, rebalancing to co-locate late rows and split skewed days."""
        writer = flows.select("*", flow_date()).hint("rebalance", "flow_date").write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder, mode="overwrite", partitionBy="flow_date")

    def _save(self) -> None:
        self._journal.save({"loaded": self._loaded, "compacted": self._compacted})


def compact_flows(flows: DataFrame) -> DataFrame:
    """Aggregate flows to daily grain, keeping only the module used by ``POTENTIAL_MITM``."""
    mitm_module = POTENTIAL_MITM.modules_text
    modules = F.when(
        contains_ignoring_case("modules", mitm_module), mitm_module
    ).otherwise("")
    return (
        flows.withColumns(
            {"bucket_ts": floor_time("bucket_ts", DAY), "modules": modules}
        )
        .groupBy(
            "bucket_ts", "customer_id", "error", "drop_reason", "modules", "region_code"
        )
        .agg(*sum_columns("flows"), F.max("loaded_ts").alias("loaded_ts"))
        .select(*_FLOW_SCHEMA.names)
    )


def _filter_by_days(flows: DataFrame, days: Collection[str]) -> DataFrame:
    epoch_days = [to_epoch_day(date.fromisoformat(day)) for day in days]
    return flows.filter(is_in_slots("bucket_ts", epoch_days, DAY)).select(
        *_FLOW_SCHEMA.names
    )


def _load_store(
    flows: DataFrame, output_dir: str | None, load: bool = True
) -> FlowStore:
    spark = flows.sparkSession
    store = FlowStore(
        spark, f"{resolve_output_dir(spark, output_dir, 'store')}/flows_by_day"
    )
    if load:
        store.load(flows)
    return store


def flow_store_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    reload: str | None = "2024-01-15",
    reload_only: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Store flows partitioned by date, reload one day as a rerun would, and summarise each day.

    Writes to ``flows_by_day/``. Each run writes all new or changed days, unless ``reload_only``
    restricts it to the reloaded day.
    """
    reload_date = parse_date(reload) if reload else None
    flows = Tables(spark, data_dir).flows()
    store = _load_store(flows, output_dir, load=not reload_only)
    if reload_date:
        store.reload_day(flows, reload_date)
    return (
        store.read()
        .groupBy("flow_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            *flow_sum_aggs(),
            F.min("bucket_ts").alias("first_bucket_ts"),
            F.max("bucket_ts").alias("last_bucket_ts"),
        )
    )


def flow_history_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = "2024-01-24",
    output_dir: str | None = None,
) -> DataFrame:
    """Compact the partitions before a cutoff to the granularity that whole-day reports need.

    Updates ``flows_by_day/`` first. Each customer's daily totals and metrics are preserved, and
    partitions on or after the cutoff are not compacted. Returns the stored rows.
    """
    cutoff_date = parse_date(cutoff)
    store = _load_store(Tables(spark, data_dir).flows(), output_dir)
    store.compact(cutoff_date)
    return store.read().drop("flow_date")
