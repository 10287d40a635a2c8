"""A Parquet table with atomic updates to daily or hourly time slots.

An in-place partition overwrite can fail partway, and a rerun would then apply a load twice.
Instead, each change is a regular Spark write to a new directory, followed by a small commit file
that maps time slots to directories and records the job's progress. The change is not visible until
the commit file exists::

    data/<change>/day=19737/part-....parquet
    commits/000000000007.json

Data is partitioned by day even for hourly slots, so a backfill does not write thousands of files.
Replacing an hour leaves its old rows in their file, and reads filter them out.

A table supports one writer at a time; readers are never blocked.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.functions import ColumnOrName
from flowlens.functions.times import DAY, time_slot
from flowlens.session import create_literal_df
from flowlens.sources import files
from flowlens.sources.journal import Journal

_MAX_PARTS = 32


def is_day_table(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a ``DayTable``."""
    return files.exists(spark, f"{folder}/commits")


class DayTable:
    """A table organized by time slot: the UTC day or hour number of each row's ``time``.

    A write reads and rewrites only the affected slots. Each write accepts ``progress``, any JSON
    value, which is committed atomically with the data so that a restarted job can resume from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        time: ColumnOrName,
        seconds: int = DAY,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._slot = time_slot(time, seconds)
        self._slots_per_day = DAY // seconds
        self._commits = Journal(spark, f"{folder}/commits")

    @property
    def progress(self) -> Any:
        """The progress value from the latest commit, or None."""
        return self._commits.state.get("progress")

    @property
    def slots(self) -> list[int]:
        """The non-empty slots, in ascending order."""
        return sorted(self._changes())

    def slots_of(self, df: DataFrame) -> list[int]:
        """Return the distinct slots in ``df``, in ascending order."""
        return sorted(slot for (slot,) in df.select(self._slot).distinct().collect())

    def read(self, slots: Iterable[int] | None = None) -> DataFrame:
        """Read the given slots, or the whole table by default."""
        manifest = self._changes()
        selected_slots = manifest if slots is None else manifest.keys() & slots
        parts = [(change, slot) for slot in selected_slots for change in manifest[slot]]
        if not parts:
            return create_literal_df(self._spark, self._schema)
        paths = sorted({self._path(*part) for part in parts})
        part_numbers = ", ".join(
            str(_base_part_number(change) + slot) for change, slot in parts
        )
        df = self._spark.read.schema(f"{self._schema}, part BIGINT").parquet(*paths)
        return df.filter(f"part IN ({part_numbers})").drop("part")

    def append(self, df: DataFrame, progress: Any = None) -> None:
        """Append rows to their slots, compacting any slot that has reached ``_MAX_PARTS`` parts."""
        manifest = self._changes()
        new_manifest = {
            slot: changes
            for slot, changes in manifest.items()
            if len(changes) < _MAX_PARTS
        }
        fragmented_df = self.read(manifest.keys() - new_manifest.keys())
        for slot, changes in self._write(fragmented_df.unionByName(df)).items():
            new_manifest[slot] = new_manifest.get(slot, []) + changes
        self._commit(new_manifest, progress)

    def replace(
        self,
        df: DataFrame,
        slots: Iterable[int],
        progress: Any = None,
        *,
        rebalance: bool = True,
        exact_slots: bool = False,
    ) -> None:
        """Overwrite ``slots`` with ``df``, which may also contain rows for new slots.

        The ``rebalance`` shuffle is unnecessary if ``df`` is evenly range-partitioned by time.
        Set ``exact_slots`` if ``df`` has rows for every given slot and no others. This avoids
        reading the new files back to find which hours they contain.
        """
        replaced_slots = set(slots)
        written = self._write(df, rebalance, replaced_slots if exact_slots else None)
        retained = {
            slot: changes
            for slot, changes in self._changes().items()
            if slot not in replaced_slots
        }
        if conflicting_slots := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"rows would displace other stored slots: {conflicting_slots}"
            )
        self._commit(retained | written, progress)

    def upsert(
        self,
        df: DataFrame,
        slots: Sequence[int],
        keys: Sequence[str],
        progress: Any = None,
    ) -> None:
        """Upsert rows that fall in ``slots``, replacing existing rows with the same keys."""
        unmatched_df = self.read(slots).join(df, list(keys), "left_anti")
        self.replace(unmatched_df.unionByName(df), slots, progress)

    def accumulate(
        self,
        df: DataFrame,
        slots: Sequence[int],
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
        progress: Any = None,
        *,
        combined: bool = False,
    ) -> None:
        """Merge rows that fall in ``slots`` with any existing rows by aggregating on ``keys``.

        Set ``combined`` if ``df`` already has one row per key and ``slots`` is ``slots_of(df)``.
        The aggregation is then skipped unless those slots already contain data.
        """
        merged_df = self.read(slots).unionByName(df)
        if not combined or self._changes().keys() & slots:
            merged_df = merged_df.groupBy(*keys).agg(*agg_exprs)
        self.replace(merged_df, slots, progress, exact_slots=combined)

    def unused_folders(self) -> list[str]:
        """List the day partition directories of superseded or uncommitted changes.

        The table never deletes them because a reader may still be using them. A retention job can
        remove those that have been on this list for longer than any query or write takes.
        """
        manifest = self._changes()
        active_paths = {
            self._path(change, slot) for slot in manifest for change in manifest[slot]
        }
        all_paths = (
            self._path(change, day * self._slots_per_day)
            for change in files.list_names(self._spark, f"{self._folder}/data")
            for day in self._written_days(change)
        )
        return [path for path in all_paths if path not in active_paths]

    def _write(
        self, df: DataFrame, rebalance: bool = True, slots: Iterable[int] | None = None
    ) -> dict[int, list[str]]:
        """Write one change. Rebalancing coalesces small partitions and splits skewed days."""
        change = f"{self._commits.version + 1:012d}-{uuid.uuid4().hex}"
        folder = f"{self._folder}/data/{change}"
        base_part = _base_part_number(change)
        output_df = df.to(StructType.fromDDL(self._schema)).withColumns(
            {
                "part": self._slot + base_part,
                "day": F.floor(self._slot / self._slots_per_day),
            }
        )
        if rebalance:
            output_df = output_df.hint("rebalance", "day")
        output_df.sortWithinPartitions("day", "part").write.partitionBy("day").parquet(
            folder
        )
        if slots is None:
            slots = self._written_slots(change)
        return {slot: [change] for slot in slots}

    def _written_slots(self, change: str) -> list[int]:
        days = self._written_days(change)
        if self._slots_per_day == 1 or not days:
            return days
        df = self._spark.read.schema("part BIGINT").parquet(
            f"{self._folder}/data/{change}"
        )
        return [
            part - _base_part_number(change)
            for (part,) in df.select("part").distinct().collect()
        ]

    def _written_days(self, change: str) -> list[int]:
        names = files.list_names(self._spark, f"{self._folder}/data/{change}")
        return [int(name.removeprefix("day=")) for name in names]

    def _path(self, change: str, slot: int) -> str:
        return f"{self._folder}/data/{change}/day={slot // self._slots_per_day}"

    def _changes(self) -> dict[int, list[str]]:
        """Return the manifest, which maps each slot to the changes that contain its rows."""
        return dict(self._commits.state.get("slots", []))

    def _commit(self, manifest: dict[int, list[str]], progress: Any) -> None:
        self._commits.save({"slots": sorted(manifest.items()), "progress": progress})


def _base_part_number(change: str) -> int:
    """Return the offset added to a slot to form ``part``, which lets reads skip superseded rows."""
    return int(change.partition("-")[0]) << 32
