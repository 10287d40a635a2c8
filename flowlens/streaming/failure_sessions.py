"""Sessionize failed connections by customer and drop reason.

Spark's session windows would sort all of a high-volume customer's failures in a single task. To
avoid this skew, failures are pre-aggregated to one time span per five-minute slot. Failures in a
slot are less than the session gap apart, so they always share a session. Only the spans are sorted,
and connections are counted in parallel afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions import ColumnOrName
from flowlens.functions.flows import is_failed
from flowlens.functions.times import HOUR, add_seconds, time_slot
from flowlens.jobs.rollup import has_required_fields
from flowlens.operators.joins import broadcast_if_small
from flowlens.session import cached, resolve_output_dir
from flowlens.sources.day_table import DayTable
from flowlens.sources.tables import Tables
from flowlens.streaming.runner import is_new_batch, run_stream

SESSION_GAP_SECONDS = 300

_KEY_COLUMNS = ["customer_id", "drop_reason"]
_SESSION_COLUMNS = [*_KEY_COLUMNS, "first_ts", "last_ts"]
_FAILURES_SCHEMA = (
    "customer_id BIGINT, drop_reason STRING, client_ts TIMESTAMP, conn_id BIGINT"
)
_SESSIONS_SCHEMA = (
    "customer_id BIGINT, drop_reason STRING, first_ts TIMESTAMP, last_ts TIMESTAMP,"
    " connection_count BIGINT"
)


def select_failed_connections(records: DataFrame) -> DataFrame:
    """Filter to valid failed records and select the columns needed for sessionization."""
    return records.filter(is_failed() & has_required_fields()).select(
        *_KEY_COLUMNS, "client_ts", "conn_id"
    )


def extend_sessions(sessions: DataFrame, failures: DataFrame) -> DataFrame:
    """Merge new failures into sessions, marking new, extended or merged sessions as ``changed``."""
    new_spans = failures.groupBy(
        *_KEY_COLUMNS, time_slot("client_ts", SESSION_GAP_SECONDS).alias("slot")
    ).agg(F.min("client_ts").alias("first_ts"), F.max("client_ts").alias("last_ts"))
    window_spec = Window.partitionBy(*_KEY_COLUMNS).orderBy("first_ts", "last_ts")
    prev_max_ts = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = prev_max_ts.isNull() | (
        F.col("first_ts") > add_seconds(prev_max_ts, SESSION_GAP_SECONDS)
    )
    return (
        sessions.unionByName(new_spans, allowMissingColumns=True)
        .withColumn("opening", F.when(is_session_start, F.col("first_ts")))
        .withColumn("session_ts", F.max("opening").over(window_spec))
        .groupBy(*_KEY_COLUMNS, F.col("session_ts").alias("first_ts"))
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.max("connection_count").alias("connection_count"),
            (F.count("slot") > 0).alias("changed"),
        )
    )


def count_session_connections(sessions: DataFrame, failures: DataFrame) -> DataFrame:
    """Count distinct connection IDs per session, using the failures in its time slots."""
    slots = F.sequence(
        time_slot("first_ts", SESSION_GAP_SECONDS),
        time_slot("last_ts", SESSION_GAP_SECONDS),
    )
    # A struct key makes the join null-safe, so null drop reasons match each other.
    join_key = F.struct(*_KEY_COLUMNS).alias("key")
    session_slots = sessions.select(
        *_SESSION_COLUMNS, join_key, F.explode(slots).alias("slot")
    )
    return (
        failures.select(
            join_key,
            time_slot("client_ts", SESSION_GAP_SECONDS).alias("slot"),
            "conn_id",
        )
        .join(broadcast_if_small(session_slots), ["key", "slot"])
        .groupBy(*_SESSION_COLUMNS)
        .agg(F.count_distinct("conn_id").alias("connection_count"))
    )


def find_candidate_sessions(sessions: DataFrame, failures: DataFrame) -> DataFrame:
    """Return sessions that share a failure's key and overlap its hour when padded by the gap."""
    join_key = F.struct(*_KEY_COLUMNS).alias("key")
    failure_hours = failures.select(
        join_key, time_slot("client_ts", HOUR).alias("hour")
    ).distinct()
    padded_hours = _explode_hours(
        add_seconds("first_ts", -SESSION_GAP_SECONDS),
        add_seconds("last_ts", SESSION_GAP_SECONDS),
    )
    candidates = sessions.select("*", join_key, padded_hours).join(
        broadcast_if_small(failure_hours), ["key", "hour"]
    )
    return candidates.select(*sessions.columns).distinct()


def _explode_hours(start_ts: ColumnOrName, end_ts: ColumnOrName) -> Column:
    return F.explode(
        F.sequence(time_slot(start_ts, HOUR), time_slot(end_ts, HOUR))
    ).alias("hour")


class FailureSessions:
    """Maintain state tables for ``failures`` and their ``sessions`` (partitioned by end hour)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.failures = DayTable(
            spark, f"{folder}/failures", _FAILURES_SCHEMA, "client_ts", HOUR
        )
        self.sessions = DayTable(
            spark, f"{folder}/sessions", _SESSIONS_SCHEMA, "last_ts", HOUR
        )

    def apply(self, failures: DataFrame, batch_id: int) -> None:
        """Ingest a ``select_failed_connections`` batch and replace the affected sessions."""
        with cached(failures):
            batch_hours = self.failures.slots_of(failures)
            if not batch_hours:
                return
            if is_new_batch(self.failures, batch_id):
                self.failures.append(failures, batch_id)
            recent_sessions = self.sessions.read(
                hour for hour in self.sessions.slots if hour >= batch_hours[0] - 1
            )
            candidates = find_candidate_sessions(recent_sessions, failures)
            with cached(candidates), cached(
                extend_sessions(candidates, failures)
            ) as merged_sessions:
                self._replace(candidates, merged_sessions)

    def _replace(self, old_sessions: DataFrame, merged_sessions: DataFrame) -> None:
        """Overwrite only the hourly partitions in which an old or merged session ends."""
        changed = merged_sessions.filter("changed")
        unchanged = merged_sessions.filter("NOT changed")
        spanned_hours = (
            changed.select(_explode_hours("first_ts", "last_ts")).distinct().collect()
        )
        recounted = count_session_connections(
            changed, self.failures.read(hour for (hour,) in spanned_hours)
        )
        affected_hours = self.sessions.slots_of(
            old_sessions.select("last_ts").union(merged_sessions.select("last_ts"))
        )
        unaffected_sessions = self.sessions.read(affected_hours).subtract(old_sessions)
        rows = unaffected_sessions.unionByName(unchanged.drop("changed")).unionByName(
            recounted
        )
        self.sessions.replace(rows, affected_hours)


def stream_failure_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Group failed connections into sessions by customer and drop reason as they arrive."""
    folder = f"{resolve_output_dir(spark, output_dir, 'stream')}/failure_sessions"
    state = FailureSessions(spark, folder)
    failures = select_failed_connections(
        Tables(spark, data_dir).stream("flow_records", files_per_batch)
    )
    run_stream(
        failures.writeStream.foreachBatch(state.apply), f"{folder}/progress", interval
    )
    return state.sessions.read()
