"""Track whether each comment draft was accepted within the delivery timeout.

A stream-stream outer join emits an unmatched draft only after the watermark passes it, and drops
rows that arrive later. Both sources are therefore unioned into one stream and joined against state
tables, so every draft gets a status immediately and either side can arrive first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.comments import is_accepted, is_postable
from flowlens.functions.times import HOUR, add_seconds, time_slot
from flowlens.session import cached, resolve_output_dir
from flowlens.sources.day_table import DayTable
from flowlens.sources.tables import Tables
from flowlens.streaming.runner import is_new_batch, run_stream

DELIVERY_TIMEOUT_SECONDS = HOUR

_DRAFT_COLUMNS = ["draft_id", "ticket", "saved_ts"]
_ACCEPTANCES_SCHEMA = "draft_id BIGINT, attempted_ts TIMESTAMP"
_STATUS_SCHEMA = "draft_id BIGINT, ticket STRING, saved_ts TIMESTAMP, accepted_ts TIMESTAMP, overdue BOOLEAN"


def build_delivery_events(drafts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Union postable drafts (with ``saved_ts``) and accepted attempts (with ``attempted_ts``)."""
    acceptances = attempts.filter(is_accepted()).select("draft_id", "attempted_ts")
    postable_drafts = drafts.filter(is_postable()).select(*_DRAFT_COLUMNS)
    return postable_drafts.unionByName(acceptances, allowMissingColumns=True)


def match_acceptances(drafts: DataFrame, acceptances: DataFrame) -> DataFrame:
    """Return each draft's status and first acceptance from ``saved_ts`` to the deadline, if any.

    The join key includes the time slot to reduce skew from drafts that are posted repeatedly.
    """
    attempted_ts = F.col("attempted_ts")
    saved_slot = time_slot("saved_ts", DELIVERY_TIMEOUT_SECONDS)
    is_on_time = attempted_ts.between(
        F.col("saved_ts"), add_seconds("saved_ts", DELIVERY_TIMEOUT_SECONDS)
    )
    acceptances_by_slot = acceptances.withColumn(
        "slot", time_slot(attempted_ts, DELIVERY_TIMEOUT_SECONDS)
    )
    return (
        drafts.withColumn("slot", F.explode(F.array(saved_slot, saved_slot + 1)))
        .join(acceptances_by_slot, ["draft_id", "slot"], "left")
        .groupBy(*_DRAFT_COLUMNS)
        .agg(F.min(F.when(is_on_time, attempted_ts)).alias("accepted_ts"))
        .withColumn("overdue", F.col("accepted_ts").isNull())
    )


class DeliveryTracker:
    """Maintain state tables for the ``acceptances`` seen so far and each draft's ``status``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.acceptances = DayTable(
            spark, f"{folder}/acceptances", _ACCEPTANCES_SCHEMA, "attempted_ts", HOUR
        )
        self.status = DayTable(
            spark, f"{folder}/status", _STATUS_SCHEMA, "saved_ts", HOUR
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Ingest a ``build_delivery_events`` batch and recompute statuses in the affected hours."""
        with cached(events):
            drafts = events.select(*_DRAFT_COLUMNS).dropna()
            acceptances = events.select("draft_id", "attempted_ts").dropna().distinct()
            if is_new_batch(self.acceptances, batch_id):
                self.acceptances.append(acceptances, batch_id)

            # The timeout is one hour, so a match falls in the same hour as the draft or the next.
            acceptance_hours = self.acceptances.slots_of(acceptances)
            affected_hours = {
                hour + offset for hour in acceptance_hours for offset in (-1, 0)
            }
            affected_hours.update(self.status.slots_of(drafts))
            all_drafts = (
                self.status.read(affected_hours)
                .select(*_DRAFT_COLUMNS)
                .unionByName(drafts)
            )
            candidates = self.acceptances.read(
                hour + offset for hour in affected_hours for offset in (0, 1)
            )
            self.status.replace(
                match_acceptances(all_drafts, candidates), affected_hours
            )


def stream_comment_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match comment drafts to post attempts and flag drafts not accepted within an hour."""
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_dir(spark, output_dir, 'stream')}/comment_delivery"
    state = DeliveryTracker(spark, folder)
    events = build_delivery_events(
        tables.stream("comment_drafts", files_per_batch),
        tables.stream("post_attempts", files_per_batch),
    )
    run_stream(
        events.writeStream.foreachBatch(state.apply), f"{folder}/progress", interval
    )
    return state.status.read().drop("saved_ts")
