"""Queues handover notes as ticket comments and requeues those that failed to post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.comments import is_accepted, is_postable
from flowlens.session import checkpoint, resolve_output_dir
from flowlens.sources.outbox import Outbox
from flowlens.sources.tables import Tables, append_new_rows
from flowlens.sources.text_files import read_draft_files


def queue_drafts(drafts: DataFrame, outbox: Outbox) -> None:
    """Append a comment for each draft that is not in the outbox yet."""
    outbox.append(
        outbox.not_yet_queued(drafts, "draft_id"), "content", origin_id="draft_id"
    )


def find_unaccepted_drafts(drafts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return postable drafts that were never accepted, with attempt count and latest attempt."""
    attempt_stats = attempts.groupBy("draft_id").agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.max(F.struct("attempted_ts", "attempt_id", "http_status")).alias("latest"),
        F.bool_or(is_accepted()).alias("accepted"),
    )
    return (
        drafts.filter(is_postable())
        .join(attempt_stats, "draft_id", "left")
        .filter(~F.col("accepted").eqNullSafe(True))
        .select(
            "draft_id",
            "ticket",
            "content",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("latest.attempted_ts").alias("last_attempt_ts"),
            F.col("latest.http_status").alias("last_status"),
        )
    )


def comment_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    text_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert saved drafts to JSON ticket comments and append them to an outbox.

    Reads the ``comment_drafts`` table, or the files in ``text_dir`` if given. Drafts missing a
    ticket or content are written to ``rejected_drafts/``. Returns the drafts in ``outbox/``.
    """
    base_dir = resolve_output_dir(spark, output_dir, "comments")
    if text_dir:
        drafts = read_draft_files(spark, text_dir)
    else:
        drafts = Tables(spark, data_dir).read("comment_drafts").drop("saved_ts")
    append_new_rows(drafts.filter(~is_postable()), f"{base_dir}/rejected_drafts")
    outbox = Outbox(spark, f"{base_dir}/outbox", origin="draft")
    queue_drafts(drafts.filter(is_postable()), outbox)
    return outbox.read().withColumnRenamed("origin_id", "draft_id")


def comment_outbox_resume(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Requeue only the comments that the ticket system never accepted.

    The job is idempotent: each comment is written to ``resend_outbox/`` at most once.
    """
    tables = Tables(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "comments")
    pending = checkpoint(
        find_unaccepted_drafts(
            tables.read("comment_drafts"), tables.read("post_attempts")
        )
    )
    queue_drafts(pending, Outbox(spark, f"{base_dir}/resend_outbox", origin="draft"))
    return pending.drop("content")
