"""Data quality checks for comments posted to the ticket system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.comments import comment_text, is_accepted, is_postable
from flowlens.functions.flows import sum_columns
from flowlens.sources.tables import Tables


def find_duplicate_posts(drafts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find comments accepted more than once on a ticket because of retries or duplicate drafts.

    Each comment is identified by its lowest draft ID. Full texts are compared by SHA-256 digest to
    avoid shuffling long comments.
    """
    accepted_posts = (
        attempts.filter(is_accepted())
        .groupBy("draft_id")
        .agg(
            F.count_distinct("attempt_id").alias("accepted_posts"),
            F.min("attempted_ts").alias("first_posted_ts"),
            F.max("attempted_ts").alias("last_posted_ts"),
        )
    )
    return (
        drafts.filter(is_postable())
        .select(
            "draft_id", "ticket", F.sha2(comment_text("content"), 256).alias("digest")
        )
        .join(accepted_posts, "draft_id")
        .groupBy("ticket", "digest")
        .agg(
            F.min("draft_id").alias("first_draft_id"),
            F.count("*").alias("draft_count"),
            *sum_columns("accepted_posts"),
            F.min("first_posted_ts").alias("first_posted_ts"),
            F.max("last_posted_ts").alias("last_posted_ts"),
        )
        .filter(F.col("accepted_posts") > 1)
        .drop("digest")
    )


def duplicate_comment_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the comments that were posted to the same ticket more than once."""
    tables = Tables(spark, data_dir)
    return find_duplicate_posts(
        tables.read("comment_drafts"), tables.read("post_attempts")
    )
