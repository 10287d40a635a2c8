"""Fix prioritization using greedy maximum coverage.

Ranking customers, reasons and regions independently would count the same failures several times.
Instead, each candidate is scored only on the failures that earlier fixes do not cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import has_failures, sum_columns
from flowlens.functions.text import is_non_empty
from flowlens.operators.subjects import aggregate_by_subject
from flowlens.session import checkpoint, create_literal_df
from flowlens.sources.tables import Tables

MAX_FIXES = 10

_LEADING_CUSTOMERS = 50
_SUBJECT_COLUMNS = {
    "customer": "customer_id",
    "reason": "drop_reason",
    "region": "region_code",
}
_SCHEMA = "fix_rank INT, kind STRING, subject STRING, removed_flows BIGINT, remaining_flows BIGINT"


def prioritize_fixes(flows: DataFrame, limit: int = MAX_FIXES) -> DataFrame:
    """Rank fixes by the failed flows they remove, with the number remaining after each.

    The flows are scanned once. Fixes are selected from a small summary that keeps only the top
    customers' IDs; the full aggregate is queried only if another customer could tie or win.
    """
    failures = _sum_by_subject_columns(flows.filter(has_failures()))
    summary, max_minor_flows = _pool_minor_customers(failures)
    remaining_flows = summary.agg(F.sum("flows")).first()[0]
    is_uncovered, fixes = F.lit(True), []
    for rank in range(1, limit + 1):
        best = _best_candidate(summary.filter(is_uncovered))
        if best is None or best.flows <= max_minor_flows:
            best = _best_candidate(failures.filter(is_uncovered))
        if best is None:
            break
        remaining_flows -= best.flows
        fixes.append((rank, best.kind, best.subject, best.flows, remaining_flows))
        is_uncovered &= (
            ~F.col(_SUBJECT_COLUMNS[best.kind]).cast("string").eqNullSafe(best.subject)
        )
    return create_literal_df(flows.sparkSession, _SCHEMA, fixes)


def _sum_by_subject_columns(failures: DataFrame) -> DataFrame:
    return checkpoint(
        failures.groupBy(*_SUBJECT_COLUMNS.values()).agg(*sum_columns("flows"))
    )


def _pool_minor_customers(failures: DataFrame) -> tuple[DataFrame, int]:
    """Return sums with non-top customers grouped under null, and their max per-customer total."""
    totals = failures.groupBy("customer_id").agg(*sum_columns("flows"))
    top_customers = totals.orderBy(F.desc("flows")).take(_LEADING_CUSTOMERS + 1)
    max_minor_flows = (
        top_customers.pop().flows if len(top_customers) > _LEADING_CUSTOMERS else 0
    )
    top_customer_id = F.when(
        F.col("customer_id").isin([row.customer_id for row in top_customers]),
        F.col("customer_id"),
    )
    return (
        _sum_by_subject_columns(failures.withColumn("customer_id", top_customer_id)),
        max_minor_flows,
    )


def _best_candidate(failures: DataFrame) -> Row | None:
    return (
        aggregate_by_subject(failures, _SUBJECT_COLUMNS, sum_columns("flows"))
        .filter(is_non_empty("subject"))
        .orderBy(F.desc("flows"), "kind", "subject")
        .first()
    )


def failure_fix_list(
    spark: SparkSession, data_dir: str, *, limit: int = MAX_FIXES
) -> DataFrame:
    """Greedily select the customers, reasons or regions to fix to remove the most failures."""
    return prioritize_fixes(Tables(spark, data_dir).flows(), limit)
