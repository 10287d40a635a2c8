"""Failure metrics: rules that attribute failed flows to causes.

Rules are independent, so a failure may count towards several metrics or none. Categories are
matched once per lookup row rather than once per flow row, and all metrics are aggregated in a
single pass over the flows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions import ColumnOrName
from flowlens.functions.flows import (
    contains_ignoring_case,
    is_failed,
    share_percentage,
    sum_columns,
)
from flowlens.operators.lookups import known_regions


@dataclass(frozen=True)
class MetricRule:
    """A rule that counts failed flows meeting all of its conditions; None disables a condition.

    ``category_text`` and ``modules_text`` are case-insensitive substring matches, while
    ``reason_equals`` is an exact match. ``order`` identifies the rule and breaks ranking ties.
    """

    order: int
    label: str
    category_text: str | None = None
    reason_equals: str | None = None
    modules_text: str | None = None

    @property
    def flows_column(self) -> str:
        """The name of the column holding this rule's flow count."""
        return f"metric_{self.order}"

    @property
    def matches_column(self) -> str:
        """The name of the column counting a reason's lookup rows that match ``category_text``."""
        return f"category_matches_{self.order}"

    def fits_flow(self) -> Column:
        """Return a predicate for the conditions that depend only on the flow row."""
        condition = is_failed()
        if self.reason_equals is not None:
            condition &= F.col("drop_reason").eqNullSafe(self.reason_equals)
        if self.modules_text is not None:
            condition &= contains_ignoring_case("modules", self.modules_text)
        return condition

    def applies(self) -> Column:
        """Return the full predicate, for flows joined to ``match_categories`` or ``match_reasons``."""
        if self.category_text is None:
            return self.fits_flow()
        return self.fits_flow() & (F.coalesce(self.matches_column, F.lit(0)) > 0)


# The seven standard metrics, with their report labels and match conditions.
CUSTOMER_CONFIG = MetricRule(
    1,
    "Customer Configuration Issues",
    category_text="Customer Configuration Not Complete",
)
KNOWN = MetricRule(2, "ETP Issues - Known issues", category_text="ETP Issues")
UNKNOWN = MetricRule(3, "ETP Issues - Unknown issues", reason_equals="")
POTENTIAL_MITM = MetricRule(
    4, "ETP Potential MITM Issues", reason_equals="", modules_text="tlsd"
)
CLIENT_APP = MetricRule(
    5, "Client/Application Issues", category_text="Client/Application Issues"
)
ORIGIN = MetricRule(6, "Origin Issues", category_text="Origin Issues")
POLICY = MetricRule(7, "Policy Issues", category_text="Valid Policy Drops")

STANDARD_RULES = (
    CUSTOMER_CONFIG,
    KNOWN,
    UNKNOWN,
    POTENTIAL_MITM,
    CLIENT_APP,
    ORIGIN,
    POLICY,
)

Rules = Sequence[MetricRule]


def category_rules(rules: Rules = STANDARD_RULES) -> list[MetricRule]:
    """Return the rules that match on the reason's category."""
    return [rule for rule in rules if rule.category_text is not None]


def match_categories(
    drop_reasons: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Add a 0/1 match indicator for each category rule to every lookup row."""
    match_flags = [
        contains_ignoring_case("category", rule.category_text)
        .cast("int")
        .alias(rule.matches_column)
        for rule in category_rules(rules)
    ]
    return drop_reasons.select("drop_reason", "category", *match_flags)


def match_reasons(drop_reasons: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Count each reason's lookup rows (``reason_rows``) and its matches per category rule."""
    match_counts = sum_columns(*(rule.matches_column for rule in category_rules(rules)))
    return (
        match_categories(drop_reasons, rules)
        .groupBy("drop_reason")
        .agg(F.count("*").alias("reason_rows"), *match_counts)
    )


def reason_metrics(drop_reasons: DataFrame) -> DataFrame:
    """Return one row per ``drop_reason`` and matching category rule (``metric_order``)."""
    metric_orders = [
        F.when(F.col(rule.matches_column) > 0, rule.order) for rule in category_rules()
    ]
    return match_reasons(drop_reasons.filter(F.col("drop_reason").isNotNull())).select(
        "drop_reason",
        F.explode(F.array_compact(F.array(*metric_orders))).alias("metric_order"),
    )


def match_flows(flows: DataFrame, drop_reasons: DataFrame) -> DataFrame:
    """Add the match counts required by ``MetricRule.applies``.

    Any of a reason's categories may match. The join never duplicates flow rows.
    """
    return flows.join(match_reasons(drop_reasons), "drop_reason", "left")


def metric_list(rules: Rules = STANDARD_RULES) -> Column:
    """Return a row's matching rule ids as a string such as ``3,4``, empty if none match."""
    rule_ids = (F.when(rule.applies(), str(rule.order)) for rule in rules)
    return F.when(is_failed(), F.concat_ws(",", *rule_ids)).otherwise("")


def metric_columns(rules: Rules = STANDARD_RULES) -> list[str]:
    """Return the names of the columns added by ``add_metric_contributions``.

    The denominator for all percentages comes first, followed by one column per rule.
    """
    return ["joined_flows", *(rule.flows_column for rule in rules)]


def add_metric_contributions(
    flows: DataFrame,
    drop_reasons: DataFrame,
    regions: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Add each flow row's contribution to ``metric_columns``. Supports streaming ``flows``.

    A row counts once for every combination of reason and region lookup rows that it matches.
    """
    region_weighted_flows = F.col("flows") * F.coalesce("region_rows", F.lit(1))
    joined_flows = region_weighted_flows * F.coalesce("reason_rows", F.lit(1))

    def build_contribution(rule: MetricRule) -> Column:
        flow_count = joined_flows
        if rule.category_text is not None:
            flow_count = region_weighted_flows * F.coalesce(
                rule.matches_column, F.lit(0)
            )
        return (
            F.when(rule.fits_flow(), flow_count).otherwise(0).alias(rule.flows_column)
        )

    # Only duplicate regions affect the weights. If there are none, AQE removes the join at runtime.
    duplicate_regions = known_regions(regions).filter(F.col("region_rows") > 1)
    return (
        flows.join(match_reasons(drop_reasons, rules), "drop_reason", "left")
        .join(duplicate_regions, "region_code", "left")
        .select(
            *flows.columns,
            joined_flows.alias("joined_flows"),
            *map(build_contribution, rules),
        )
    )


def sum_metrics(
    contributions: DataFrame, *keys: ColumnOrName, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Sum ``metric_columns`` per key. With no keys, return one row even for empty input."""
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_columns(rules)
    ]
    return contributions.groupBy(*keys).agg(*sum_exprs)


def ranked_metrics(rules: Rules = STANDARD_RULES) -> Column:
    """Return a row's metric totals as an array sorted by descending percentage, then rule order.

    Sorting within the row avoids the shuffle and sort that a window function would need.
    """

    def build_metric_struct(rule: MetricRule) -> Column:
        percentage = share_percentage(rule.flows_column, "joined_flows")
        return F.struct(
            (-percentage).alias("sort_key"),
            F.lit(rule.order).alias("metric_order"),
            F.lit(rule.label).alias("metric"),
            F.col(rule.flows_column).alias("flows_count"),
            percentage.alias("percentage"),
        )

    return F.sort_array(F.array(*map(build_metric_struct, rules)))


def unpivot_metrics(
    totals: DataFrame, *keys: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Unpivot each row of metric totals into one row per metric, with its percentage and rank."""
    exploded = totals.select(
        *keys,
        "joined_flows",
        F.posexplode(ranked_metrics(rules)).alias("position", "entry"),
    )
    return exploded.select(
        *keys,
        "entry.metric_order",
        "entry.metric",
        "entry.flows_count",
        F.col("joined_flows").alias("total_flows"),
        "entry.percentage",
        (F.col("position") + 1).alias("metric_rank"),
    )
