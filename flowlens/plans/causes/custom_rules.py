"""Daily failure breakdowns by user-defined rules.

Rules are joined as a table, so the query plan is the same for any number of them. Each rule has a
blocking key: its exact drop reason, or the first n-gram of a search string. Each distinct failure
type is exploded into its blocking keys, an equi-join on those keys finds candidate rules, and the
full rule predicates are then evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import is_failed, share_percentage, sum_columns
from flowlens.functions.times import flow_date
from flowlens.operators.lookups import join_drop_reasons, join_regions
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

_NGRAM_LENGTH = 3
# Fallback blocking key for rules that have no other. It matches every failure.
_ANY = "any"
_SEARCH_COLUMNS = {"category": "category_text", "modules": "modules_text"}


def break_down_by_rules(
    rules: DataFrame, flows: DataFrame, drop_reasons: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the matching flow count and share of the daily total per rule and day with flows."""
    daily = checkpoint(_daily_failures(flows, drop_reasons, regions))
    counts = (
        daily.join(
            _matching_rules(daily.select("failure").dropna().distinct(), rules),
            "failure",
        )
        .groupBy("rule_id", "flow_date")
        .agg(F.sum("flows").alias("flows_count"))
    )
    totals = daily.groupBy("flow_date").agg(F.sum("flows").alias("joined_flows"))
    totals_array = totals.agg(
        F.collect_list(F.struct("flow_date", "joined_flows"))
    ).scalar()
    percentage = share_percentage("flows_count", "joined_flows").alias("percentage")
    return (
        rules.withColumn("days", totals_array)
        .select("rule_id", "rule_set", "metric", F.inline("days"))
        .join(counts, ["rule_id", "flow_date"], "left")
        .fillna(0, ["flows_count"])
        .select("rule_id", "flow_date", "rule_set", "metric", "flows_count", percentage)
    )


def _daily_failures(
    flows: DataFrame, drop_reasons: DataFrame, regions: DataFrame
) -> DataFrame:
    """Sum the joined flows per day and ``failure`` type, which is null for successful flows."""
    failed_modules = F.when(is_failed(), F.col("modules")).alias("modules")
    keys = flow_date(), "error", "drop_reason", "region_code", failed_modules
    sums = flows.groupBy(*keys).agg(*sum_columns("flows"))
    failure = F.when(is_failed(), F.struct("drop_reason", *_SEARCH_COLUMNS)).alias(
        "failure"
    )
    joined = join_regions(join_drop_reasons(sums, drop_reasons), regions)
    return joined.groupBy("flow_date", failure).agg(*sum_columns("flows"))


def _matching_rules(failures: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each ``failure`` with the ``rule_id`` of every rule it matches."""
    reason = F.col("reason_equals")
    is_match = reason.isNull() | (reason == F.col("failure.drop_reason"))
    for field, rule_col in _SEARCH_COLUMNS.items():
        is_match &= F.col(rule_col).isNull() | F.lower(f"failure.{field}").contains(
            F.lower(rule_col)
        )
    return (
        failures.withColumn("anchor", F.explode(_failure_blocking_keys()))
        .join(rules.withColumn("anchor", _rule_blocking_key()), "anchor")
        .filter(is_match)
        .select("failure", "rule_id")
    )


def _rule_blocking_key() -> Column:
    prefix_keys = (
        _blocking_key(field, F.get(_char_ngrams(rule_col), 0))
        for field, rule_col in _SEARCH_COLUMNS.items()
    )
    return F.coalesce(
        _blocking_key("reason", F.col("reason_equals")), *prefix_keys, F.lit(_ANY)
    )


def _failure_blocking_keys() -> Column:
    def build_ngram_keys(field: str) -> Column:
        keys = F.transform(
            _char_ngrams(f"failure.{field}"), lambda ngram: _blocking_key(field, ngram)
        )
        return F.coalesce(F.array_distinct(keys), F.array())

    base_keys = F.array(
        F.lit(_ANY), _blocking_key("reason", F.col("failure.drop_reason"))
    )
    return F.concat(base_keys, *map(build_ngram_keys, _SEARCH_COLUMNS))


def _blocking_key(kind: str, value: Column) -> Column:
    return F.concat(F.lit(f"{kind}:"), value)


def _char_ngrams(column: str) -> Column:
    """Return all character n-grams of length ``_NGRAM_LENGTH`` in the lowercased column."""
    return F.regexp_extract_all(
        F.lower(column), F.lit(f"(?s)(?=(.{{{_NGRAM_LENGTH}}})).")
    )


def custom_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily failures by the user-defined rules in ``metric_rules``."""
    tables = Tables(spark, data_dir)
    return break_down_by_rules(
        tables.read("metric_rules"),
        tables.flows(),
        tables.drop_reasons(),
        tables.regions(),
    )
