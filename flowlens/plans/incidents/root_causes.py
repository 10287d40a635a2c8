"""Root cause analysis for jumps in the overall failure rate.

A cause is a combination of at most one customer, region, module and reason. It is scored by the
log-likelihood ratio of faster failure growth within that segment versus uniform growth (Kulldorff,
"A Spatial Scan Statistic", 1997), which favours causes that cover much of a jump's excess and
little else. The search is greedy: select the best cause, remove its failures and repeat.

All jumps are processed together, so the number of passes does not grow with the number of jumps.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import require_positive
from flowlens.functions.flows import flows_if, has_failures, module_names, sum_columns
from flowlens.functions.times import HOUR, time_slot
from flowlens.operators.joins import broadcast_if_small
from flowlens.operators.lookups import with_region_code
from flowlens.operators.ranking import top_rows_per_group
from flowlens.operators.subjects import aggregate_by_subject
from flowlens.plans.incidents.jumps import summarize_jumps, find_jump_hours
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

MAX_CAUSES = 3
MIN_EXPLAINED_PERCENT = 10.0

# A cause's failure growth must be at least this multiple of the growth of all unexplained failures.
# Expected counts are smoothed by a small share of the total, as the baseline may miss rare routes.
_MIN_CONTRAST = 1.5
_EXPECTATION_SMOOTHING = 0.01

# Fraction of the score deducted per condition, so the simpler of two similar causes ranks higher.
_CONDITION_PENALTY = 0.02

_JUMP_KEYS = ["jump", "least_excess"]
_DIMENSIONS = ["customer_id", "region_code", "drop_reason"]
_CONDITIONS = [*_DIMENSIONS, "module_name"]


def search_root_causes(
    flows: DataFrame,
    max_causes: int = MAX_CAUSES,
    min_percent: float = MIN_EXPLAINED_PERCENT,
) -> DataFrame:
    """Return ranked causes per jump, each explaining at least ``min_percent`` of its excess.

    A null condition is a wildcard. A jump with no identified cause has one row with a null rank.
    The explained percentage can exceed 100% if other failures decreased at the same time.
    """
    require_positive(max_causes=max_causes, min_percent=min_percent)
    jump_hours = checkpoint(find_jump_hours(flows))
    jumps = summarize_jumps(jump_hours).withColumn(
        "least_excess", F.col("excess") * min_percent / 100
    )
    cells = _pool_minor_values(
        _failure_cells(flows, checkpoint(jump_hours.join(jumps, "jump")))
    )
    ranked_causes = []
    for rank in range(1, max_causes + 1):
        top_causes = checkpoint(_best_causes(cells))
        ranked_causes.append(top_causes.withColumn("cause_rank", F.lit(rank)))
        if top_causes.isEmpty():
            break
        cells = _filter_unexplained_cells(cells, top_causes)

    explained_percentage = (F.col("failed") - F.col("expected")) * 100 / F.col("excess")
    return jumps.join(
        reduce(DataFrame.unionByName, ranked_causes), "jump", "left"
    ).select(
        "start_ts",
        "end_ts",
        "percentage",
        "baseline_percentage",
        "cause_rank",
        *_CONDITIONS,
        F.col("failed").alias("failed_flows"),
        F.col("expected").alias("expected_failed_flows"),
        explained_percentage.alias("explained_percentage"),
    )


def _failure_cells(flows: DataFrame, jump_hours: DataFrame) -> DataFrame:
    """Sum ``failed`` and ``expected`` flows by jump, customer, region, reason and module list."""
    return checkpoint(
        flows.filter(has_failures())
        .withColumn("hour", time_slot("bucket_ts", HOUR))
        .join(
            broadcast_if_small(
                jump_hours.select(*_JUMP_KEYS, "hour", "in_jump", "scale")
            ),
            "hour",
        )
        .groupBy(*_JUMP_KEYS, *_DIMENSIONS, "modules", "scale")
        .agg(
            F.sum(flows_if(F.col("in_jump"))).alias("failed"),
            (F.sum(flows_if(~F.col("in_jump"))) * F.col("scale")).alias("expected"),
        )
    )


def _pool_minor_values(cells: DataFrame) -> DataFrame:
    """Null out and merge customers, regions and reasons with too few failures to be a cause.

    This does not affect the results. Each remaining value accounts for a minimum share of its
    jump's failures, so cardinality is bounded and search cost is independent of the customer count.
    """
    frequent_values = (
        aggregate_by_subject(
            cells.filter(F.col("failed") > 0),
            {name: name for name in _DIMENSIONS},
            sum_columns("failed"),
            keys=_JUMP_KEYS,
        )
        .filter(F.col("failed") >= F.col("least_excess"))
        .groupBy("jump")
        .agg(F.collect_list(F.array("kind", "subject")).alias("notable"))
    )

    def null_if_infrequent(name: str) -> Column:
        dimension_value = F.array(F.lit(name), F.col(name).cast("string"))
        return F.when(F.array_contains("notable", dimension_value), F.col(name)).alias(
            name
        )

    return checkpoint(
        cells.join(broadcast_if_small(checkpoint(frequent_values)), "jump", "left")
        .groupBy(*_JUMP_KEYS, *map(null_if_infrequent, _DIMENSIONS), "modules")
        .agg(*sum_columns("failed", "expected"))
        .withColumn("modules", module_names())
    )


def _best_causes(cells: DataFrame) -> DataFrame:
    """Return the highest-scoring cause for each jump that still has a qualifying candidate."""
    sum_aggs = sum_columns("failed", "expected")
    jump_totals = cells.groupBy("jump").agg(F.struct(*sum_aggs).alias("whole"))
    condition_values = {name: F.array(name) for name in _DIMENSIONS} | {
        "module_name": F.col("modules")
    }
    for name, values in condition_values.items():
        cells = cells.withColumn(
            name, F.explode(F.array_union(values, F.array(F.lit(None))))
        )

    smoothing = F.col("whole.expected") * _EXPECTATION_SMOOTHING + 1
    failed_inside = F.col("failed")
    failed_outside = F.col("whole.failed") - F.col("failed")
    growth_inside = failed_inside / (F.col("expected") + smoothing)
    growth_outside = failed_outside / (
        F.col("whole.expected") - F.col("expected") + smoothing
    )
    growth_overall = F.col("whole.failed") / (F.col("whole.expected") + 2 * smoothing)
    log_likelihood_ratio = failed_inside * F.log(
        growth_inside / growth_overall
    ) + F.coalesce(failed_outside * F.log(growth_outside / growth_overall), F.lit(0.0))
    candidates = (
        cells.groupBy(*_JUMP_KEYS, *_CONDITIONS)
        .agg(*sum_aggs)
        .filter(F.col("failed") - F.col("expected") >= F.col("least_excess"))
        .join(jump_totals, "jump")
        .filter(growth_inside >= _MIN_CONTRAST * growth_overall)
    )
    condition_count = sum(F.col(name).isNotNull().cast("int") for name in _CONDITIONS)
    order_by = [
        -log_likelihood_ratio * (1 - _CONDITION_PENALTY * condition_count),
        *_CONDITIONS,
    ]
    return top_rows_per_group(candidates, ["jump"], order_by, 1, "cause_rank")


def _filter_unexplained_cells(cells: DataFrame, causes: DataFrame) -> DataFrame:
    """Return cells that do not match their jump's cause, dropping jumps that have no cause."""
    cause = F.col("cause")
    predicates = {name: cause[name].eqNullSafe(F.col(name)) for name in _DIMENSIONS}
    predicates["module_name"] = F.array_contains("modules", cause["module_name"])
    matches_cause = reduce(
        and_,
        (cause[name].isNull() | predicate for name, predicate in predicates.items()),
    )
    selected_causes = causes.select("jump", F.struct(*_CONDITIONS).alias("cause"))
    return cells.join(selected_causes, "jump").filter(~matches_cause).drop("cause")


def label_causes(
    causes: DataFrame, drop_reasons: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add ``region_name`` and reason ``category``, taking the minimum for duplicate lookup keys."""
    region_names = (
        with_region_code(regions)
        .groupBy("region_code")
        .agg(F.min("region_name").alias("region_name"))
    )
    categories = drop_reasons.groupBy("drop_reason").agg(
        F.min("category").alias("category")
    )
    return (
        causes.join(region_names, "region_code", "left")
        .join(categories, "drop_reason", "left")
        .select(*causes.columns, "region_name", "category")
    )


def spike_root_cause_search(
    spark: SparkSession,
    data_dir: str,
    *,
    max_causes: int = MAX_CAUSES,
    min_percent: float = MIN_EXPLAINED_PERCENT,
) -> DataFrame:
    """Explain each jump in the overall failure rate by customer, region, module and reason."""
    tables = Tables(spark, data_dir)
    causes = search_root_causes(tables.flows(), max_causes, min_percent)
    return label_causes(causes, tables.drop_reasons(), tables.regions())
