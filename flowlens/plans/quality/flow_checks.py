"""Data quality checks for the flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import has_traffic, is_failed
from flowlens.functions.parsing import is_full_match
from flowlens.functions.text import is_non_empty
from flowlens.functions.times import flow_date, is_bucket_misaligned
from flowlens.operators.partitions import partitions_for_files
from flowlens.sources.files import stored_bytes
from flowlens.sources.schemas import FLOW_ROW
from flowlens.sources.tables import Tables

_REGION_NUMBER_PATTERN = "0|[1-9][0-9]*"


def count_quality_issues(flows: DataFrame) -> DataFrame:
    """Count total rows and rows with each quality issue per day. A row may have multiple issues."""
    issue_conditions = {
        "null_error": F.col("error").isNull(),
        "no_flows": ~has_traffic(),
        "off_bucket": is_bucket_misaligned(),
        "failed_null_reason": is_failed() & F.col("drop_reason").isNull(),
        "reason_without_error": ~F.col("error") & is_non_empty("drop_reason"),
        "no_modules": ~is_non_empty("modules"),
        "odd_region": F.col("region_code").isNull()
        | ~is_full_match("region_code", _REGION_NUMBER_PATTERN),
        "loaded_early": F.col("loaded_ts") < F.col("bucket_ts"),
    }
    return flows.groupBy(flow_date()).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )


def find_duplicate_rows(
    flows: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Find duplicate flow rows, ignoring the load timestamp.

    The table has no primary key, so these are only suspected duplicates. Reports still count every
    copy.

    Nearly all rows are unique, so map-side aggregation would not reduce the shuffle and would hold
    a task's entire input in memory. Rows are therefore repartitioned first, into ``num_partitions``
    if given or a number chosen by Spark otherwise.
    """
    group_keys = FLOW_ROW.names
    row_count = F.count("*")
    repartitioned = (
        flows.repartition(num_partitions, *group_keys)
        if num_partitions
        else flows.repartition(*group_keys)
    )
    return (
        repartitioned.groupBy(*group_keys)
        .agg(
            row_count.alias("copies"),
            (F.col("flows") * (row_count - 1)).alias("extra_flows"),
            F.min("loaded_ts").alias("first_loaded_ts"),
            F.max("loaded_ts").alias("last_loaded_ts"),
        )
        .filter(F.col("copies") > 1)
    )


def flow_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate flow rows and return daily counts of quality issues that distort the metrics."""
    return count_quality_issues(Tables(spark, data_dir).flows())


def reloaded_flow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flow rows that appear to have been loaded more than once and count their extra flows."""
    tables = Tables(spark, data_dir)
    flows = tables.flows()
    size_bytes = stored_bytes(spark, tables.path("flow_agg"))
    return find_duplicate_rows(flows, partitions_for_files(spark, size_bytes))
