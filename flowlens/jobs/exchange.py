"""Export results as TSV files for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flowlens.arguments import DEFAULT_END, DEFAULT_START, Epoch, TimeWindow
from flowlens.plans.report.ranking import customer_stats, sum_by_customer
from flowlens.session import resolve_output_dir
from flowlens.sources.tables import Tables
from flowlens.sources.tsv import read_tsv, write_tsv

STATS_LINE_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("customer_id_name", StringType()),
        StructField("customer_stats", StringType()),
    ]
)


def customer_stats_tsv(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Epoch = DEFAULT_START,
    end: Epoch = DEFAULT_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each customer's summary line to headerless TSV files and read them back.

    Overwrites ``customer_stats/``.
    """
    window = TimeWindow.parse(start, end)
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir, 'exchange')}/customer_stats"
    totals = sum_by_customer(tables.flows(window), tables.customers())
    write_tsv(totals.select("customer_id", "customer_id_name", customer_stats()), path)
    return read_tsv(spark, path, STATS_LINE_SCHEMA).select(
        *STATS_LINE_SCHEMA.names, "line"
    )
