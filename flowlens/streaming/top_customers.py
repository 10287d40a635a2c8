"""Streaming daily leaderboard of the top customers by flow count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.flows import failure_percentage, flow_sum_aggs, sum_columns
from flowlens.functions.times import day_start, flow_date
from flowlens.operators.lookups import add_customer_names
from flowlens.operators.ranking import top_rows_per_group
from flowlens.plans.report.ranking import TOP_CUSTOMERS, customer_rank_order
from flowlens.session import cached, resolve_output_dir
from flowlens.sources.day_table import DayTable
from flowlens.sources.tables import Tables
from flowlens.streaming.runner import TOTALS_COLUMNS, is_new_batch, run_stream

_TOTALS_SCHEMA = (
    "flow_date DATE, customer_id BIGINT, total_flows BIGINT, failed_flows BIGINT"
)
_LEADERBOARD_SCHEMA = (
    "flow_date DATE, customer_rank INT, customer_id BIGINT, customer_id_name STRING,"
    " total_flows BIGINT, failed_flows BIGINT, percentage DOUBLE"
)


class DailyLeaderboard:
    """Maintains per-customer daily ``totals`` and the leaderboard (``board``) derived from them."""

    def __init__(
        self, state_dir: str, customers: DataFrame, limit: int = TOP_CUSTOMERS
    ) -> None:
        spark = customers.sparkSession
        self.totals = DayTable(
            spark, f"{state_dir}/totals", _TOTALS_SCHEMA, day_start("flow_date")
        )
        self.board = DayTable(
            spark, f"{state_dir}/board", _LEADERBOARD_SCHEMA, day_start("flow_date")
        )
        self._customers, self._limit = customers, limit

    def apply(self, flows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the totals and recompute the rankings for the affected days."""
        with cached(
            flows.groupBy(flow_date(), "customer_id").agg(*flow_sum_aggs())
        ) as batch_totals:
            days = self.totals.slots_of(batch_totals)
            if is_new_batch(self.totals, batch_id):
                sum_aggs = sum_columns("total_flows", "failed_flows")
                self.totals.accumulate(
                    batch_totals, days, ["flow_date", "customer_id"], sum_aggs, batch_id
                )
        totals_with_names = add_customer_names(self.totals.read(days), self._customers)
        top_customers = top_rows_per_group(
            totals_with_names,
            ["flow_date"],
            customer_rank_order(),
            self._limit,
            "customer_rank",
        )
        self.board.replace(
            top_customers.withColumn("percentage", failure_percentage()), days
        )


def stream_top_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = TOP_CUSTOMERS,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a daily leaderboard of top customers, with their names, as flow rows arrive."""
    tables = Tables(spark, data_dir)
    state_dir = f"{resolve_output_dir(spark, output_dir, 'stream')}/top_customers"
    state = DailyLeaderboard(state_dir, tables.customers(), limit)
    flows = tables.stream("flow_agg", files_per_batch).select(*TOTALS_COLUMNS)
    run_stream(
        flows.writeStream.foreachBatch(state.apply), f"{state_dir}/progress", interval
    )
    return state.board.read()
