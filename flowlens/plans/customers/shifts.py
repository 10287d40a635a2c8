"""Attribution of changes in the overall failure rate to individual customers.

The overall rate can rise even if no customer's rate does, when traffic shifts towards customers
with higher failure rates. Kitagawa's decomposition ("Components of a Difference Between Two Rates",
1955) separates this mix effect from the rate effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import DEFAULT_CUTOFF, Epoch, parse_epoch
from flowlens.functions.flows import (
    flows_if,
    has_traffic,
    is_failed,
    percentage_or_null,
    sum_columns,
)
from flowlens.functions.times import epoch_to_timestamp
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables


def attribute_rate_shift(flows: DataFrame, cutoff: int) -> DataFrame:
    """Compute each customer's contribution to the overall rate change across ``cutoff``.

    ``rate_effect`` comes from the change in the customer's failure rate, and ``mix_effect`` from
    the change in its traffic share. Both are in percentage points and together sum to the total
    change across all customers. They are null if either period has no traffic at all.
    """
    is_later = F.col("bucket_ts") >= epoch_to_timestamp(cutoff)
    conditions = {
        "earlier_flows": ~is_later,
        "earlier_failed_flows": ~is_later & is_failed(),
        "later_flows": is_later,
        "later_failed_flows": is_later & is_failed(),
    }
    customer_totals = checkpoint(
        flows.filter(has_traffic())
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(flows_if(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    overall_totals = customer_totals.agg(*sum_columns(*conditions)).fillna(0).first()

    def traffic_share(period: str) -> Column:
        return F.try_divide(f"{period}_flows", F.lit(overall_totals[f"{period}_flows"]))

    def failure_rate(period: str) -> Column:
        return percentage_or_null(f"{period}_failed_flows", f"{period}_flows")

    # A customer active in only one period uses the same rate for both, so it has only a mix effect.
    rate_before = F.coalesce(failure_rate("earlier"), failure_rate("later"))
    rate_after = F.coalesce(failure_rate("later"), failure_rate("earlier"))
    overall_rate_before = percentage_or_null(
        F.lit(overall_totals.earlier_failed_flows), F.lit(overall_totals.earlier_flows)
    )
    mean_share = (traffic_share("earlier") + traffic_share("later")) / 2
    share_delta = traffic_share("later") - traffic_share("earlier")
    return customer_totals.withColumns(
        {
            "rate_effect": mean_share * (rate_after - rate_before),
            "mix_effect": share_delta
            * ((rate_before + rate_after) / 2 - overall_rate_before),
        }
    )


def failure_rate_shift(
    spark: SparkSession, data_dir: str, *, cutoff: Epoch = DEFAULT_CUTOFF
) -> DataFrame:
    """Decompose a change in the overall failure rate into per-customer rate and mix effects."""
    cutoff = parse_epoch(cutoff)
    return attribute_rate_shift(Tables(spark, data_dir).flows(), cutoff)
