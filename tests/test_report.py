"""Tests for the on-call report against hand-calculated results."""

import json

import pytest

from flowlens import Tables
from flowlens.operators.metrics import MetricRule
from flowlens.plans.report.breakdown import (
    compute_breakdown,
    customer_breakdowns,
    enriched_flows,
    failure_breakdown,
)
from flowlens.plans.report.document import top_customer_causes
from flowlens.plans.report.ranking import top_customers
from tests.small_gateway import ONE_HOUR_WINDOW, TABLES
from tests.support import Flow, epoch_seconds_at, collect_rows, write_tables


@pytest.fixture
def gateway(tmp_path):
    """Return a function that writes the sample tables plus any extra rows and returns the path."""

    def write_sample_tables(**extra_rows):
        tables = {
            name: rows + extra_rows.get(name, []) for name, rows in TABLES.items()
        }
        return write_tables(tmp_path / "data", tables)

    return write_sample_tables


def summary(spark, data_dir, **options):
    ranked_df = top_customers(spark, data_dir, **(ONE_HOUR_WINDOW | options)).orderBy(
        "customer_rank"
    )
    return [row.customer_stats for row in ranked_df.collect()]


def collect_metric_values(spark, data_dir, **options):
    metrics_df = failure_breakdown(
        spark, data_dir, **(ONE_HOUR_WINDOW | options)
    ).orderBy("metric_order")
    return " ".join(row.value for row in metrics_df.collect())


@pytest.mark.parametrize(
    ("customers", "values"),
    [
        ("1", "200:20% 0:0% 150:15% 100:10% 0:0% 0:0% 50:5%"),
        ("2", "0:0% 25:3.12% 0:0% 0:0% 0:0% 25:3.12% 0:0%"),
        ("4", "0:0% 0:0% 0:0% 0:0% 0:0% 50:12.5% 0:0%"),
        ("7", "0:0% 0:0% 0:0% 0:0% 0:0% 0:0% 0:0%"),
        ("1, 3", "200:12.5% 0:0% 150:9.38% 100:6.25% 200:12.5% 0:0% 50:3.12%"),
        ("-1", "200:6.67% 125:4.17% 150:5% 100:3.33% 200:6.67% 75:2.5% 50:1.67%"),
    ],
)
def test_breakdown_aggregates_across_selected_customers(
    spark, gateway, customers, values
):
    assert collect_metric_values(spark, gateway(), customers=customers) == values


def test_enriched_flows_filters_by_customer_list(spark, gateway):
    enriched_df = enriched_flows(
        spark, gateway(), **ONE_HOUR_WINDOW, customers="2"
    ).select("flows", "metrics")
    assert sorted(collect_rows(enriched_df)) == [(25, "2,6"), (775, "")]


def test_customer_without_flows_has_zero_failure_rate(spark, gateway):
    last_two = summary(spark, gateway(), limit=7)[-2:]
    assert last_two == ["Runner Up : 100/100 : 100%", "Idle : 0/0 : 0%"]


def test_zero_length_window_reports_customers_at_that_timestamp(spark, gateway):
    assert summary(spark, gateway(), end=epoch_seconds_at()) == [
        "2 : 0/775 : 0%",
        "Acme : 0/600 : 0%",
    ]


def test_duplicate_region_key_inflates_breakdown_but_not_ranking(spark, gateway):
    data_dir = gateway(regions=[(2, "Two", "South")])
    assert summary(spark, data_dir)[0] == "Acme : 400/1000 : 40%"
    assert collect_metric_values(spark, data_dir, customers="1").endswith(" 100:9.52%")


def test_customer_id_with_two_names_is_ranked_twice(spark, gateway):
    causes_df = top_customer_causes(
        spark, gateway(customers=[(1, "Acme EU")]), **ONE_HOUR_WINDOW, limit=2, causes=1
    )
    assert sorted(collect_rows(causes_df)) == [
        (1, 1, 1, "Acme", "Customer Configuration Issues", 200, "200:20%"),
        (2, 1, 1, "Acme EU", "Customer Configuration Issues", 200, "200:20%"),
    ]


def test_report_treats_unattributed_traffic_as_regular_customer(spark, gateway):
    data_dir = gateway(
        flow_agg=[Flow(customer_id=-1, flows=5000, error=True, drop_reason="R5")]
    )
    causes_df = top_customer_causes(
        spark, data_dir, **ONE_HOUR_WINDOW, limit=1, causes=2
    )
    assert sorted(collect_rows(causes_df.select("customer_id", "value"))) == [
        (-1, "0:0%"),
        (-1, "5000:100%"),
    ]


def test_splitting_rows_does_not_change_breakdowns(spark, gateway, tmp_path):
    split_rows = [
        row._replace(flows=flow_count)
        for row in TABLES["flow_agg"]
        for flow_count in (row.flows // 3, row.flows - row.flows // 3)
    ]
    split_dir = write_tables(tmp_path / "split", TABLES | {"flow_agg": split_rows})
    original_df, split_df = (
        customer_breakdowns(spark, data_dir, **ONE_HOUR_WINDOW)
        for data_dir in (gateway(), split_dir)
    )
    assert sorted(collect_rows(original_df)) == sorted(collect_rows(split_df))


def test_breakdown_accepts_custom_rules(spark, gateway):
    tables = Tables(spark, gateway())
    rules = [
        MetricRule(1, "TLS", modules_text="TLSD"),
        MetricRule(2, "R7", reason_equals="R7"),
    ]
    result_df = compute_breakdown(
        tables.flows(), tables.drop_reasons(), tables.regions(), rules=rules
    )
    assert collect_rows(result_df.select("metric_rank", "metric", "flows_count")) == [
        (1, "R7", 10049),
        (2, "TLS", 800),
    ]
