"""Test that approximate results stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from flowlens.jobs.customer_sketches import (
    approx_window_customers,
    build_customer_sketches,
)
from flowlens.jobs.sampling import sampled_flow_totals
from flowlens.plans.estimates import sketches
from tests.support import Flow, at, collect_rows, run_sql, settings, write_tables


def pair_with_exact_rows(result_df, data_dir, sql, key_length):
    """Return (estimated, exact) value pairs, joined on the first ``key_length`` columns."""
    estimated_rows = collect_rows(result_df)
    exact_rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    exact_by_key = {row[:key_length]: row[key_length:] for row in exact_rows}
    assert (
        len(estimated_rows) == len(exact_rows)
        and {row[:key_length] for row in estimated_rows} == exact_by_key.keys()
    )
    return [
        (row[key_length:], exact_by_key[row[:key_length]]) for row in estimated_rows
    ]


def about(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


@pytest.fixture(scope="module")
def crowd(spark):
    """Return one time bucket whose distinct failing customers far exceed sketch capacity."""
    constants = Flow(error=True)._asdict()
    columns = {name: F.lit(value) for name, value in constants.items()}
    return (
        spark.range(300_000)
        .withColumns(columns | {"customer_id": F.col("id") * 7919})
        .drop("id")
    )


def test_affected_customer_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT bucket_ts::DATE, drop_reason, sum(flows)::BIGINT, count(DISTINCT customer_id)
        FROM flow_agg WHERE error AND flows > 0 GROUP BY ALL"""
    result_df = sketches.approx_affected_customers(spark, data_dir)
    for estimate, (flows, customers) in pair_with_exact_rows(
        result_df, data_dir, exact_sql, 2
    ):
        assert estimate == (flows, about(customers))


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(crowd):
    estimate = sketches.estimate_affected_customers(crowd).first().affected_customers
    with_duplicates_df = sketches.estimate_affected_customers(
        crowd.union(crowd).repartition(5)
    )
    assert (
        estimate == about(300_000)
        and estimate == with_duplicates_df.first().affected_customers
    )


def test_rate_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT region_code, bucket_ts::DATE, list(rate ORDER BY rate) FROM (
            SELECT region_code, bucket_ts, sum(if(error, flows, 0)) * 100e0 / sum(flows) AS rate
            FROM flow_agg WHERE region_code IS NOT NULL
            GROUP BY customer_id, region_code, bucket_ts HAVING sum(flows) > 0
        ) GROUP BY ALL"""
    result_df = sketches.approx_failure_rate_quantiles(spark, data_dir)
    for (count, *quantiles), (rates,) in pair_with_exact_rows(
        result_df, data_dir, exact_sql, 2
    ):
        assert count == len(rates) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert rates[min_rank - 1] <= estimate <= rates[max_rank - 1]


@pytest.mark.parametrize("counters", [2**16, 64])
def test_finds_heavy_hitters_despite_hash_collisions(
    spark, data_dir, counters, monkeypatch
):
    monkeypatch.setattr(sketches, "_COUNTERS", counters)
    exact_sql = """
        SELECT customer_id, drop_reason, sum(flows)::BIGINT AS weight
        FROM flow_agg WHERE error AND flows > 0 AND drop_reason IS NOT NULL
        GROUP BY customer_id, drop_reason QUALIFY weight * 1000 >= sum(weight) OVER ()"""
    for estimate, weight in pair_with_exact_rows(
        sketches.approx_heavy_failures(spark, data_dir), data_dir, exact_sql, 2
    ):
        assert estimate == weight


def test_window_customer_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT request_id, count(DISTINCT customer_id), count(DISTINCT customer_id) FILTER (error)
        FROM report_requests LEFT JOIN (SELECT * FROM flow_agg WHERE flows > 0)
            ON epoch(bucket_ts) BETWEEN try_cast(start_epoch AS DOUBLE)
                AND try_cast(end_epoch AS DOUBLE)
        WHERE regexp_full_match(start_epoch || ' ' || end_epoch, '[0-9]{1,10} [0-9]{1,10}')
        GROUP BY request_id"""
    for estimate, counts in pair_with_exact_rows(
        approx_window_customers(spark, data_dir), data_dir, exact_sql, 1
    ):
        assert estimate == tuple(map(about, counts))


def test_bucket_sketch_size_is_bounded_at_high_cardinality(crowd):
    size_bytes, count = (
        build_customer_sketches(crowd)
        .select(F.length("active"), F.hll_sketch_estimate("active"))
        .first()
    )
    assert size_bytes < 17_000 and count == about(300_000)


def test_sampled_totals_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT bucket_ts::DATE, sum(least(flows / 1000, 1)),
            sum(flows)::BIGINT, sum(if(error, flows, 0))::BIGINT
        FROM flow_agg WHERE flows > 0 GROUP BY ALL"""
    result_df = sampled_flow_totals(spark, data_dir)
    for (sample_size, *estimates), (expected_size, *totals) in pair_with_exact_rows(
        result_df, data_dir, exact_sql, 1
    ):
        assert abs(sample_size - expected_size) <= 5 + 5 * math.sqrt(expected_size)
        for estimate, total in zip(estimates, totals, strict=True):
            assert abs(estimate - total) <= 5_000 + 5 * math.sqrt(1_000 * total)


def test_duplicate_rows_are_sampled_independently_and_deterministically(
    spark, tmp_path
):
    flows = [Flow(flows=500)] * 2_000 + [
        Flow(at(days=1), flows=1),
        Flow(at(days=2), flows=1_500),
    ]
    data_dir = write_tables(tmp_path, {"flow_agg": flows})
    first_run = sorted(collect_rows(sampled_flow_totals(spark, data_dir)))
    assert 900 < first_run[0][1] < 1_100
    assert [row[1:] for row in first_run[1:]] == [(0, 0, 0), (1, 1_500, 0)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert sorted(collect_rows(sampled_flow_totals(spark, data_dir))) == first_run
    assert (
        sorted(collect_rows(sampled_flow_totals(spark, data_dir, seed=1))) != first_run
    )
