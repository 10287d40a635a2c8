"""Tests for distributed operators against plain Python reference implementations."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from flowlens.operators import joins
from flowlens.operators.components import connected_components
from flowlens.operators.ranking import best_by, running_totals, top_rows
from flowlens.operators.runs import label_runs
from flowlens.operators.subjects import aggregate_by_subject
from flowlens.operators.time_windows import (
    sum_all_keys_per_window,
    sum_own_key_per_window,
)
from flowlens.operators.trailing import with_trailing_columns
from tests.support import (
    at,
    find_connected_components,
    epoch_seconds_at,
    create_df,
    collect_rows,
    settings,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_totals_accumulate_across_range_partitions(spark, group):
    rng = Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), key, rng.choice([1, 1, 5]))
        for key in range(400)
    ]
    ranks = Counter()
    sums = Counter()
    expected = set()
    for team, key, size in sorted(rows, key=lambda row: (-row[2], row[1])):
        group_key = team if group else None
        ranks[group_key] += 1
        sums[group_key] += size
        expected.add((team, key, size, ranks[group_key], sums[group_key]))

    df = create_df(spark, "team STRING, key INT, size BIGINT", rows)
    measures = {"place": F.lit(1), "so_far": F.col("size")}
    with settings(spark, MANY_PARTITIONS_CONF):
        result = collect_rows(
            running_totals(df, [-F.col("size"), "key"], measures, group)
        )
    assert len(result) == len(rows) and set(result) == expected


def test_top_rows_sorts_strings_by_code_point(spark):
    df = create_df(
        spark, "name STRING", [("\U0001f600",), ("～",), ("a",), ("B",)]
    ).repartition(3)
    assert collect_rows(top_rows(df, ["name"], 3, "place")) == [
        (1, "B"),
        (2, "a"),
        (3, "～"),
    ]


def test_best_by_skips_nulls_and_breaks_ties_by_min_value(spark):
    df = create_df(
        spark, "name STRING, size INT", [(None, 9), ("b", 2), ("", 2), ("a", 1)]
    )
    assert collect_rows(df.agg(best_by("name", "size"))) == [("",)]


def test_runs_split_at_gaps_and_between_keys(spark):
    df = create_df(spark, "key INT, slot BIGINT", [(1, -1), (1, 0), (1, 2), (2, 3)])
    assert sorted(collect_rows(label_runs(df, ["key"], "slot"))) == [
        (1, -1, -1, 1),
        (1, 0, -1, 1),
        (1, 2, 2, 3),
        (2, 3, 3, 4),
    ]


def test_subject_kinds_are_aggregated_separately(spark):
    df = create_df(spark, "a INT, b STRING", [(1, "1"), (1, None), (None, None)])
    counts_df = aggregate_by_subject(
        df, {"A": "a", "B": "b"}, [F.count("*").alias("n")]
    )
    assert set(collect_rows(counts_df.select("kind", "subject", "n"))) == {
        ("A", "1", 2),
        ("A", None, 1),
        ("B", "1", 1),
        ("B", None, 2),
    }


def test_trailing_window_frames_span_partition_boundaries(spark):
    positions = Random(2).sample(range(-100, 100), 150)
    df = create_df(spark, "position BIGINT", [(position,) for position in positions])
    result = with_trailing_columns(
        df,
        [],
        F.col("position"),
        3,
        lambda window: {"n": F.count("*").over(window.rangeBetween(-3, 0))},
    )
    expected = [
        (pos, sum(pos - 3 <= other <= pos for other in positions)) for pos in positions
    ]
    assert sorted(collect_rows(result)) == sorted(expected)


@pytest.mark.parametrize("shape", ["chain", "sorted chain", "hub", "random", "none"])
def test_connected_components_match_graph_search(spark, shape):
    rng = Random(3)
    shuffled = rng.sample(range(100), 100)
    edges = {
        "chain": list(zip(shuffled, shuffled[1:], strict=False)),
        "sorted chain": [(node, node + 1) for node in range(100)],
        "hub": [(50, node) for node in range(100)],
        "random": [(rng.randrange(150), rng.randrange(150)) for _ in range(100)] * 2,
        "none": [],
    }[shape]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert sorted(
        collect_rows(connected_components(create_df(spark, "a INT, b INT", edges)))
    ) == sorted(expected)


@pytest.fixture(scope="module")
def overlapping():
    """Return rows at and near window bounds, windows with every overlap type, and expected sums."""
    bounds = [0, 1, 450, 900, 86_399, 86_400, 86_401, 4 * 86_400]
    timestamps = [
        at(seconds=bound + offset)
        for bound in [*bounds, 200_000]
        for offset in (-1e-6, 0, 1e-6)
    ]
    rows = [(ts, index % 2, 2**index) for index, ts in enumerate(timestamps)]
    windows = [
        (epoch_seconds_at(seconds=start), epoch_seconds_at(seconds=end))
        for start in bounds
        for end in bounds
    ]
    expected_sums = defaultdict(int)
    for start, end in windows:
        for ts, key, amount in rows:
            if start <= ts.timestamp() <= end:
                expected_sums[start, end, key] += amount
    return rows, windows, dict(expected_sums)


def test_window_sums_for_all_keys(spark, overlapping):
    rows, windows, expected_sums = overlapping
    result = sum_all_keys_per_window(
        create_df(spark, "bucket_ts TIMESTAMP, key INT, amount BIGINT", rows),
        create_df(spark, "start_epoch BIGINT, end_epoch BIGINT", windows * 2),
        ["key"],
        ["amount"],
    )
    assert sorted(collect_rows(result)) == sorted(
        (*key, amount) for key, amount in expected_sums.items()
    )


def test_window_sums_for_requested_keys(spark, overlapping):
    rows, windows, expected_sums = overlapping
    requests = list(
        enumerate((*window, key) for window in windows for key in (0, 1, 2))
    )
    result = sum_own_key_per_window(
        create_df(spark, "bucket_ts TIMESTAMP, key INT, amount BIGINT", rows),
        create_df(
            spark,
            "id INT, start_epoch BIGINT, end_epoch BIGINT, key INT",
            [(request_id, *params) for request_id, params in requests],
        ),
        ["key"],
        ["amount"],
        by="id",
    )
    assert sorted(collect_rows(result)) == [
        (request_id, expected_sums.get(params, 0)) for request_id, params in requests
    ]


def test_fits_broadcast_checks_measured_size_against_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1_000)
    assert joins.fits_broadcast(create_df(spark, "text STRING", [("x" * 900,)]))
    assert not joins.fits_broadcast(create_df(spark, "text STRING", [("x" * 1_100,)]))
