"""Analysis tests beyond the reference SQL: brute force, injected faults and other code paths."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product
from random import Random

import pytest

from flowlens.plans.causes import custom_rules, fix_list
from flowlens.plans.causes.blame import failure_blame_factors
from flowlens.plans.causes.fix_list import failure_fix_list, prioritize_fixes
from flowlens.plans.causes.patterns import mine_patterns
from flowlens.plans.customers.shifts import attribute_rate_shift
from flowlens.plans.incidents.clusters import cluster_incidents, incident_clusters
from flowlens.plans.incidents.root_causes import (
    search_root_causes,
    spike_root_cause_search,
)
from flowlens.plans.regions.correlation import correlate_regions
from tests.support import (
    Flow,
    assert_matches_sql,
    at,
    find_connected_components,
    epoch_seconds_at,
    create_df,
    read_flows,
    collect_rows,
    write_tables,
)


def test_blame_factors_match_brute_force(spark, data_dir):
    pair_totals, pair_failures = Counter(), Counter()
    for row in read_flows(data_dir):
        if row.flows > 0 and row.region_code is not None:
            pair = ("customer", str(row.customer_id)), ("region", row.region_code)
            pair_totals[pair] += row.flows
            pair_failures[pair] += row.flows if row.error else 0
    entity_totals = Counter()
    entity_failures = Counter()
    factors = defaultdict(lambda: 1.0)
    for pair in pair_totals:
        entity_totals.update(dict.fromkeys(pair, pair_totals[pair]))
        entity_failures.update(dict.fromkeys(pair, pair_failures[pair]))
    for axis in [0, 1] * 10:
        expected = Counter()
        for pair, flows in pair_totals.items():
            expected[pair[axis]] += flows * factors[pair[1 - axis]]
        factors.update(
            {
                key: entity_failures[key] / value if value else 0.0
                for key, value in expected.items()
            }
        )

    assert sorted(collect_rows(failure_blame_factors(spark, data_dir))) == [
        (
            *key,
            entity_totals[key],
            entity_failures[key],
            pytest.approx(factors[key], rel=1e-9),
        )
        for key in sorted(entity_totals)
    ]


@pytest.mark.parametrize("leading_customers", [50, 1])
def test_fix_list_matches_brute_force(spark, data_dir, leading_customers, monkeypatch):
    monkeypatch.setattr(fix_list, "_LEADING_CUSTOMERS", leading_customers)
    remaining = [
        (
            {
                ("customer", str(row.customer_id)),
                ("reason", row.drop_reason),
                ("region", row.region_code),
            },
            row.flows,
        )
        for row in read_flows(data_dir)
        if row.error and row.flows > 0
    ]
    expected = []
    for rank in range(1, 11):
        gains = Counter()
        for candidates, flows in remaining:
            gains.update({candidate: flows for candidate in candidates if candidate[1]})
        if not gains:
            break
        best = max(sorted(gains), key=gains.get)
        remaining = [
            (candidates, flows)
            for candidates, flows in remaining
            if best not in candidates
        ]
        expected.append(
            (rank, *best, gains[best], sum(flows for _, flows in remaining))
        )
    assert sorted(collect_rows(failure_fix_list(spark, data_dir))) == expected


def test_fix_list_breaks_ties_lexicographically_and_stops_when_no_failures_remain(
    spark,
):
    flows = [
        Flow(customer_id=customer, flows=5, error=True, region_code=None)
        for customer in (9, 10)
    ]
    assert sorted(
        collect_rows(prioritize_fixes(create_df(spark, "flow_agg", flows)))
    ) == [
        (1, "customer", "10", 5, 5),
        (2, "customer", "9", 5, 0),
    ]


def compute_expected_incidents(flows):
    totals, failures, edges = Counter(), Counter(), set()
    for row in flows:
        hour = row.bucket_ts.replace(minute=0, second=0, microsecond=0)
        pair = (hour, "customer", str(row.customer_id)), (
            hour,
            "region",
            row.region_code,
        )
        totals.update(dict.fromkeys(pair, row.flows))
        failures.update(dict.fromkeys(pair, row.flows if row.error else 0))
        if row.error and row.flows > 0:
            edges.add(pair)
    failing_nodes = {
        key
        for key in totals
        if key[2] is not None and 0 < totals[key] <= 2 * failures[key]
    }
    edges |= {(key, (key[0] + timedelta(hours=1), *key[1:])) for key in failing_nodes}
    components = find_connected_components(
        failing_nodes, [edge for edge in edges if failing_nodes.issuperset(edge)]
    )
    incidents = {min(component): component for component in components}
    return sorted(
        (kind, subject, hour, *first_node, len(component))
        for first_node, component in incidents.items()
        for hour, kind, subject in component
    )


def test_incidents_match_brute_force(spark, data_dir):
    assert sorted(
        collect_rows(incident_clusters(spark, data_dir))
    ) == compute_expected_incidents(read_flows(data_dir))


def test_long_chain_of_connected_failures_forms_one_incident(spark):
    flows = [
        Flow(
            at(hours=hour),
            customer_id=hour // 2,
            error=True,
            region_code=str((hour + 1) // 2),
        )
        for hour in range(60)
    ]
    result = sorted(
        collect_rows(cluster_incidents(create_df(spark, "flow_agg", flows)))
    )
    assert result == compute_expected_incidents(flows)
    assert {row[-1] for row in result} == {120}


def test_correlation_excludes_constant_rates_over_overlapping_hours(spark):
    def make_hourly_flows(region, hour, failed):
        return [
            Flow(at(hours=hour), 1, flows, error, region_code=region)
            for flows, error in ((failed, True), (10 - failed, False))
        ]

    flows = make_hourly_flows("steady", 99, 7)
    for hour in range(30):
        for region, failed in {
            "a": hour % 3,
            "b": hour % 3 + 1,
            "steady": 1,
            "steady too": 1,
        }.items():
            flows += make_hourly_flows(region, hour, failed)
    assert collect_rows(correlate_regions(create_df(spark, "flow_agg", flows))) == [
        ("a", "b", 30, pytest.approx(1.0))
    ]


def test_low_support_row_with_thousands_of_modules_adds_no_patterns(spark):
    many_modules = ",".join(f"m{index}" for index in range(3_000))
    flows = [
        Flow(at(), 1, 999, True, None, "m1", None),
        Flow(at(), 1, 1, True, None, many_modules, None),
    ]
    assert collect_rows(mine_patterns(create_df(spark, "flow_agg", flows))) == [
        (None, None, "m1", 1_000, 100.0)
    ]


def test_custom_rules_match_substrings_of_varying_length(spark, awkward_rows, tmp_path):
    categories = [None, "", "e", "ET", "etp", "P ISSUES"]
    modules = [None, "", "l", "LSD", "tlsd"]
    combinations = product(categories, [None, ""], modules)
    rules = [
        (rule_id, "all", "m", *conditions)
        for rule_id, conditions in enumerate(combinations)
    ]
    data_dir = write_tables(tmp_path, awkward_rows | {"metric_rules": rules})
    result_df = custom_rules.custom_rule_breakdown(spark, data_dir)
    assert_matches_sql(result_df, data_dir, "custom_rule_breakdown")


def test_customer_effects_sum_to_overall_rate_change(spark):
    def make_flows(day, customer, failed, succeeded):
        return [
            Flow(at(days=day), customer, failed, True),
            Flow(at(days=day), customer, succeeded),
        ]

    before_cutoff = (
        make_flows(0, 1, 10, 90) + make_flows(0, 2, 50, 50) + make_flows(0, 3, 0, 100)
    )
    after_cutoff = (
        make_flows(1, 1, 20, 80) + make_flows(1, 2, 100, 100) + make_flows(1, 4, 80, 20)
    )
    flows_df = create_df(spark, "flow_agg", before_cutoff + after_cutoff)
    result = attribute_rate_shift(flows_df, epoch_seconds_at(days=1)).collect()
    assert sum(row.rate_effect + row.mix_effect for row in result) == pytest.approx(
        50 - 20
    )
    assert [row.customer_id for row in result if row.rate_effect] == [1]


def generate_traffic_with_faults(get_fault_reason):
    """Generate four days of steady traffic with injected faults.

    ``get_fault_reason`` returns the drop reason for an hour and route, or None for no fault.
    """
    rng, flows = Random(4), []
    for hour, *route in product(
        range(96), range(8), "123", ["proxy,dns", "proxy,tlsd"]
    ):
        customer, region, modules = route
        fault_reason = get_fault_reason(hour, *route)
        failed = 90 if fault_reason else rng.randrange(1, 4)
        row = Flow(
            at(hours=hour), customer, 100 - failed, modules=modules, region_code=region
        )
        flows += [
            row,
            row._replace(
                flows=failed, error=True, drop_reason=fault_reason or rng.choice("ABC")
            ),
        ]
    return flows


def test_finds_minimal_root_causes_for_injected_faults(spark):
    def get_fault_reason(hour, customer, region, modules):
        baseline_reason = "ABC"[(hour + customer + int(region)) % 3]
        if hour in (30, 31, 32) and region == "2":
            return baseline_reason
        if hour == 60 and region == "1" and "tlsd" in modules:
            return baseline_reason
        if hour == 80 and (region == "3" or customer == 5):
            return baseline_reason
        return None

    causes_df = search_root_causes(
        create_df(spark, "flow_agg", generate_traffic_with_faults(get_fault_reason))
    )
    columns = [
        "start_ts",
        "end_ts",
        "cause_rank",
        "customer_id",
        "region_code",
        "module_name",
        "drop_reason",
    ]
    assert sorted(collect_rows(causes_df.select(columns))) == [
        (at(hours=30), at(hours=33), 1, None, "2", None, None),
        (at(hours=60), at(hours=61), 1, None, "1", "tlsd", None),
        (at(hours=80), at(hours=81), 1, None, "3", None, None),
        (at(hours=80), at(hours=81), 2, 5, None, None, None),
    ]


def test_uniform_spike_is_reported_without_root_cause(spark):
    flows = generate_traffic_with_faults(lambda hour, *_: "A" if hour == 50 else None)
    flows = [row._replace(drop_reason="A") if row.error else row for row in flows]
    causes_df = search_root_causes(create_df(spark, "flow_agg", flows))
    assert collect_rows(causes_df.select("start_ts", "cause_rank")) == [
        (at(hours=50), None)
    ]


def test_steady_traffic_has_no_spikes(spark):
    flows_df = create_df(
        spark, "flow_agg", generate_traffic_with_faults(lambda *_: None)
    )
    assert search_root_causes(flows_df).isEmpty()


def test_root_causes_do_not_double_count_failures(spark, data_dir):
    failures = [row for row in read_flows(data_dir) if row.error and row.flows > 0]
    causes_df = spike_root_cause_search(spark, data_dir).filter(
        "cause_rank IS NOT NULL"
    )
    for cause in causes_df.orderBy("cause_rank").toArrow().to_pylist():
        covered_mask = [is_covered(row, cause) for row in failures]
        assert cause["failed_flows"] == sum(
            row.flows
            for row, covered in zip(failures, covered_mask, strict=True)
            if covered
        )
        assert (
            cause["explained_percentage"] >= 10
            and cause["percentage"] > cause["baseline_percentage"]
        )
        failures = [
            row
            for row, covered in zip(failures, covered_mask, strict=True)
            if not covered
        ]


def is_covered(row, cause):
    return (
        cause["start_ts"] <= row.bucket_ts < cause["end_ts"]
        and all(
            cause[name] in (None, getattr(row, name))
            for name in ("customer_id", "region_code", "drop_reason")
        )
        and cause["module_name"]
        in (
            None,
            *(name.strip(" ") for name in (row.modules or "").lower().split(",")),
        )
    )
