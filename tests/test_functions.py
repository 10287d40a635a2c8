"""Edge-case tests for column expressions."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlens.functions import flows, parsing, text, times
from flowlens.sources.tsv import EXPORTS, LOSSLESS
from tests.support import at, create_df, collect_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, data_type, values):
    """Evaluate the expression over a column ``x`` containing the given values."""
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression))]


def assert_expression_results(spark, expression, data_type, cases):
    assert evaluate_expression(spark, expression, data_type, cases) == list(
        cases.values()
    )


def test_format_percent_rounds_half_to_even_and_drops_trailing_zeros(spark):
    cases = {
        40.0: "40%",
        100.0: "100%",
        0.0: "0%",
        12.5: "12.5%",
        3.125: "3.12%",
        9.375: "9.38%",
    }
    cases |= {
        0.004: "0%",
        -0.004: "0%",
        0.05: "0.05%",
        -2.5: "-2.5%",
        1e9: "1000000000%",
    }
    assert_expression_results(spark, text.format_percent("x"), "DOUBLE", cases)


def test_display_name_falls_back_to_id_without_trimming(spark):
    cases = {"Acme": "Acme", "": "7", None: "7", " ": " "}
    assert_expression_results(spark, text.display_name("x", F.lit(7)), "STRING", cases)


def test_contains_ignores_case_and_treats_wildcards_as_literals(spark):
    cases = {"x PRÜF_100% y": True, "prüfx100%": False, "prüf_100": False, None: False}
    assert_expression_results(
        spark, flows.contains_ignoring_case("x", "Prüf_100%"), "STRING", cases
    )


def test_module_names_are_trimmed_lowercased_and_deduplicated(spark):
    cases = {" TLSD, dns ,tlsd,": ["dns", "tlsd"], ",": [], None: [], "a\t": ["a\t"]}
    assert_expression_results(spark, flows.module_names("x"), "STRING", cases)


def test_min_count_for_percentage_avoids_floating_point_error():
    assert flows.min_count_for_percentage(1_000, 0.1) == 1
    assert flows.min_count_for_percentage(1_001, 0.1) == 2
    assert flows.min_count_for_percentage(10**18 + 1, 1.0) == 10**16 + 1


def test_to_integer_requires_ascii_digits_within_int64_range(spark):
    cases = {"007": 7, "-0": 0, str(-(2**63)): -(2**63), str(2**63): None}
    cases |= dict.fromkeys(["+1", " 1", "1\n", "1.0", "1e3", "٥", "", "-", None])
    assert_expression_results(spark, parsing.to_integer("x"), "STRING", cases)


def test_to_utc_time_requires_valid_timestamp_in_strict_format(spark):
    cases = {"2024-02-29 00:00:01": at(days=59, seconds=1)}
    cases |= dict.fromkeys(
        ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 23:59:60"]
    )
    cases |= dict.fromkeys(
        ["0000-01-01 00:00:00", "2024-1-1 0:0:0", "2024-01-01T00:00:00"]
    )
    assert_expression_results(spark, parsing.to_utc_time("x"), "STRING", cases)


@pytest.mark.parametrize("escapes", [EXPORTS.escapes, LOSSLESS.escapes])
@HYPOTHESIS_SETTINGS
@given(fields=st.lists(st.text("\\\\\\tnr/é", max_size=10), min_size=50, max_size=100))
def test_unescape_decodes_left_to_right(spark, escapes, fields):
    def decode(match):
        return {**escapes, "\\": "\\"}.get(match[1], match[0])

    expected = [re.sub(r"\\(.)", decode, field) for field in fields]
    assert (
        evaluate_expression(spark, parsing.unescape("x", escapes), "STRING", fields)
        == expected
    )


def test_floor_time_uses_utc_and_handles_pre_epoch_timestamps(spark):
    cases = {
        at(minutes=29.99): at(minutes=15),
        at(days=-20_000, seconds=-0.5): at(days=-20_000, minutes=-15),
    }
    assert_expression_results(
        spark, times.floor_time("x", times.QUARTER_HOUR), "TIMESTAMP", cases
    )


def test_format_local_time_handles_dst_transition(spark):
    cases = {1710061199: "2024-03-10 01:59:59", 1710061200: "2024-03-10 03:00:00"}
    assert_expression_results(
        spark, times.format_local_time("x", F.lit("America/Denver")), "BIGINT", cases
    )


def test_format_local_time_ignores_session_time_zone_dst_gap(spark):
    cases = {1710037800: "2024-03-10 02:30:00"}
    assert_expression_results(
        spark, times.format_local_time("x", F.lit("UTC")), "BIGINT", cases
    )


def test_is_zone_name_accepts_only_exact_iana_names(spark):
    cases = dict.fromkeys(["UTC", "Asia/Kolkata", "Asia/Calcutta", "EST", "ROC"], True)
    cases |= dict.fromkeys(
        ["utc", "IST", "+05:30", "Z", "localtime", "UTC ", "", None], False
    )
    assert_expression_results(spark, times.is_zone_name("x"), "STRING", cases)


def test_format_local_time_supports_all_accepted_time_zones(spark):
    local_time = F.when(times.is_zone_name("x"), times.format_local_time(F.lit(0), "x"))
    formatted = evaluate_expression(
        spark, local_time, "STRING", sorted(times.zone_names())
    )
    assert sum(value is not None for value in formatted) > 400
