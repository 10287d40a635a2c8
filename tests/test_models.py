"""Tests that models outperform simple baselines on holdout data without data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens import Tables
from flowlens.arguments import DEFAULT_CUTOFF, ArgumentError
from flowlens.catalog import build_expected_sql
from flowlens.functions.times import epoch_to_timestamp
from flowlens.models.failure_probability import (
    failure_probability_model,
    fit_failure_model,
    predict_failures,
)
from flowlens.models.failure_profiles import SHARE_RULES, customer_failure_profiles
from flowlens.models.reason_families import (
    drop_reason_category_suggestions,
    suggest_categories,
)
from flowlens.models.unknown_causes import (
    fit_cause_model,
    label_failures,
    suggest_causes,
    unknown_cause_classifier,
)
from flowlens.models.volume_forecast import (
    select_best_method,
    forecast_volume,
    hourly_volumes,
    region_volume_forecast,
)
from flowlens.operators.metrics import category_rules
from tests.support import (
    Flow,
    assert_same_rows,
    at,
    epoch_seconds_at,
    create_df,
    collect_rows,
    run_sql,
)

LABELLED_FAILURES_SQL = f"""
    SELECT *, bucket_ts < '2024-01-24' AS past FROM flow_agg LEFT JOIN (
        SELECT drop_reason, min(metric_order) AS label FROM ({build_expected_sql("reason_metrics")})
        WHERE drop_reason <> '' GROUP BY ALL HAVING count(*) = 1
    ) USING (drop_reason) WHERE error"""


def scalar(data_dir, sql, result):
    return run_sql(data_dir, sql, result=result.toArrow())[0][0].as_py()


def change_later_rows(flows_df, column, value):
    is_holdout = F.col("bucket_ts") >= epoch_to_timestamp(DEFAULT_CUTOFF)
    return flows_df.withColumn(
        column, F.when(is_holdout, value).otherwise(F.col(column))
    )


def test_predicts_probability_for_every_holdout_route(spark, data_dir):
    result = failure_probability_model(spark, data_dir).toArrow()
    expected_sql = """
        SELECT customer_id, region_code, modules,
            sum(flows)::BIGINT AS total_flows, sum(if(error, flows, 0))::BIGINT AS failed_flows
        FROM flow_agg WHERE flows > 0 AND bucket_ts >= '2024-01-24' GROUP BY ALL"""
    assert_same_rows(
        result.drop_columns("probability"), run_sql(data_dir, expected_sql)
    )
    assert all(0 < probability < 1 for probability in result["probability"].to_pylist())


def test_failure_model_beats_base_rate_log_loss(spark, sample_dir):
    loss_ratio_sql = """
        SELECT sum(failed_flows * ln(probability)
                + (total_flows - failed_flows) * ln(1 - probability))
            / sum(failed_flows * ln(overall) + (total_flows - failed_flows) * ln(1 - overall))
        FROM result, (
            SELECT sum(if(error, flows, 0)) / sum(flows) AS overall
            FROM flow_agg WHERE flows > 0 AND bucket_ts < '2024-01-24')"""
    assert (
        scalar(sample_dir, loss_ratio_sql, failure_probability_model(spark, sample_dir))
        <= 0.9
    )


def test_holdout_labels_do_not_leak_into_probabilities(spark, awkward_dir):
    flows_df = Tables(spark, awkward_dir).flows()
    variants = flows_df, change_later_rows(flows_df, "error", True)
    assert_same_rows(
        *(
            predict_failures(df, DEFAULT_CUTOFF).drop("failed_flows").toArrow()
            for df in variants
        )
    )


def test_predicts_cause_for_every_unknown_or_holdout_route(spark, data_dir):
    result = unknown_cause_classifier(spark, data_dir).toArrow()
    expected_sql = f"""
        SELECT customer_id, modules, region_code, count(label) AS test_rows,
            sum(if(drop_reason = '', flows, 0))::BIGINT AS unknown_flows
        FROM ({LABELLED_FAILURES_SQL}) WHERE drop_reason = '' OR (label IS NOT NULL AND NOT past)
        GROUP BY ALL"""
    assert_same_rows(
        result.drop_columns("predicted_metric"), run_sql(data_dir, expected_sql)
    )
    assert set(result["predicted_metric"].to_pylist()) <= {1, 2, 5, 6, 7}


def test_cause_classifier_beats_majority_class_baseline(spark, sample_dir):
    accuracy_gain_sql = f"""
        WITH failures AS (SELECT * FROM ({LABELLED_FAILURES_SQL}) WHERE label IS NOT NULL)
        SELECT avg((label = predicted_metric)::INT)
            - avg((label = (SELECT mode(label) FROM failures WHERE past))::INT)
        FROM failures AS f JOIN result AS r ON f.customer_id = r.customer_id
            AND f.modules IS NOT DISTINCT FROM r.modules
            AND f.region_code IS NOT DISTINCT FROM r.region_code
        WHERE NOT past"""
    assert (
        scalar(
            sample_dir, accuracy_gain_sql, unknown_cause_classifier(spark, sample_dir)
        )
        >= 0.2
    )


def test_holdout_rows_do_not_leak_into_suggested_causes(spark):
    reasons_df = create_df(
        spark, "drop_reasons", [("O", "Origin Issues"), ("P", "Valid Policy Drops")]
    )
    flows = [Flow(at(), error=True, drop_reason="O")] * 3 + [
        Flow(at(days=1), error=True, drop_reason="P")
    ] * 50
    result = suggest_causes(
        create_df(spark, "flow_agg", flows), reasons_df, cutoff=epoch_seconds_at(days=1)
    )
    assert collect_rows(result.select("test_rows", "predicted_metric")) == [(50, 6)]


def test_profile_shares_match_sql(spark, data_dir):
    def build_predicate(rule):
        if rule.category_text is None:
            return "drop_reason = ''"
        category_filter = f"category ILIKE '%{rule.category_text}%'"
        return f"drop_reason IN (SELECT drop_reason FROM drop_reasons WHERE {category_filter})"

    share_exprs = [
        f"sum(if({build_predicate(rule)}, flows, 0)) / sum(flows) AS {name}"
        for name, rule in SHARE_RULES.items()
    ]
    expected_sql = f"""
        SELECT customer_id, {", ".join(share_exprs)}
        FROM flow_agg WHERE error AND flows > 0 GROUP BY customer_id"""
    result = customer_failure_profiles(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns("profile"), run_sql(data_dir, expected_sql))


def test_profiles_form_compact_clusters(spark, sample_dir):
    result = customer_failure_profiles(spark, sample_dir).toPandas()
    points = result[list(SHARE_RULES)].to_numpy()
    profiles = result.profile.to_numpy()
    assert set(profiles) == set(range(6))
    centroids = np.array(
        [points[profiles == profile].mean(axis=0) for profile in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == profiles).mean() >= 0.95
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[profiles]) ** 2).sum() <= total_sum_of_squares / 2


KNOWN_VOLUMES_SQL = """
    SELECT region_code::BIGINT AS region_id, date_trunc('hour', bucket_ts) AS hour_ts,
        sum(flows)::BIGINT AS volume
    FROM flow_agg WHERE region_code IN (SELECT region_id::VARCHAR FROM regions) GROUP BY ALL"""


def test_forecasts_one_week_for_every_region_with_history(spark, data_dir):
    expected_sql = f"""
        WITH volumes AS ({KNOWN_VOLUMES_SQL}), grid AS (
            SELECT DISTINCT region_id, TIMESTAMPTZ '2024-01-24' + to_hours(n) AS hour_ts
            FROM volumes, range(168) AS hours(n) WHERE volumes.hour_ts < '2024-01-24')
        SELECT region_id, hour_ts, coalesce(volume, 0) AS actual_flows
        FROM grid LEFT JOIN volumes USING (region_id, hour_ts)"""
    result = region_volume_forecast(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("forecast_flows"), run_sql(data_dir, expected_sql)
    )
    assert all(
        0 <= forecast < np.inf for forecast in result["forecast_flows"].to_pylist()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    rmse_ratio_sql = f"""
        SELECT sqrt(sum((forecast_flows - actual_flows) ** 2)
            / sum((coalesce(volume, 0) - actual_flows) ** 2))
        FROM result AS r LEFT JOIN ({KNOWN_VOLUMES_SQL}) AS v
            ON v.region_id = r.region_id AND v.hour_ts = r.hour_ts - INTERVAL 168 HOUR"""
    assert (
        scalar(sample_dir, rmse_ratio_sql, region_volume_forecast(spark, sample_dir))
        <= 0.85
    )


def test_holdout_rows_do_not_leak_into_forecast(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    variants = tables.flows(), change_later_rows(tables.flows(), "flows", 10**6)
    forecasts = (
        forecast_volume(df, tables.regions(), DEFAULT_CUTOFF) for df in variants
    )
    assert_same_rows(
        *(forecast.drop("actual_flows").toArrow() for forecast in forecasts)
    )


def test_holdout_rows_do_not_leak_into_hyperparameter_tuning(spark, sample_dir):
    tables = Tables(spark, sample_dir)

    def tune_params(flows_df):
        failures_df = label_failures(flows_df, tables.drop_reasons())
        return (
            fit_failure_model(flows_df, DEFAULT_CUTOFF).prior_rows,
            fit_cause_model(failures_df, DEFAULT_CUTOFF).prior_rows,
            select_best_method(
                hourly_volumes(flows_df, tables.regions()), DEFAULT_CUTOFF // 3_600
            ),
        )

    perturbed_df = change_later_rows(
        change_later_rows(tables.flows(), "error", True), "flows", 10**6
    )
    assert tune_params(
        change_later_rows(perturbed_df, "customer_id", 4217)
    ) == tune_params(tables.flows())


def test_smoothing_is_weak_for_stable_labels_and_strong_for_flipped_labels(spark):
    def fit_prior_rows(flip_labels):
        history = [
            Flow(at(), customer, error=customer % 2 == 0) for customer in range(20)
        ]
        last_week = [
            row._replace(bucket_ts=at(days=8), error=row.error != flip_labels)
            for row in history
        ]
        flows_df = create_df(spark, "flow_agg", history + last_week)
        return fit_failure_model(flows_df, epoch_seconds_at(days=10)).prior_rows

    assert (
        fit_prior_rows(flip_labels=False) < 1 < 100 < fit_prior_rows(flip_labels=True)
    )


def test_backtest_detects_hour_of_week_seasonality(spark):
    flows = [
        Flow(at(hours=hour), flows=900 if hour % 168 == 30 else 100)
        for hour in range(504)
    ]
    regions_df = create_df(spark, "regions", [(1, "One", "North")])
    volumes_df = hourly_volumes(create_df(spark, "flow_agg", flows), regions_df)
    assert (
        select_best_method(volumes_df, epoch_seconds_at(hours=504) // 3_600).form
        == "hour of week"
    )


def test_isolated_old_row_does_not_bias_forecast(spark):
    flows = [Flow(at(hours=hour), flows=100) for hour in range(168)] + [
        Flow(at(days=-900))
    ]
    regions_df = create_df(spark, "regions", [(1, "One", "North")])
    result = forecast_volume(
        create_df(spark, "flow_agg", flows), regions_df, epoch_seconds_at(days=7)
    )
    assert [row.forecast_flows for row in result.collect()] == pytest.approx(
        [100] * 168
    )


def test_forecast_requires_hour_aligned_cutoff(spark, empty_dir):
    with pytest.raises(ArgumentError):
        region_volume_forecast(spark, empty_dir, cutoff=epoch_seconds_at(minutes=15))


def test_every_uncategorised_reason_gets_one_suggestion(spark, data_dir):
    expected_sql = """
        SELECT drop_reason, sum(flows)::BIGINT AS failed_flows
        FROM flow_agg
        ANTI JOIN (SELECT * FROM drop_reasons WHERE trim(category) <> '') USING (drop_reason)
        WHERE error AND flows > 0 AND drop_reason <> '' GROUP BY ALL"""
    result = drop_reason_category_suggestions(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(["drop_reason", "failed_flows"]), run_sql(data_dir, expected_sql)
    )
    assert all(result["family"].to_pylist()) and all(
        result["suggested_category"].to_pylist()
    )


def test_recovers_categories_held_out_from_lookup(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    categories = {rule.category_text for rule in category_rules()}
    ground_truth = sorted(
        row
        for row in collect_rows(tables.drop_reasons())
        if row[0] and row[1] in categories
    )
    holdout_reasons = {reason for reason, _ in ground_truth[::3]}
    lookup_df = tables.drop_reasons().where(~F.col("drop_reason").isin(holdout_reasons))
    suggestions_df = suggest_categories(tables.flows(), lookup_df).where(
        F.col("drop_reason").isin(holdout_reasons)
    )
    is_correct = [
        row in ground_truth
        for row in collect_rows(
            suggestions_df.select("drop_reason", "suggested_category")
        )
    ]
    assert len(is_correct) >= 10 and np.mean(is_correct) >= 0.8


def test_families_group_reasons_by_text_and_module(spark):
    module_by_reason = {
        "CERT_EXPIRED": "auth",
        "CERT_MISSING": "auth",
        "cert-expired ": "dns",
    }
    module_by_reason |= {
        "CERT_REVOKED": "auth",
        "DISK_FULL 17": "cache",
        "disk slow": "cache",
        "DISK_LOST": "dns",
    }
    flows = [
        Flow(error=True, drop_reason=reason, modules=f"proxy,{module}")
        for reason, module in module_by_reason.items()
    ]
    lookup = [
        ("CERT_EXPIRED", "Certificates"),
        ("CERT_MISSING", "Certificates"),
        ("DISK_LOST", " "),
    ]
    result = suggest_categories(
        create_df(spark, "flow_agg", flows * 100),
        create_df(spark, "drop_reasons", lookup),
    )
    suggestions_df = result.select(
        "drop_reason", "suggested_category", "is_new_category"
    )
    assert sorted(collect_rows(suggestions_df)) == [
        ("CERT_REVOKED", "Certificates", False),
        ("DISK_FULL 17", "New: disk / in cache", True),
        ("DISK_LOST", "New: disk / in dns", True),
        ("cert-expired ", "Certificates", False),
        ("disk slow", "New: disk / in cache", True),
    ]
