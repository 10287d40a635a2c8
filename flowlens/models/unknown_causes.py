"""Cause prediction for failures that have no drop reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import DEFAULT_CUTOFF, Epoch, parse_epoch
from flowlens.functions.flows import flows_if, is_failed, is_unknown_reason
from flowlens.functions.times import epoch_to_timestamp
from flowlens.models.naive_bayes import NaiveBayes
from flowlens.operators.metrics import category_rules, reason_metrics
from flowlens.sources.tables import Tables


def label_failures(flows: DataFrame, drop_reasons: DataFrame) -> DataFrame:
    """Return failed rows, with ``label`` set if the reason matches exactly one category metric."""
    labels = (
        reason_metrics(drop_reasons.filter(~is_unknown_reason()))
        .groupBy("drop_reason")
        .agg(F.when(F.count("*") == 1, F.min("metric_order")).alias("label"))
    )
    return flows.filter(is_failed()).join(labels, "drop_reason", "left")


def fit_cause_model(failures: DataFrame, cutoff: int) -> NaiveBayes:
    """Tune and fit the cause classifier on ``label_failures`` rows from before the cutoff."""
    label = F.col("label")
    class_indicators = {
        rule.flows_column: (label == rule.order).cast("int")
        for rule in category_rules()
    }
    return NaiveBayes.fit(failures.filter(label.isNotNull()), class_indicators, cutoff)


def suggest_causes(flows: DataFrame, drop_reasons: DataFrame, cutoff: int) -> DataFrame:
    """Predict the most likely metric for each customer, module list and region.

    Only combinations with unknown-reason failures or test rows are scored. The model is trained on
    labelled rows before the cutoff. Later ones are held out and counted as ``test_rows``, so they
    can be used to measure prediction accuracy.
    """
    failures = label_failures(flows, drop_reasons)
    is_labelled = F.col("label").isNotNull()
    is_before_cutoff = F.col("bucket_ts") < epoch_to_timestamp(cutoff)
    rules = category_rules()
    model = fit_cause_model(failures, cutoff)
    is_test = is_labelled & ~is_before_cutoff
    feature_groups = (
        failures.filter(is_test | is_unknown_reason())
        .groupBy("customer_id", "modules", "region_code")
        .agg(
            F.count_if(is_test).alias("test_rows"),
            F.sum(flows_if(is_unknown_reason())).alias("unknown_flows"),
        )
    )
    candidates = [
        F.struct(
            (-F.col("chances")[rule.flows_column]).alias("sort_key"),
            F.lit(rule.order).alias("metric_order"),
        )
        for rule in rules
    ]
    predicted_metric = F.least(*candidates)["metric_order"].alias("predicted_metric")
    return model.predict(feature_groups).select(
        *feature_groups.columns, predicted_metric
    )


def unknown_cause_classifier(
    spark: SparkSession, data_dir: str, *, cutoff: Epoch = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on categorised failures to predict the cause of failures with no drop reason."""
    cutoff = parse_epoch(cutoff)
    tables = Tables(spark, data_dir)
    return suggest_causes(tables.flows(), tables.drop_reasons(), cutoff)
