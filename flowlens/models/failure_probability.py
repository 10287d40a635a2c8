"""Estimates failure probabilities as a baseline for evaluating observed failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import DEFAULT_CUTOFF, Epoch, parse_epoch
from flowlens.functions.flows import flow_sum_aggs, flows_if, has_traffic, is_failed
from flowlens.functions.times import epoch_to_timestamp
from flowlens.models.naive_bayes import FEATURES, NaiveBayes
from flowlens.sources.tables import Tables

# Clip probabilities away from 0 and 1, since history cannot predict outages or recoveries.
_MIN_PROBABILITY = 1e-4


def fit_failure_model(flows: DataFrame, cutoff: int) -> NaiveBayes:
    """Tune and fit a failed/passed classifier on the flows before the cutoff."""
    class_weights = {"failed": flows_if(is_failed()), "passed": flows_if(~is_failed())}
    return NaiveBayes.fit(flows.filter(has_traffic()), class_weights, cutoff)


def predict_failures(flows: DataFrame, cutoff: int) -> DataFrame:
    """Return flow and failure counts with ``probability`` per customer, region and module list.

    The model is trained only on flows before the cutoff and scores those at or after it.
    """
    traffic_df = flows.filter(has_traffic())
    is_training = F.col("bucket_ts") < epoch_to_timestamp(cutoff)
    model = fit_failure_model(flows, cutoff)
    scoring_df = (
        traffic_df.filter(~is_training).groupBy(*FEATURES).agg(*flow_sum_aggs())
    )
    probability = F.least(
        F.greatest("chances.failed", F.lit(_MIN_PROBABILITY)),
        F.lit(1 - _MIN_PROBABILITY),
    )
    return model.predict(scoring_df).select(
        *scoring_df.columns, probability.alias("probability")
    )


def failure_probability_model(
    spark: SparkSession, data_dir: str, *, cutoff: Epoch = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate flow failure probabilities to compare actual failures with expected ones."""
    cutoff = parse_epoch(cutoff)
    return predict_failures(Tables(spark, data_dir).flows(), cutoff)
