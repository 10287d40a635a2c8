"""Clusters customers by their distribution of failure causes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import flows_if, has_failures
from flowlens.operators import metrics
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

NUM_PROFILES = 6

_NUM_INITS = 4

SHARE_RULES = {
    "config_share": metrics.CUSTOMER_CONFIG,
    "known_share": metrics.KNOWN,
    "unknown_share": metrics.UNKNOWN,
    "client_share": metrics.CLIENT_APP,
    "origin_share": metrics.ORIGIN,
    "policy_share": metrics.POLICY,
}


def compute_cause_shares(flows: DataFrame, drop_reasons: DataFrame) -> DataFrame:
    """Compute each cause's share of failures, from 0 to 1, for every customer with failures."""
    share_aggs = [
        (F.sum(flows_if(rule.applies())) / F.sum("flows")).alias(name)
        for name, rule in SHARE_RULES.items()
    ]
    failures_df = metrics.match_flows(flows.filter(has_failures()), drop_reasons)
    return failures_df.groupBy("customer_id").agg(*share_aggs)


def assign_profiles(
    shares: DataFrame, num_profiles: int = NUM_PROFILES, seed: int = 0
) -> DataFrame:
    """Add a ``profile`` column with each customer's k-means cluster, based on unscaled shares.

    A single initialization often converges to a poor local optimum, so several are fitted in
    parallel and the model with the lowest training cost is used.
    """
    features_df = checkpoint(shares).withColumn(
        "features", array_to_vector(F.array(*SHARE_RULES))
    )
    if features_df.isEmpty():
        return features_df.select(*shares.columns, F.lit(0).alias("profile"))

    @inheritable_thread_target(shares.sparkSession)
    def fit(offset: int) -> KMeansModel:
        return KMeans(k=num_profiles, seed=seed + offset, predictionCol="profile").fit(
            features_df
        )

    with ThreadPoolExecutor(_NUM_INITS) as pool:
        best_model = min(
            pool.map(fit, range(_NUM_INITS)), key=lambda m: m.summary.trainingCost
        )
    return best_model.transform(features_df).drop("features")


def customer_failure_profiles(
    spark: SparkSession, data_dir: str, *, profiles: int = NUM_PROFILES, seed: int = 0
) -> DataFrame:
    """Cluster customers by failure cause distribution, so similar ones can share a remediation."""
    tables = Tables(spark, data_dir)
    return assign_profiles(
        compute_cause_shares(tables.flows(), tables.drop_reasons()), profiles, seed
    )
