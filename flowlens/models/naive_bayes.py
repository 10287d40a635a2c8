"""Naive Bayes over a flow's customer, region and set of modules.

Spark ML would hold a weight for every customer in one vector on one machine. Here the model is a
table with one row per feature value: fitting is a single aggregation, and prediction is a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions import ColumnOrName
from flowlens.functions.flows import module_names, sum_columns
from flowlens.functions.times import DAY, epoch_to_timestamp
from flowlens.operators.joins import broadcast_if_small
from flowlens.operators.subjects import aggregate_by_subject
from flowlens.session import checkpoint

FEATURES = ["customer_id", "region_code", "modules"]

# Candidate smoothing strengths, as pseudocounts of average-weight rows. Smoothing shrinks each
# feature value's class distribution towards the priors, so rare values have little influence.
PRIOR_ROW_OPTIONS = tuple(4.0**power for power in range(-1, 6))
VALIDATION_DAYS = 7


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes model holding class priors and weighted class counts per feature value."""

    priors: Mapping[str, float]
    evidence: DataFrame
    row_weight: float
    prior_rows: float = 1.0

    @classmethod
    def fit(
        cls, df: DataFrame, class_weights: Mapping[str, Column], cutoff: int
    ) -> NaiveBayes:
        """Fit on the flow rows before the cutoff, given a row weight expression for each class.

        The smoothing strength is chosen to minimize log loss on the last week before the cutoff,
        using a model trained on the earlier data. Rows at or after the cutoff are never read.
        """
        is_validation = F.col("bucket_ts") >= epoch_to_timestamp(
            cutoff - VALIDATION_DAYS * DAY
        )
        weight_aggs = [
            F.sum(weight).alias(label) for label, weight in class_weights.items()
        ]
        grouped_df = checkpoint(
            df.filter(F.col("bucket_ts") < epoch_to_timestamp(cutoff))
            .groupBy(*FEATURES, is_validation.alias("validates"))
            .agg(F.count("*").alias("rows"), *weight_aggs)
        )
        tuning_model = cls._count(
            grouped_df.filter("NOT validates"), list(class_weights)
        )
        prior_rows = tuning_model._best_prior_rows(grouped_df.filter("validates"))
        return replace(
            cls._count(grouped_df, list(class_weights)), prior_rows=prior_rows
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, a struct of class probabilities. Unseen feature values are ignored."""
        return self._with_chances(df, F.lit(self.prior_rows)).select(
            *df.columns, "chances"
        )

    @classmethod
    def _count(cls, train_df: DataFrame, classes: Sequence[str]) -> NaiveBayes:
        subject_columns = {name: name for name in FEATURES}
        subject = F.col("subject")
        value = F.when(
            F.col("kind") == "modules", _normalize_modules(subject)
        ).otherwise(subject)
        counts_df = checkpoint(
            aggregate_by_subject(
                train_df, subject_columns, sum_columns("rows", *classes)
            )
            .groupBy(F.col("kind").alias("feature"), value.alias("value"))
            .agg(*sum_columns("rows", *classes))
        )
        first_feature_df = counts_df.filter(F.col("feature") == FEATURES[0])
        totals = first_feature_df.agg(*sum_columns("rows", *classes)).fillna(0).first()

        # Apply add-one (Laplace) smoothing so that no class has a zero prior.
        total_weight = sum(totals[label] + 1 for label in classes)
        priors = {label: (totals[label] + 1) / total_weight for label in classes}
        evidence_df = counts_df.select(
            "feature", "value", F.struct(*classes).alias("seen")
        )
        return cls(priors, evidence_df, total_weight / max(totals["rows"], 1))

    def _best_prior_rows(self, validation_df: DataFrame) -> float:
        """Return the smoothing strength with the lowest log loss, choosing the weakest on ties."""
        log_loss = -sum(
            F.col(label) * F.log(F.col("chances")[label]) for label in self.priors
        )
        scored_df = self._with_chances(
            validation_df, F.explode(F.lit(list(PRIOR_ROW_OPTIONS)))
        )
        losses = dict(
            scored_df.groupBy("prior_rows").agg(F.sum(log_loss).cast("float")).collect()
        )
        return min(PRIOR_ROW_OPTIONS, key=lambda option: losses.get(option, 0))

    def _with_chances(self, df: DataFrame, prior_rows: Column) -> DataFrame:
        for feature in FEATURES:
            join_key = (
                _normalize_modules(feature)
                if feature == "modules"
                else F.col(feature).cast("string")
            )
            feature_df = self.evidence.filter(F.col("feature") == feature)
            lookup_df = broadcast_if_small(
                feature_df.select("value", F.col("seen").alias(f"{feature}_seen"))
            )
            df = df.withColumn("value", join_key).join(lookup_df, "value", "left")
        pseudocount = F.col("prior_rows") * self.row_weight

        def compute_lift(counts: Column, label: str) -> Column:
            total = sum(counts[class_label] for class_label in self.priors)
            smoothed = (counts[label] / self.priors[label] + pseudocount) / (
                total + pseudocount
            )
            return F.coalesce(smoothed, F.lit(1.0))

        def compute_score(label: str) -> Column:
            lifts = (
                compute_lift(F.col(f"{feature}_seen"), label) for feature in FEATURES
            )
            return (reduce(mul, lifts) * self.priors[label]).alias(label)

        total_score = sum(F.col("odds")[label] for label in self.priors)
        probabilities = [
            (F.col("odds")[label] / total_score).alias(label) for label in self.priors
        ]
        return (
            df.withColumn("prior_rows", prior_rows)
            .withColumn("odds", F.struct(*map(compute_score, self.priors)))
            .withColumn("chances", F.struct(*probabilities))
        )


def _normalize_modules(modules: ColumnOrName) -> Column:
    """Normalize a module list so that case, order and duplicates don't change its feature value."""
    return F.array_join(module_names(modules), ",")
