"""Category suggestions for uncategorised drop reasons.

Reasons that differ only in case, punctuation or numbers share the same normalised text (the
``spelling`` column) and are scored together. Each normalised reason is compared with each category,
never with other reasons, using two scores:

* text similarity (``wording_score``): how specific its words are to that category's reasons;
* module similarity (``behaviour_score``): how closely the gateway modules overrepresented in its
  failures match the category's.

A category is suggested if both scores meet the threshold, or if the normalised reason is already in
the lookup. Reasons with the same first word and suggestion form a family. The rest are grouped by
first word and most overrepresented module, and each such family is suggested as a new category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.flows import (
    contains_ignoring_case,
    has_failures,
    module_names,
    sum_columns,
)
from flowlens.functions.text import is_non_empty
from flowlens.operators.metrics import category_rules
from flowlens.operators.ranking import best_by, top_rows_per_group
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

MIN_SCORE = 0.5

# A normalised reason with fewer rows than this is scored on text similarity alone.
_MIN_BEHAVIOUR_ROWS = 30

# A module is overrepresented if its share of a normalised reason's rows exceeds its share of all
# failed rows by more than this many standard errors. It is used in a new family's name only if
# the remaining lift is at least _SIGNATURE_LIFT.
_NOISE_STANDARD_ERRORS = 2.0
_SIGNATURE_LIFT = 0.25


def suggest_categories(
    flows: DataFrame, drop_reasons: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the family and suggested category for each uncategorised reason with failures.

    Both similarity scores range from 0 to 1 and refer to the closest existing category.
    """
    failure_counts = checkpoint(
        flows.filter(has_failures() & is_non_empty("drop_reason"))
        .groupBy("drop_reason", "modules")
        .agg(F.count("*").alias("rows"), F.sum("flows").alias("failed_flows"))
        .withColumns({"spelling": _normalize_reason(), "modules": module_names()})
    )
    reason_counts = failure_counts.groupBy("spelling").agg(*sum_columns("rows"))
    labelled_reasons = _categorised_reasons(drop_reasons)
    module_lifts = checkpoint(_overrepresented_modules(failure_counts, reason_counts))
    signatures = (
        module_lifts.filter(F.col("lift") >= _SIGNATURE_LIFT)
        .groupBy("spelling")
        .agg(F.concat(F.lit("in "), best_by("module", "lift")).alias("signature"))
    )

    matched_category = F.when(F.col("score") >= min_score, F.col("category"))
    first_word = F.when(is_non_empty("spelling"), F.substring_index("spelling", " ", 1))
    family = F.concat_ws(
        " / ",
        first_word.otherwise("no words"),
        F.coalesce(matched_category, "signature"),
    )
    return (
        failure_counts.join(labelled_reasons, "drop_reason", "left_anti")
        .groupBy("drop_reason", "spelling")
        .agg(*sum_columns("failed_flows"))
        .join(
            _closest_categories(reason_counts, module_lifts, labelled_reasons),
            "spelling",
            "left",
        )
        .join(signatures, "spelling", "left")
        .select(
            "drop_reason",
            family.alias("family"),
            F.coalesce(matched_category, F.concat(F.lit("New: "), family)).alias(
                "suggested_category"
            ),
            matched_category.isNull().alias("is_new_category"),
            "failed_flows",
            "wording_score",
            "behaviour_score",
        )
    )


def _normalize_reason() -> Column:
    """Lowercase the reason, replace each run of non-letters with a single space, and trim."""
    return F.trim(F.regexp_replace(F.lower("drop_reason"), r"\P{L}+", " "))


def _categorised_reasons(drop_reasons: DataFrame) -> DataFrame:
    """Return categorised lookup reasons, mapping categories that match a rule to its phrase."""
    canonical_categories = [
        F.when(
            contains_ignoring_case("category", rule.category_text), rule.category_text
        )
        for rule in category_rules()
    ]
    category = F.coalesce(*canonical_categories, F.trim("category")).alias("category")
    return (
        drop_reasons.filter(
            is_non_empty("drop_reason") & is_non_empty(F.trim("category"))
        )
        .select("drop_reason", _normalize_reason().alias("spelling"), category)
        .distinct()
    )


def _closest_categories(
    reason_counts: DataFrame, module_lifts: DataFrame, labelled_reasons: DataFrame
) -> DataFrame:
    """Return the highest-scoring category for each normalised reason.

    ``score`` is the lower of the two similarity scores, or 1 if the pair is already in the lookup.
    """
    module_score = F.coalesce("behaviour_score", F.lit(0.0))
    score = F.when(F.col("listed"), 1.0).otherwise(
        F.least("wording_score", "behaviour_score")
    )
    known_pairs = labelled_reasons.groupBy("spelling", "category").agg(
        F.lit(True).alias("listed")
    )
    scores = (
        _text_similarity_scores(reason_counts, labelled_reasons)
        .join(
            _module_similarity_scores(module_lifts, labelled_reasons),
            ["spelling", "category"],
            "left",
        )
        .join(known_pairs, ["spelling", "category"], "left")
        .withColumn(
            "behaviour_score",
            F.when(F.col("rows") >= _MIN_BEHAVIOUR_ROWS, module_score),
        )
        .withColumn("score", score)
    )
    sort_keys = [-F.col("score"), -F.col("wording_score"), "category"]
    return top_rows_per_group(scores, ["spelling"], sort_keys, 1, "rank")


def _text_similarity_scores(
    reason_counts: DataFrame, labelled_reasons: DataFrame
) -> DataFrame:
    """Score each category by the mean of P(category | word) over a reason's known words.

    Probabilities are estimated from the labelled reasons and smoothed by adding 1 to the
    denominator, so a word seen only once scores 0.5.
    """
    word = F.explode(F.array_distinct(F.array_remove(F.split("spelling", " "), "")))
    word_scores = (
        labelled_reasons.withColumn("word", word)
        .groupBy("word", "category")
        .count()
        .withColumn(
            "vote",
            F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1),
        )
    )
    return (
        reason_counts.withColumn("word", word)
        .join(word_scores, "word")
        .withColumn(
            "known_words",
            F.size(F.collect_set("word").over(Window.partitionBy("spelling"))),
        )
        .groupBy("spelling", "rows", "category")
        .agg(F.sum(F.col("vote") / F.col("known_words")).alias("wording_score"))
    )


def _overrepresented_modules(
    failure_counts: DataFrame, reason_counts: DataFrame
) -> DataFrame:
    """Return each normalised reason's significantly overrepresented modules and their lift."""
    module_counts = (
        failure_counts.select("spelling", F.explode("modules").alias("module"), "rows")
        .groupBy("spelling", "module")
        .agg(F.sum("rows").alias("passes"))
    )
    total_rows = failure_counts.agg(F.sum("rows")).first()[0] or 1
    base_rates = module_counts.groupBy("module").agg(
        (F.sum("passes") / total_rows).alias("usual")
    )
    base_rate = F.col("usual")
    row_count = F.col("rows")
    lift = (
        F.col("passes") / row_count
        - base_rate
        - _NOISE_STANDARD_ERRORS * F.sqrt(base_rate * (1 - base_rate) / row_count)
    )
    return (
        module_counts.join(base_rates, "module")
        .join(reason_counts, "spelling")
        .select("spelling", "module", lift.alias("lift"))
        .filter(F.col("lift") > 0)
    )


def _module_similarity_scores(
    module_lifts: DataFrame, labelled_reasons: DataFrame
) -> DataFrame:
    """Compute the cosine similarity between the module lift vectors of reasons and categories."""

    def l2_normalize_lift(partition_col: str) -> Column:
        return F.col("lift") / F.sqrt(
            F.sum(F.col("lift") ** 2).over(Window.partitionBy(partition_col))
        )

    category_vectors = (
        module_lifts.join(labelled_reasons, "spelling")
        .groupBy("category", "module")
        .agg(*sum_columns("lift"))
        .select(
            "category", "module", l2_normalize_lift("category").alias("category_weight")
        )
    )
    return (
        module_lifts.withColumn("weight", l2_normalize_lift("spelling"))
        .join(category_vectors, "module")
        .groupBy("spelling", "category")
        .agg(F.sum(F.col("weight") * F.col("category_weight")).alias("behaviour_score"))
    )


def drop_reason_category_suggestions(
    spark: SparkSession, data_dir: str, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Group uncategorised reasons into families and suggest an existing or new category for each."""
    tables = Tables(spark, data_dir)
    return suggest_categories(tables.flows(), tables.drop_reasons(), min_score)
