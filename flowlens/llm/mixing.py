"""Mixes sources to target weights by Poisson resampling.

A source's repetition rate is its target size divided by its current size. Each document's copy
count is drawn independently from a Poisson distribution with that mean, so downsampling and
upsampling are the same operation. The only per-source aggregation is a sum.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.columns import let, pack_row, hash_uniform, unpack_row
from flowlens.operators.joins import join_strategy
from flowlens.session import checkpoint, create_literal_df

# Above this repetition rate, copies are repartitioned in chunks of this size to avoid skew.
_COPIES_PER_RUN = 64
_ADDED_COLUMNS = ("target_weight", "repetition_rate", "copy_number", "shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` has its target share in expectation.

    ``weights`` maps ``source`` to ``weight`` and need not be normalised. Shares are measured in
    documents, or by the ``size`` expression (e.g. a token count). The mix is ``epochs`` times as
    large as ``docs``. Returns one row per copy, globally sorted by ``shuffle_key``, with the
    columns of ``docs`` plus ``target_weight``, ``repetition_rate``, ``copy_number`` (1-based) and
    ``shuffle_key``. Existing columns with those names are overwritten.

    A null source is treated as a regular source. Sources with no weight or zero size are dropped,
    and the weights of missing sources are redistributed. Null and negative sizes count as zero.
    Sampling is determined by ``doc_id``, ``source`` and the full ``text`` (if present), so
    documents with null or duplicate ids are still sampled independently. Rows that match on all
    three get the same copy count and are not deduplicated. Empty input returns an empty DataFrame.
    """
    rates_df = repetition_rates(docs, weights, epochs=epochs, size=size)
    strategy = join_strategy(rates_df)
    doc_hash = F.xxhash64(
        "doc_id", "source", *(["text"] if "text" in docs.columns else [])
    )
    packed_df = docs.select(pack_row(), doc_hash.alias("identity"))
    uniform_sample = hash_uniform("identity", F.lit(seed))
    copy_count = let(
        uniform_sample, lambda u: poisson_quantile(u, F.col("repetition_rate"))
    )

    def sample_copy_counts(source_filter: Column) -> DataFrame:
        same_source = F.col("row.source").eqNullSafe(F.col("source"))
        joined_df = packed_df.join(
            rates_df.filter(source_filter).hint(strategy), same_source
        )
        return joined_df.withColumn("count", copy_count)

    is_high_rate = F.col("repetition_rate") > _COPIES_PER_RUN
    low_rate_df = sample_copy_counts(~is_high_rate).withColumns(
        {"first": F.lit(1), "last": F.col("count")}
    )
    high_rate_df = (
        sample_copy_counts(is_high_rate)
        .withColumn("first", _explode_range(F.lit(1), F.col("count"), _COPIES_PER_RUN))
        .withColumn("last", F.least("count", F.col("first") + (_COPIES_PER_RUN - 1)))
        .repartition(_get_shuffle_partitions(docs), "identity", "first")
    )
    ranges_df = low_rate_df.unionByName(high_rate_df)
    copies_df = ranges_df.withColumn(
        "copy_number", _explode_range(F.col("first"), F.col("last"))
    )
    return _shuffle(copies_df, seed).select(
        *unpack_row(docs, *_ADDED_COLUMNS), *_ADDED_COLUMNS
    )


def tempered_weights(
    docs: DataFrame, temperature: float, size: Column | None = None
) -> DataFrame:
    """Return source weights, from size-proportional (temperature 1) to uniform (infinity)."""
    sizes_df = _compute_source_sizes(docs, size)
    return sizes_df.select("source", F.pow("size", 1 / temperature).alias("weight"))


def repetition_rates(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the normalised ``target_weight`` and ``repetition_rate`` per weighted ``source``.

    Duplicate weights for a source are summed. A negative or infinite weight raises ValueError.
    """
    if not 0 < epochs < math.inf:
        raise ValueError("epochs must be positive")
    if isinstance(weights, Mapping):
        weights = create_literal_df(
            docs.sparkSession, "source string, weight double", weights.items()
        )
    sources_df = checkpoint(
        _compute_source_sizes(docs, size)
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("size"), F.sum("weight").cast("double").alias("weight")
        )
        .filter(F.col("size") > 0)
    )
    totals = sources_df.agg(F.sum("size"), F.sum("weight"), F.min("weight")).first()
    total_size, total_weight, min_weight = (value or 0.0 for value in totals)
    if min_weight < 0 or not math.isfinite(total_weight):
        raise ValueError("weights must be finite and not negative")
    target_weight = F.try_divide("weight", F.lit(total_weight))
    return sources_df.filter(F.col("weight") > 0).select(
        "source",
        target_weight.alias("target_weight"),
        (target_weight * epochs * total_size / F.col("size")).alias("repetition_rate"),
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    The PMF is computed by recurrence over nine standard deviations around the mean and then
    normalised. Starting from exp(-mean) instead would underflow for means above about 700.
    """
    half_width = 9 * F.sqrt(mean) + 12
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))
    counts = F.sequence(min_count, F.ceil(mean + half_width))

    def make_state(mass: Column, total: Column, quantile: Column) -> Column:
        return F.struct(
            mass.alias("mass"), total.alias("total"), quantile.alias("answer")
        )

    def update_state(acc: Column, count: Column) -> Column:
        total = acc["total"] + acc["mass"]
        quantile = F.when(total <= probability, count + 1).otherwise(acc["answer"])
        return make_state(acc["mass"] * mean / (count + 1), total, quantile)

    def accumulate_cdf(initial_mass: Column) -> Column:
        return F.aggregate(
            counts, make_state(initial_mass, F.lit(0.0), min_count), update_state
        )

    return accumulate_cdf(1 / accumulate_cdf(F.lit(1.0))["total"])["answer"]


def _compute_source_sizes(docs: DataFrame, size: Column | None) -> DataFrame:
    doc_size = (
        F.lit(1.0) if size is None else F.greatest(size.cast("double"), F.lit(0.0))
    )
    return docs.groupBy("source").agg(F.sum(doc_size).alias("size"))


def _explode_range(first: Column, last: Column, step: int = 1) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step))))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _shuffle(copies_df: DataFrame, seed: int) -> DataFrame:
    """Sort globally by a hash. It is uniform, so range partitioning needs no sampling pass."""
    num_partitions = _get_shuffle_partitions(copies_df)
    return (
        copies_df.withColumn(
            "shuffle_key", hash_uniform("identity", "copy_number", F.lit(seed))
        )
        .select("row", *_ADDED_COLUMNS)
        .repartitionById(
            num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )
