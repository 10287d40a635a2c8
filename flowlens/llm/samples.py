"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.columns import hash_uniform


def bounded_sample(
    df: DataFrame, limit: int, key: Column | str = "doc_id"
) -> DataFrame:
    """Return up to ``limit`` rows with the lowest key hashes, or all rows if within the limit.

    Only the key is read to compute the cutoff, and the sampled rows are not shuffled. Rows that
    share a key are included or excluded together.
    """
    key_hash = hash_uniform(key, F.lit("sample"))
    row_count = df.count()
    if row_count <= limit:
        return df
    upper_bound = min(1.0, (2 * limit + 100) / row_count)
    hashes = (
        df.select(key_hash.alias("draw"))
        .filter(F.col("draw") < upper_bound)
        .orderBy("draw")
    )
    hash_count, max_hash = (
        hashes.limit(limit + 1).agg(F.count("*"), F.max("draw")).first()
    )
    return df.filter(key_hash < (max_hash if hash_count > limit else upper_bound))
