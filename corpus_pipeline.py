"""Builds a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with
the ``labels`` and ``benchmark`` tables. Each stage's output is written as Parquet and read by the
next, so losing an executor only requires recomputing tasks of the current stage.

All stages process text without truncation, preserve extra columns and return empty output for
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.columns import pack_row
from flowlens.llm.decontamination import drop_contaminated
from flowlens.llm.markov import generate_labelled_tokens, train_randomness_model
from flowlens.llm.mixing import mix_sources, tempered_weights
from flowlens.llm.queries import (
    MIXING_TEMPERATURE,
    read_table,
    toxicity_training_labels,
)
from flowlens.llm.secret_scan import find_secrets, redact_secrets
from flowlens.llm.simhash import drop_near_duplicates
from flowlens.llm.toxicity import drop_toxic, train_toxicity_model
from flowlens.session import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop all documents scored as toxic.

    Null text is scored as empty, and duplicate rows are kept or dropped together. If there are no
    labels, no rows are dropped.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, toxicity_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null and blank texts count as duplicates of each other. Identical rows are deduplicated, and
    null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop benchmark-contaminated documents. Null texts, empty texts and duplicates are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and recompute ``n_chars``. No documents are dropped.

    Rows without secrets, including those with null or empty text, are returned unchanged.
    """
    model = train_randomness_model(generate_labelled_tokens(docs))
    redacted = redact_secrets(find_secrets(docs.select(pack_row(), "text"), model))
    length = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updates = {"text": F.col("text"), "n_chars": length}
    return redacted.select(
        [updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns]
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by upsampling and downsampling documents, then shuffle the result.

    Null is treated as its own source, and each duplicate row gets its own copies. The four columns
    added by ``mix_sources`` overwrite existing columns with the same names.
    """
    return mix_sources(docs, tempered_weights(docs, MIXING_TEMPERATURE))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage writes to its own subdirectory of ``output_dir`` and fails if it already exists.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs
