"""Queries that apply the operators with production settings to the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.decontamination import find_leaks
from flowlens.llm.html_extraction import extract_main_text
from flowlens.llm.language_id import identify_languages, train_language_model
from flowlens.llm.markov import generate_labelled_tokens, train_randomness_model
from flowlens.llm.mixing import mix_sources, tempered_weights
from flowlens.llm.neighbours import find_nearest_neighbours
from flowlens.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, find_secrets
from flowlens.llm.simhash import find_near_duplicate_groups
from flowlens.llm.token_counts import count_tokens
from flowlens.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)

MIXING_TEMPERATURE = 2.0
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for the 80% training split, excluding the evaluation holdout."""
    return read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())


def mixed_documents(
    spark: SparkSession,
    data_dir: str,
    temperature: float = MIXING_TEMPERATURE,
    seed: int = 0,
) -> DataFrame:
    """Build one shuffled epoch, weighting each source by its temperature-scaled document count."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, tempered_weights(docs, temperature), seed=seed)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document as counts and ``kind:start:end`` lists, without their values.

    ``base_sha256`` hashes only the list of regex match spans, so it is independent of the model.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = find_secrets(docs, train_randomness_model(generate_labelled_tokens(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return scanned.select(
        "doc_id",
        *map(count_secrets, PATTERN_KINDS),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Search all embeddings for the ``k`` nearest to each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and best-match metrics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    best_match = F.get("leaks", 0)
    metric_fields = ("score", "question_overlap", "answer_overlap")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        *(
            F.coalesce(best_match[name], F.lit(0.0)).alias(name)
            for name in metric_fields
        ),
        best_match["item_id"].alias("item_id"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, toxicity_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _id_checksum() % 4 == 2
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count bytes and tokens per document. The default model is loaded from ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), model_file).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _id_checksum() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))


def _is_toxicity_holdout() -> Column:
    return _id_checksum() % 5 == 0
