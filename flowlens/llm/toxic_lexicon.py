"""Learns a lexicon of words and stems that indicate toxicity, in any language.

A term is a candidate if nearly all labelled documents that contain it are toxic. On its own, that
rule would also select every rare word in a long toxic text with a few near-duplicates. To prevent
this, each toxic document splits one unit of attribution (the ``blame`` column) evenly among its
candidates, and a term is kept only if its mean attribution meets a minimum threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.batches import map_texts
from flowlens.llm.words import split_words, add_prefix_and_suffix

# Sentinel fold id for the lexicon trained on all folds.
ALL_FOLDS = -1
# Minimum smoothed toxic document rates for the certain, likely and possible tiers.
TIER_THRESHOLDS = (0.9, 0.78, 0.6)

_STEM_LENGTHS = (4, 5)
_MIN_MEAN_ATTRIBUTION = 0.01
_LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (ending in ``*``), each with the toxic rate of documents containing it."""

    terms: pa.Array
    confidences: np.ndarray

    def confidence(self, words: pa.Array) -> np.ndarray:
        """Return the maximum confidence across each word and its stems, or 0 if none match."""
        stems = (
            add_prefix_and_suffix(pc.utf8_slice_codeunits(words, 0, n), "", "*")
            for n in _STEM_LENGTHS
        )
        indices = pc.index_in(pa.concat_arrays([words, *stems]), self.terms).fill_null(
            -1
        )
        scores = np.append(self.confidences, 0.0)[indices.to_numpy()]
        return scores.reshape(1 + len(_STEM_LENGTHS), len(words)).max(axis=0)


def normalize_leetspeak(words: pa.Array) -> pa.Array:
    """Replace leetspeak digits with letters, leaving purely numeric words unchanged."""
    normalized = words
    for digit, letter in _LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, digit, letter)
    return pc.if_else(pc.utf8_is_numeric(words), words, normalized)


def learn_lexicons(
    examples: DataFrame, num_folds: int, max_terms: int
) -> dict[int, Lexicon]:
    """Learn an out-of-fold lexicon for each fold, plus one from all folds keyed by ``ALL_FOLDS``.

    ``examples`` has distinct ``text`` with a ``label`` of 0 or 1 and a ``fold``. Each lexicon keeps
    the top ``max_terms`` terms by total attribution.
    """
    terms = _explode_document_terms(examples)
    attributions = (
        terms.filter("label = 1")
        .join(_find_candidate_terms(terms, num_folds), "term")
        .filter(F.col("fold") != F.col("left_out"))
        .withColumn(
            "blame", 1 / F.count("*").over(Window.partitionBy("document", "left_out"))
        )
    )
    rank_window = Window.partitionBy("left_out").orderBy(
        F.desc(F.round("blame", 6)), "term"
    )
    top_terms = (
        attributions.groupBy("left_out", "term", "confidence")
        .agg(F.sum("blame").alias("blame"), F.count("*").alias("documents"))
        .filter(
            F.round(F.col("blame") / F.col("documents"), 6) >= _MIN_MEAN_ATTRIBUTION
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_terms)
        .toArrow()
    )
    tables = {
        fold: top_terms.filter(pc.field("left_out") == fold)
        for fold in range(ALL_FOLDS, num_folds)
    }
    return {
        fold: Lexicon(table["term"].combine_chunks(), table["confidence"].to_numpy())
        for fold, table in tables.items()
    }


def _extract_normalized_words(texts: pa.StringArray) -> pa.ListArray:
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    normalized = normalize_leetspeak(encoded.dictionary).take(encoded.indices)
    return pa.ListArray.from_arrays(words.offsets, normalized)


def _explode_document_terms(examples: DataFrame) -> DataFrame:
    def extract_stems(length: int) -> Column:
        return F.transform(
            "words", lambda word: F.concat(F.substring(word, 1, length), F.lit("*"))
        )

    words = F.array_distinct(
        map_texts(_extract_normalized_words, "array<string>")
    ).alias("words")
    tokenized = examples.select(
        F.xxhash64("text").alias("document"), "fold", "label", words
    )
    terms = F.concat(
        "words", F.array_distinct(F.concat(*map(extract_stems, _STEM_LENGTHS)))
    )
    return tokenized.select("document", "fold", "label", F.explode(terms).alias("term"))


def _find_candidate_terms(terms: DataFrame, num_folds: int) -> DataFrame:
    """Return the terms that meet the lowest tier threshold for each held-out fold."""

    def score_out_of_fold(fold: int) -> Column:
        is_training = F.col("fold") != fold
        toxic_rate = F.count_if(is_training & (F.col("label") == 1)) / (
            F.count_if(is_training) + 1
        )
        return F.struct(F.lit(fold).alias("left_out"), toxic_rate.alias("confidence"))

    fold_scores = F.array(*map(score_out_of_fold, range(ALL_FOLDS, num_folds))).alias(
        "options"
    )
    candidates = F.filter(
        "options", lambda score: score["confidence"] >= min(TIER_THRESHOLDS)
    )
    return terms.groupBy("term").agg(fold_scores).select("term", F.inline(candidates))
