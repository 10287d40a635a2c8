"""Language identification using logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. Shards are trained in parallel, and
their FTRL states are averaged after each epoch (McDonald, Hall and Mann, "Distributed
Training Strategies for the Structured Perceptron", NAACL 2010). Texts never leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.batches import map_texts, broadcast_model, iter_slices
from flowlens.llm.columns import hash_uniform, sanitize_text
from flowlens.llm.ftrl import Ftrl, fit_temperature, softmax
from flowlens.llm.samples import bounded_sample
from flowlens.llm.words import code_points, split_words, add_prefix_and_suffix
from flowlens.session import cached, create_literal_df

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
# N-grams use feature hashing. A feature index and a slice's row index pack into one 32-bit key.
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Very long texts are processed in chunks to bound the size of the n-gram arrays.
_POINTS_PER_STEP = 1 << 20
_NUM_SHARDS = 8
_CALIBRATION_FRACTION = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with sparse weights, stored as (feature indices, values) per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: tuple[tuple[np.ndarray, np.ndarray], ...]
    temperature: float = 1.0

    def logits(self, texts: pa.StringArray) -> np.ndarray:
        """Return uncalibrated logits with one row per text and one column per language."""
        rows, features, values = _tf_idf(texts, self.idf)
        logits = np.empty((len(texts), len(self.languages)))
        for lang_index, (weight_indices, weight_values) in enumerate(self.weights):
            dense = np.zeros(_NUM_FEATURES, np.float32)
            dense[weight_indices] = weight_values
            logits[:, lang_index] = np.bincount(
                rows, values * dense.take(features), len(texts)
            )
        return logits

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's most likely language and its probability, breaking ties by name."""
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            probabilities = softmax(self.logits(texts)[has_letters] / self.temperature)
            names[has_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letters] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), scores], ["name", "score"]
        )


def train_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 20_000,
    max_languages: int = 256,
    epochs: int = 2,
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train on documents with a non-null ``lang`` and at least one letter in ``text``.

    Weights and temperature are fitted on at most ``max_examples`` untruncated texts, sampled evenly
    across languages. To bound the model size, more than ``max_languages`` labels raise ValueError.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled_df = labelled_df.select("doc_id", "lang", sanitize_text().alias("text"))
    lang_counts = sorted(labelled_df.groupBy("lang").count().take(max_languages + 1))
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not lang_counts:
        return LanguageModel((), np.zeros(0), ())
    idf = _inverse_document_frequencies(
        labelled_df, sum(count for _, count in lang_counts)
    )

    quota = max_examples / len(lang_counts)
    strata = [
        (name, label, quota / count) for label, (name, count) in enumerate(lang_counts)
    ]
    rates_df = create_literal_df(
        docs.sparkSession, "lang string, label int, rate double", strata
    )
    sampled_df = labelled_df.join(F.broadcast(rates_df), "lang").filter(
        hash_uniform("doc_id") < F.col("rate")
    )
    with cached(sampled_df):
        examples_df = bounded_sample(sampled_df, max_examples)
        is_calibration = hash_uniform("text") < _CALIBRATION_FRACTION
        state = np.zeros((2, _NUM_FEATURES, len(lang_counts)), np.float32)
        for epoch in range(epochs):
            _train_epoch(
                examples_df.filter(~is_calibration), idf, optimizer, state, epoch
            )
        weights = tuple(
            (np.flatnonzero(dense), dense[dense != 0])
            for dense in optimizer.weights(state).T
        )
        model = LanguageModel(tuple(name for name, _ in lang_counts), idf, weights)
        return replace(
            model,
            temperature=_calibrate_temperature(
                examples_df.filter(is_calibration), model
            ),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, predicted from ``text`` only.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had
    no training data. Texts are never truncated. All rows (including duplicates) and columns are
    preserved, but existing columns with the two output names are overwritten. Empty input returns
    an empty DataFrame.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    prediction = map_texts(
        lambda texts: model_bc.value.predict(texts), "name string, score double"
    )
    return docs.withColumns(
        {"lang_pred": prediction["name"], "lang_score": prediction["score"]}
    )


def _count_ngrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, feature, count) arrays for the n-grams of each text's space-joined words."""
    codepoints, lengths = code_points(
        add_prefix_and_suffix(pc.binary_join(split_words(texts), " "), " ", " ")
    )
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, lengths
    )
    offsets = range(0, max(len(codepoints), 1), _POINTS_PER_STEP)
    chunks = [
        np.unique(_ngram_keys(codepoints[i:], row_bits[i:]), return_counts=True)
        for i in offsets
    ]
    keys, counts = map(np.concatenate, zip(*chunks, strict=True))
    if len(chunks) > 1:
        keys, inverse_indices = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse_indices, counts)
    return *np.divmod(keys.astype(np.int64), _NUM_FEATURES), counts


def _ngram_keys(codepoints: np.ndarray, row_bits: np.ndarray) -> np.ndarray:
    """Return packed (row, feature) keys for the n-grams that start in the next chunk."""
    codepoints, row_bits = (
        array[: _POINTS_PER_STEP + _MAX_NGRAM_LENGTH]
        for array in (codepoints, row_bits)
    )
    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ codepoints[shift:]) * _HASH_FACTOR
        is_valid = row_bits[: len(hashes)] == row_bits[shift:]
        is_valid[_POINTS_PER_STEP:] = False
        keys.append((row_bits[shift:] | hashes >> (32 - _FEATURE_BITS))[is_valid])
    return np.concatenate(keys)


def _tf_idf(
    texts: pa.StringArray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors as (row, feature, value) arrays, using sublinear TF."""
    rows, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf.take(features)
    return rows, features, values / np.sqrt(np.bincount(rows, values**2)).take(rows)


def _inverse_document_frequencies(labelled_df: DataFrame, total: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                np.add.at(doc_freqs, _count_ngrams(texts)[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    counts_df = labelled_df.select("text").mapInArrow(
        count_partition, "feature long, holders long"
    )
    totals = (
        counts_df.groupBy("feature").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (np.log((1 + total) / (1 + doc_freqs)) + 1).astype(np.float32)


def _train_epoch(
    examples_df: DataFrame,
    idf: np.ndarray,
    optimizer: Ftrl,
    state: np.ndarray,
    epoch: int,
) -> None:
    """Train each shard starting from ``state``, then apply the mean delta to ``state`` in place."""
    shape = state.shape
    nonzero_indices = np.flatnonzero(state)
    state_bc = broadcast_model(
        examples_df.sparkSession, (idf, nonzero_indices, state.flat[nonzero_indices])
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        idf, nonzero_indices, initial_values = state_bc.value
        local_state = np.zeros(shape, np.float32)
        local_state.flat[nonzero_indices] = initial_values
        shard = shard.sort_by([("order", "ascending"), ("label", "ascending")])
        labels = iter(shard["label"].to_pylist())
        for texts in iter_slices(shard["text"].combine_chunks()):
            rows, features, values = _tf_idf(texts, idf)
            offsets = np.flatnonzero(np.diff(rows)) + 1
            for example in zip(
                np.split(features, offsets), np.split(values, offsets), strict=True
            ):
                optimizer.learn(local_state, *example, next(labels))
        local_state.flat[nonzero_indices] -= initial_values
        return pa.table(
            {
                "cell": np.flatnonzero(local_state),
                "change": local_state[local_state != 0],
            }
        )

    shuffle_key = F.xxhash64("doc_id", "text", F.lit(epoch))
    keyed_df = examples_df.select("label", "text", shuffle_key.alias("order"))
    shards = keyed_df.withColumn("shard", F.pmod("order", F.lit(_NUM_SHARDS))).groupBy(
        "shard"
    )
    deltas_df = shards.applyInArrow(train_shard, "cell long, change float")
    totals = deltas_df.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    state.flat[totals["cell"].to_numpy()] += totals["change"].to_numpy() / _NUM_SHARDS


def _calibrate_temperature(examples_df: DataFrame, model: LanguageModel) -> float:
    model_bc = broadcast_model(examples_df.sparkSession, model)

    def compute_logits(texts: pa.StringArray) -> pa.Array:
        return pa.array(model_bc.value.logits(texts).tolist(), pa.list_(pa.float64()))

    scored = examples_df.select(
        "label", map_texts(compute_logits, "array<double>").alias("logits")
    ).toArrow()
    return fit_temperature(
        np.array(scored["logits"].to_pylist()), scored["label"].to_numpy()
    )
