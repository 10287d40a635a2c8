"""Dense features for toxicity classification, each computed over the whole text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlens.llm.toxic_lexicon import TIER_THRESHOLDS, Lexicon, normalize_leetspeak
from flowlens.llm.words import split_words

# Common English insults and swear words, matched even without labelled training examples.
_INSULTS = """
    asshole bastard bitch bullshit cretin crap disgusting dumb dumbass fuck fucking idiot idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash worthless
""".split()
# Second-person words in English, German, French and Spanish.
_SECOND_PERSON = """
    you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre tú usted ustedes
""".split()
_SECOND_PERSON_WINDOW = 4

# Regex match counts are normalized by the text length in characters.
_PATTERN_RATES = {
    "capitals": r"\p{Lu}",
    "shouted_runs": r"\p{Lu}{3,}",
    "punctuation": "[" + "".join("\\" + char for char in string.punctuation) + "]",
    "exclamations": r"[!?]",
    "masked_letters": r"\pL[0-9@$*#!]+\pL",
    "spelled_out_words": r"(?:[ .\-_]\pL){4,}[ .\-_]",
}
_LEXICONS = ("insults", *(f"tier_{tier}" for tier in range(len(TIER_THRESHOLDS))))

FEATURES = (
    "words",
    *(f"{lexicon}_{metric}" for lexicon in _LEXICONS for metric in ("hits", "density")),
    "top_confidence",
    "second_person_density",
    "second_person_proximity",
    "disguised_hits",
    *_PATTERN_RATES,
)


def toxicity_features(lexicon: Lexicon, texts: pa.StringArray) -> pa.ListArray:
    """Compute a feature vector per text, in ``FEATURES`` order. Empty texts yield all zeros."""
    words = split_words(texts)
    row_ids = pc.list_parent_indices(words).to_numpy()
    encoded = words.values.dictionary_encode()
    normalized_vocab = normalize_leetspeak(encoded.dictionary)
    word_ids = encoded.indices.to_numpy()

    def find_positions(vocab_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocab_mask).take(word_ids))

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids[positions], minlength=len(texts))

    is_insult = np.asarray(pc.is_in(normalized_vocab, pa.array(_INSULTS)))
    confidence = lexicon.confidence(normalized_vocab)
    features = {"words": pc.list_value_length(words).to_numpy()}
    word_count = np.maximum(features["words"], 1)
    masks = (
        is_insult,
        *(is_insult | (confidence >= threshold) for threshold in TIER_THRESHOLDS),
    )
    for name, in_lexicon in zip(_LEXICONS, masks, strict=True):
        hits = find_positions(in_lexicon)
        features[f"{name}_hits"] = count_per_text(hits)
        features[f"{name}_density"] = features[f"{name}_hits"] / word_count

    features["top_confidence"] = np.zeros(len(texts))
    np.maximum.at(features["top_confidence"], row_ids[hits], confidence[word_ids[hits]])
    pronoun_hits = find_positions(pc.is_in(normalized_vocab, pa.array(_SECOND_PERSON)))
    features["second_person_density"] = count_per_text(pronoun_hits) / word_count
    features["second_person_proximity"] = count_per_text(
        _hits_near_second_person(hits, pronoun_hits, row_ids)
    )
    leetspeak_positions = find_positions(
        pc.not_equal(normalized_vocab, encoded.dictionary)
    )
    features["disguised_hits"] = count_per_text(
        np.intersect1d(hits, leetspeak_positions)
    )
    char_count = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    for name, pattern in _PATTERN_RATES.items():
        features[name] = (
            pc.count_substring_regex(texts, pattern).to_numpy() / char_count
        )

    matrix = np.stack([features[name] for name in FEATURES], axis=1, dtype=np.float64)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _hits_near_second_person(
    hits: np.ndarray, pronoun_hits: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return the hits whose context window contains a second-person word from the same text."""
    windows = hits[:, None] + np.arange(
        -_SECOND_PERSON_WINDOW, _SECOND_PERSON_WINDOW + 1
    )
    same_text = row_ids.take(windows, mode="clip") == row_ids[hits, None]
    return hits[(np.isin(windows, pronoun_hits) & same_text).any(axis=1)]
