"""Tests for language identification on held-out texts in synthetic languages."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm import language_id
from flowlens.llm.ftrl import Ftrl, fit_temperature, softmax
from flowlens.llm.language_id import identify_languages, train_language_model
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_rows

SCHEMA = "doc_id long, text string, lang string"


def generate_labelled_docs(seed, languages):
    rng = Random(seed)
    indexed_languages = enumerate(languages)
    return [
        (doc_id, generate_text(rng, rng.randint(3, 60), lang), lang)
        for doc_id, lang in indexed_languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_docs(0, ["aa"] * 3_000 + ["bb", "cc", "dd"] * 80)
    rows += [
        (None, None, "aa"),
        (-1, "123", "numbers"),
        (-2, "unlabelled", None),
        rows[0],
    ]
    return train_language_model(create_df(spark, SCHEMA, rows), max_examples=600)


def test_identifies_held_out_texts_including_rare_languages(spark, model):
    held_out = create_df(
        spark, SCHEMA, generate_labelled_docs(1, list(SYLLABLES) * 100)
    )
    predictions = identify_languages(held_out, model).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in predictions])
    assert accuracy >= 0.98
    assert np.mean([row.lang_score for row in predictions]) == pytest.approx(
        accuracy, abs=0.06
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    mixed_language_text = f"{generate_text(Random(2), 2_000, 'aa')} {generate_text(Random(3), 200_000, 'bb')}"
    rows = [
        (1, None, None),
        (2, "", "aa"),
        (2, "12 !", "aa"),
        *[(None, mixed_language_text, "aa")] * 2,
    ]
    docs = add_conflicting_columns(
        create_df(spark, SCHEMA, rows), ["lang_pred", "score"]
    )
    predictions = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions] == ["und", "und", "und", "bb", "bb"]
    assert [row.lang_score for row in predictions[:3]] == [0, 0, 0] and predictions[
        0
    ].score == "score"
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert model.languages == tuple(SYLLABLES)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "a", "xx")], ("xx", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = train_language_model(create_df(spark, SCHEMA, rows))
    assert collect_rows(identify_languages(documents(spark, ["b"]), model)) == [
        (0, "b", *expected)
    ]


def test_logits_are_independent_of_chunk_size(model, monkeypatch):
    texts = pa.array(
        [text for _, text, _ in generate_labelled_docs(4, SYLLABLES)] + ["", "a"]
    )
    unchunked_logits = model.logits(texts)
    monkeypatch.setattr(language_id, "_POINTS_PER_STEP", 7)
    np.testing.assert_array_equal(model.logits(texts), unchunked_logits)


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 3"):
        train_language_model(
            create_df(spark, SCHEMA, generate_labelled_docs(0, SYLLABLES)),
            max_languages=3,
        )


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    optimizer = Ftrl(alpha=0.5, l1=1)
    state = np.zeros((2, 52, 2))
    for label in rng.integers(0, 2, 500):
        optimizer.learn(
            state, np.array([label, rng.integers(2, 52)]), np.ones(2), label
        )
    weights = optimizer.weights(state)
    assert (np.sign(weights[:2]) == [[1, -1], [-1, 1]]).all() and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)
