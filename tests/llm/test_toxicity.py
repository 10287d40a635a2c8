"""Test toxicity scoring on held-out texts. The texts and their toxic terms are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm.toxic_lexicon import Lexicon
from flowlens.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from flowlens.llm.toxicity_features import FEATURES, toxicity_features
from tests.llm.support import (
    collect_ordered_by_id,
    documents,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, toxic int"
LONG_TOXIC_WORDS = words(Random(7), 3_000, "bb") + ["grubzta"] * 40


def generate_labelled_texts(seed, count):
    """Return texts and labels; every fifth text has toxic words whose stem is in no word list."""
    rng, texts = Random(seed), []
    for index in range(count):
        tokens = words(rng, rng.randint(20, 200))
        if index % 5 == 0:
            tokens += ["grubz" + suffix for suffix in words(rng, rng.randint(2, 4))]
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    return texts, [int(index % 5 == 0) for index in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labelled_texts(0, 600)
    texts += [" ".join(LONG_TOXIC_WORDS[offset:]) for offset in range(15)] + [None, ""]
    labels += [1] * 15 + [0, None, 1]
    return train_toxicity_model(
        documents(spark, texts), create_df(spark, LABELS_SCHEMA, enumerate(labels))
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, model):
    texts, labels = generate_labelled_texts(1, 500)
    scores = np.array(
        collect_ordered_by_id(
            score_toxicity(documents(spark, texts), model), "toxicity"
        )
    )
    assert ((scores >= 0.5) == labels).mean() >= 0.98
    assert 0 <= scores.min() and scores.max() <= 1
    assert scores.mean() == pytest.approx(0.2, abs=0.03)


def test_lexicon_excludes_benign_words_from_near_duplicate_toxic_texts(model):
    assert "grubz*" in model.lexicon.terms.to_pylist()
    assert not model.lexicon.confidence(pa.array(LONG_TOXIC_WORDS[:3_000])).any()


def test_features_are_computed_per_document():
    lexicon = Lexicon(pa.array(["grub*", "zork"]), np.array([0.95, 0.7]))
    texts = ["so says you", "Grubby zork", "YOU 1d1ot, s*ck! x y z w .", ""]
    feature_vectors = toxicity_features(lexicon, pa.array(texts)).to_pylist()
    _, second, third, empty = (
        dict(zip(FEATURES, row, strict=True)) for row in feature_vectors
    )
    expected = {"tier_0_density": 0.5, "tier_2_hits": 2, "second_person_proximity": 0}
    assert expected.items() <= second.items()
    expected = {"insults_hits": 1, "disguised_hits": 1, "second_person_proximity": 1}
    expected |= {
        "capitals": 3 / 26,
        "masked_letters": 2 / 26,
        "spelled_out_words": 1 / 26,
    }
    assert (expected | {"punctuation": 4 / 26}).items() <= third.items()
    assert not any(empty.values())


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    text_with_toxic_suffix = generate_text(Random(2), 200_000) + " grubzki" * 6_000
    rows = [(1, None), (2, ""), (2, ""), (None, text_with_toxic_suffix)]
    conflicting_columns = ["features", "prediction", "probability", "label", "toxicity"]
    docs_df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), conflicting_columns
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len({row.toxicity for row in scored_rows[:3]}) == 1
    assert (
        scored_rows[0].toxicity < 0.5 <= scored_rows[3].toxicity
        and scored_rows[0].features == "features"
    )
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:3]
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "rate"), [([], 0), ([(0, 0), (1, None)], 0), ([(0, 1)] * 2, 1)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, rate):
    docs_df = documents(spark, ["one", "two"])
    model = train_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert collect_ordered_by_id(score_toxicity(docs_df, model), "toxicity") == [
        rate,
        rate,
    ]


def test_filter_evaluates_udf_once_without_shuffle(spark, model, sample_dir):
    plan = get_physical_plan(
        drop_toxic(spark.read.parquet(f"{sample_dir}/documents.parquet"), model)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
