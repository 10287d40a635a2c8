"""Tests for secret scanning against reference regexes and unseen strings. All credentials are fake."""

import re
import string
from random import Random

import pytest

from flowlens.llm.markov import (
    ALPHABET,
    generate_labelled_tokens,
    train_randomness_model,
)
from flowlens.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets
from tests.llm.support import (
    collect_ordered_by_id,
    documents,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
HEX_DIGITS = "0123456789abcdef"
FAKE_API_KEY = "q7ZxK2vJ9wYb4TfH8sLm3RcD"


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [generate_text(Random(seed), 200, "cc") for seed in range(20)]
    )
    return train_randomness_model(generate_labelled_tokens(docs))


def find_pattern_spans(text):
    rules = [(ASSIGNMENT_PATTERN, 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (PATTERN_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


def test_pattern_spans_match_brute_force(spark, model):
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "é",
        "\U0001f600",
        "AKIA",
    ]
    fragments += ["ABCDEF", HEX_DIGITS, "1234567", "secret = '", "x"]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(600)]
    texts += [
        None,
        "",
        "token=token = abcdefghi",
        "a" * 31,
        "a" * 32,
        "AKIA" + "B" * 11,
    ]
    texts += [
        "AKIA" + "B" * 12,
        "token=1234567",
        "token=12345678",
        "a" * 32 + "pikey=12345678",
    ]
    detections = collect_ordered_by_id(
        find_secrets(documents(spark, texts), model), "secrets"
    )
    pattern_spans = [
        [span[:3] for span in spans if span.kind != "random"] for spans in detections
    ]
    assert pattern_spans == [find_pattern_spans(text) for text in texts]
    assert {span[0] for spans in pattern_spans for span in spans} == set(PATTERN_KINDS)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = Random(1)
    alphabets = [
        ALPHABET[:62],
        ALPHABET[:64],
        string.ascii_uppercase + "234567",
        HEX_DIGITS,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=24))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = """
        internationalization XMLHttpRequestUpload calculate_quarterly_revenue MAX_RETRY_ATTEMPTS_2
        docs/getting-started/installation Donaudampfschifffahrt utf8ToBase64Encoder 4111111111111111
        annual-report-2023-final ConcurrentLinkedQueue ---------------------- electroencephalogram
    """.split()
    detections = collect_ordered_by_id(
        find_secrets(documents(spark, keys + identifiers), model), "secrets"
    )
    assert sum(map(bool, detections[: len(keys)])) >= 0.97 * len(keys)
    assert not any(detections[len(keys) :])


def test_randomness_model_learns_from_training_labels(spark):
    samples = [
        ("xyxyxyxy", True),
        ("ababé", False),
        (None, True),
        ("", False),
        ("ab", None),
    ] * 50
    model = train_randomness_model(
        create_df(spark, "token string, is_random boolean", samples)
    )
    detections = collect_ordered_by_id(
        find_secrets(documents(spark, ["xy" * 10, "ab" * 10]), model), "secrets"
    )
    assert [len(spans) for spans in detections] == [1, 0]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        f'é token = "{"0a" * 20}" \U0001f600 {FAKE_API_KEY}.': 'é #" \U0001f600 #.',
        f"{FAKE_API_KEY} and {FAKE_API_KEY}": "# and #",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted = redact_secrets(find_secrets(documents(spark, cases), model), "#")
    assert collect_ordered_by_id(redacted, "text") == list(cases.values())


def test_scans_long_text_with_many_secrets_without_truncation(spark, model):
    text = ("wörter " * 30 + "passwd:abcdefgh ") * 5_000 + "f" * 200_000
    scanned = find_secrets(documents(spark, [text]), model)
    spans = [span[:3] for span in scanned.first().secrets if span.kind != "random"]
    assert spans == find_pattern_spans(text)
    assert (
        redact_secrets(scanned, "#").first().text
        == ("wörter " * 30 + "# ") * 5_000 + "#"
    )


def test_handles_duplicate_rows_and_conflicting_columns(spark, model):
    docs = create_df(spark, "doc_id long, text string", [(None, FAKE_API_KEY)] * 2)
    rows = find_secrets(
        add_conflicting_columns(docs, ["secrets", "start", "x"]), model
    ).collect()
    assert [(row.start, row.secrets) for row in rows] == [
        ("start", [("random", 0, 24, 0)])
    ] * 2


def test_empty_corpus_produces_usable_model(spark):
    model = train_randomness_model(generate_labelled_tokens(documents(spark, [])))
    assert find_secrets(documents(spark, []), model).isEmpty()
    assert find_secrets(documents(spark, [FAKE_API_KEY]), model).first().secrets


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, model, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(redact_secrets(find_secrets(docs, model)))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
