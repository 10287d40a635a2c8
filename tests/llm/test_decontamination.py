"""Tests for BM25 retrieval against exhaustive scoring, and for detection of injected leaks."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm.bm25 import BlockMaxIndex, build_weighted_postings
from flowlens.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.support import (
    collect_ordered_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df

BENCHMARK_ITEMS = [generate_text(Random(seed), 10 + 3 * seed) for seed in range(60)]


@pytest.fixture(scope="module")
def items(spark):
    return create_df(spark, "item_id long, text string", enumerate(BENCHMARK_ITEMS))


def find_leaked_item_ids(docs, items, **options):
    leaks_per_doc = collect_ordered_by_id(find_leaks(docs, items, **options), "leaks")
    return [sorted(leak.item_id for leak in leaks) for leaks in leaks_per_doc]


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.8, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    term_probs = np.minimum(1, 2 / np.arange(1, 301))
    weights = rng.random((700, 300)) * (rng.random((700, 300)) < term_probs)
    weights /= weights.sum(axis=1, keepdims=True)
    query_matrix = np.vstack(
        [rng.random((150, 300)) < 2 * term_probs, weights[::20] > 0]
    )
    entries, terms = np.nonzero(weights)
    index = BlockMaxIndex(entries, pa.array(terms.astype(str)), weights[entries, terms])
    queries, terms = np.nonzero(query_matrix)
    term_ids = index.term_ids(pa.array(terms.astype(str)))
    hits = index.search(queries[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    scores = query_matrix @ weights.T
    expected = [
        (*cell, scores[tuple(cell)]) for cell in np.argwhere(scores >= threshold - 1e-9)
    ]
    np.testing.assert_allclose(sorted(hits), expected)


def test_weights_are_normalized_bm25_scores(spark):
    entries = create_df(
        spark, "entry int, words array<string>", [(0, ["a", "a", "b"]), (1, ["a"])]
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    a = math.log(1.2) * 2 / (2 + length_norm)
    b = math.log(2) / (1 + length_norm)
    weights = {
        row[:2]: row.weight for row in build_weighted_postings(entries).collect()
    }
    assert weights == pytest.approx(
        {(0, "a"): a / (a + b), (0, "b"): b / (a + b), (1, "a"): 1}
    )


def test_detects_items_at_any_offset_without_false_positives(spark, items):
    rng = Random(100)
    contaminated = [
        f"{generate_text(rng, 7 * i)} {BENCHMARK_ITEMS[i % 60]} {generate_text(rng, i)}"
        for i in range(120)
    ]
    docs = documents(
        spark, contaminated + [generate_text(rng, 500) for _ in range(200)]
    )
    expected = [[i % 60] for i in range(120)] + [[]] * 200
    assert find_leaked_item_ids(docs, items) == expected
    assert find_leaked_item_ids(docs, items, words_per_index=2_500) == expected


def test_detects_edited_and_partial_copies_but_not_reordered_words(spark, items):
    item_words = BENCHMARK_ITEMS[10].split()
    edited_words = [
        word if i % 10 != 5 else "other" for i, word in enumerate(item_words)
    ]
    texts = [
        ",\n".join(item_words).upper(),
        " ".join(edited_words),
        " ".join(item_words[:22]),
    ]
    texts += [
        " ".join(sorted(item_words)),
        " ".join(item_words[:6]),
        f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[2]}",
    ]
    assert find_leaked_item_ids(documents(spark, texts), items) == [
        [10],
        [10],
        [10],
        [],
        [],
        [1, 2],
    ]


@pytest.mark.parametrize("schema", ["question string, answer string", "text string"])
def test_question_and_answer_are_verified_separately(spark, schema):
    question = "Which river flows through the old town of Prague?"
    answer = "The Vltava"
    row = (question, answer) if "answer" in schema else (f"{question} {answer}",)
    docs = documents(spark, [f"{question} It is the Vltava.", question, answer])
    leaks_per_doc = collect_ordered_by_id(
        find_leaks(docs, create_df(spark, f"item_id int, {schema}", [(1, *row)])),
        "leaks",
    )
    assert [[leak[1:] for leak in leaks] for leaks in leaks_per_doc] == [
        [(1, 1, 1)],
        [(1, 0, 1)],
        [],
    ]


def test_detects_partial_copies_from_any_item_offset(spark):
    item_words = [f"word{i}" for i in range(59)]
    copies = [
        item_words[i : i + length] for length in (34, 18) for i in range(60 - length)
    ]
    short_fragments = [item_words[i : i + 17] for i in range(43)]
    docs = documents(
        spark, [f"before {' '.join(words)} after" for words in copies + short_fragments]
    )
    items = create_df(spark, "item_id long, text string", [(1, " ".join(item_words))])
    assert find_leaked_item_ids(docs, items) == [[1]] * len(copies) + [[]] * len(
        short_fragments
    )


def test_short_items_require_exact_word_match(spark):
    items = create_df(
        spark, "item_id long, text string", [(1, "Who wrote Emma? Austen"), (2, "Lima")]
    )
    texts = ["Quiz: who wrote EMMA - Austen, of course.", "Lima!"]
    texts += ["Austen, who wrote Emma", "Who wrote Emma?", "We flew to Lima."]
    assert find_leaked_item_ids(documents(spark, texts), items) == [
        [1],
        [2],
        [],
        [],
        [],
    ]


def test_handles_edge_case_items_and_documents(spark):
    rows = [
        (1, BENCHMARK_ITEMS[5]),
        (1, BENCHMARK_ITEMS[5]),
        (2, None),
        (3, ""),
        (4, "ta"),
        (None, BENCHMARK_ITEMS[6]),
    ]
    texts = [
        None,
        "",
        "ta",
        f"{generate_text(Random(99), 300_000)} {BENCHMARK_ITEMS[5]}",
        BENCHMARK_ITEMS[6],
    ]
    items = create_df(spark, "item_id long, text string", rows)
    items = add_conflicting_columns(items, ["words", "item", "question", "answer"])
    assert find_leaked_item_ids(documents(spark, texts), items) == [
        [],
        [],
        [4],
        [1],
        [None],
    ]


def test_drop_contaminated_preserves_clean_rows(spark, items):
    rows = [(1, "clean"), (1, "clean"), (1, BENCHMARK_ITEMS[3]), (None, None)]
    docs = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), ["leaks"]
    )
    expected = [row for row in docs.collect() if row.text != BENCHMARK_ITEMS[3]]
    assert drop_contaminated(docs, items).collect() == expected


def test_empty_tables(spark, items):
    assert find_leaked_item_ids(documents(spark, []), items) == []
    assert find_leaked_item_ids(
        documents(spark, BENCHMARK_ITEMS[:1]), items.limit(0)
    ) == [[]]
