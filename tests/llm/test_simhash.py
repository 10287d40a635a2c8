"""Tests for SimHash fingerprints, covering masks and near-duplicate groups against brute force."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from flowlens.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import (
    collect_ordered_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import find_connected_components, create_df, collect_rows

UINT64_MASK = 2**64 - 1


def plain_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_within_hamming_distance(a, b, distance=3):
    return ((a ^ b) & UINT64_MASK).bit_count() <= distance


@given(st.text("aAbÉ \t\n\x0b\x1c\xa0 "))
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode()) & UINT64_MASK == plain_fingerprint(text)


def test_fingerprints_long_text_without_truncation():
    text = "same " * 70_000 + generate_text(Random(0), 10_000) + " other" * 70_000
    assert fingerprint(text.encode()) & UINT64_MASK == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_distance_at_every_depth(distance):
    fixed_mask = 0
    while (
        len(free_bits := [1 << bit for bit in range(64) if not fixed_mask >> bit & 1])
        > distance
    ):
        masks = build_covering_masks(distance, fixed_mask)
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        for flipped_bits in combinations(free_bits, distance):
            assert any(not mask & sum(flipped_bits) for mask in masks)
        fixed_mask = masks[0]


@pytest.mark.parametrize("bucket_limit", [3, 512])
def test_spanning_edges_match_all_pairs_components_for_dense_buckets(
    spark, bucket_limit
):
    rng, fingerprints = Random(0), set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        variable_bits = rng.sample(range(64), 20)
        for _ in range(150):
            flipped_bits = rng.sample(variable_bits, rng.randrange(8))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    df = create_df(spark, "fingerprint long", [(value,) for value in fingerprints])
    actual = find_connected_components(
        fingerprints, collect_rows(find_spanning_edges(df, 3, bucket_limit))
    )
    expected = find_connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*pair)
        ],
    )
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_near_duplicate_groups_are_transitive(spark):
    rng = Random(1)
    texts = [None, "", " \n", "one", "ONE"]
    for _ in range(5):
        tokens = words(rng, 300)
        for _ in range(25):
            tokens[rng.randrange(300)] = "edited"
            texts += [" ".join(tokens)] * rng.randint(1, 2)
    rng.shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    doc_ids = range(len(texts))
    pairs = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    groups = find_connected_components(doc_ids, pairs)
    expected = sorted(
        (doc_id, fingerprints[doc_id], min(group))
        for group in groups
        for doc_id in group
    )
    assert any(
        not is_within_hamming_distance(fingerprints[doc_id], fingerprints[component_id])
        for doc_id, _, component_id in expected
    )
    actual = collect_rows(find_near_duplicate_groups(documents(spark, texts)))
    assert (
        sorted(
            (doc_id, value & UINT64_MASK, component_id)
            for doc_id, value, component_id in actual
        )
        == expected
    )


def test_keeps_one_row_per_group_with_duplicates_nulls_and_conflicting_columns(spark):
    rows = [
        (3, "a"),
        (3, "a"),
        (4, "A"),
        (None, "a"),
        (None, "b"),
        (6, None),
        (5, ""),
        (3, "c"),
    ]
    docs = create_df(spark, "doc_id long, text string", rows)
    docs = add_conflicting_columns(docs, ["fingerprint", "identity", "root", "stays"])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_ordered_by_id(deduplicated, "doc_id", key="text") == [5, 3, None, 3]
    component_ids = [
        row.component_id for row in find_near_duplicate_groups(docs).collect()
    ]
    assert sorted(component_ids, key=str) == [3, 3, 3, 3, 3, 5, 5, None]


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
