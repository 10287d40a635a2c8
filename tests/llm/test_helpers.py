"""Tests for batch slicing, word tokenization, prefix scans, sampling and URL canonicalization."""

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlens.llm.batches import SLICE_BYTES, SLICE_ROWS, iter_slices
from flowlens.llm.columns import array_prefix_scan
from flowlens.llm.samples import bounded_sample
from flowlens.llm.urls import canonical_url, extract_host
from flowlens.llm.words import split_words
from tests.support import create_df, collect_rows


def test_slices_respect_size_limits_and_preserve_all_rows():
    texts = [""] * 3_000 + ["x" * 2 * SLICE_BYTES] + ["y" * 1_000] * 2_000
    chunks = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts))]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        len(chunk) <= SLICE_ROWS and len("".join(chunk[:-1])) <= SLICE_BYTES
        for chunk in chunks
    )


@given(st.lists(st.text("aZ9 .\n'_éß—Жあ漢́\U0001f600\x00"), min_size=1))
def test_split_words_matches_reference_regex(texts):
    word_pattern = regex.compile(r"[あ漢]|(?:(?![あ漢])[\p{L}\p{M}\p{N}])+")
    expected = [word_pattern.findall(text.lower()) for text in texts]
    assert split_words(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_prefix_scan_computes_running_sums_for_short_arrays(spark):
    arrays = create_df(
        spark, "ones array<int>", [([1] * length,) for length in range(19)]
    )
    sums = collect_rows(
        arrays.select(array_prefix_scan(F.col("ones"), lambda a, b: a + b))
    )
    assert sums == [(list(range(1, length + 1)),) for length in range(19)]


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, 0), (50, 50), (51, 50), (5_000, 50)]
)
def test_sample_is_bounded_and_independent_of_partitioning(spark, rows, expected):
    first, second = (
        bounded_sample(spark.range(0, rows, 1, num_partitions), 50, "id")
        for num_partitions in (1, 7)
    )
    assert sorted(collect_rows(first)) == sorted(collect_rows(second))
    assert first.count() == expected


def test_canonicalizes_urls_and_extracts_hosts(spark):
    cases = {
        "<HTTP://u@Example.COM:80?b=2&utm_id=1&a=1#top>": "http://example.com/?a=1&b=2",
        "https://example.com:443/A?": "https://example.com/A",
        "https://example.com:80/#?x": "https://example.com:80/",
        " dns:example.com ": "dns:example.com",
        " ": None,
        None: None,
    }
    urls = create_df(spark, "url string", [(url,) for url in cases])
    assert [url for (url,) in collect_rows(urls.select(canonical_url("url")))] == list(
        cases.values()
    )
    hosts = [host for (host,) in collect_rows(urls.select(extract_host("url")))]
    assert hosts == [None, "example.com", "example.com", None, None, None]
