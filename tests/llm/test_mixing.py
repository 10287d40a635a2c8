"""Tests for source mixing: target proportions, reproducibility and Poisson sampling."""

import math
from collections import Counter
from itertools import accumulate, count
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from flowlens.llm.mixing import mix_sources, poisson_quantile, tempered_weights
from tests.llm.support import add_conflicting_columns
from tests.support import create_df, collect_rows

SCHEMA = "doc_id long, text string, source string"


def corpus(spark, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_df(
        spark,
        SCHEMA,
        [(doc_id, source, source) for doc_id, source in enumerate(sources)],
    )


def test_poisson_quantile_inverts_cdf_including_large_rates(spark):
    def compute_reference_quantile(probability, rate):
        pmf = (
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    rates = (1e-9, 0.3, 1.0, 7.5, 103.0, 900.0, 50_000.0)
    cases = [(p, rate) for p in (1e-6, 0.1, 0.5, 0.9, 0.999999) for rate in rates]
    df = create_df(spark, "p double, rate double", cases)
    actual = collect_rows(df.select(poisson_quantile(F.col("p"), F.col("rate"))))
    assert actual == [(compute_reference_quantile(*case),) for case in cases]


def test_matches_target_proportions_with_poisson_copy_counts(spark):
    docs = corpus(spark, big=9_000, small=990, tiny=5, unwanted=5)
    mixed = mix_sources(docs, {"big": 2, "small": 5, "tiny": 3, "absent": 9}).collect()
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx(
        {"big": 2_000, "small": 5_000, "tiny": 3_000}, rel=0.06
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    small_copy_counts = [copy_counts[doc_id] for doc_id in range(9_000, 9_990)]
    assert variance(small_copy_counts) == pytest.approx(
        mean(small_copy_counts), rel=0.15
    )
    expected_copies = sorted(
        (doc_id, n + 1) for doc_id, total in copy_counts.items() for n in range(total)
    )
    assert sorted((row.doc_id, row.copy_number) for row in mixed) == expected_copies


def test_output_order_is_global_and_depends_only_on_seed(spark):
    docs = corpus(spark, a=300, b=100)
    weights = {"a": 1, "b": 1}
    mixed = collect_rows(mix_sources(docs, weights))
    assert [row[-1] for row in mixed] == sorted(row[-1] for row in mixed)
    assert {row[2] for row in mixed[:20]} == {"a", "b"}
    assert collect_rows(mix_sources(docs.repartition(5), weights)) == mixed
    assert collect_rows(mix_sources(docs, weights, seed=1)) != mixed


def test_supports_size_based_proportions_with_temperature(spark):
    docs = corpus(spark, a=2_000, bbbb=2_000)
    size = F.length("text")
    mixed = mix_sources(docs, tempered_weights(docs, 2.0, size), size=size, epochs=3)
    chars_by_source = dict(mixed.groupBy("source").agg(F.sum(size)).collect())
    assert chars_by_source == pytest.approx({"a": 10_000, "bbbb": 20_000}, rel=0.05)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, None, None), (2, "", "a"), (2, "", "a"), (None, "x" * 300_000, "a")]
    docs = add_conflicting_columns(
        create_df(spark, SCHEMA, rows), ["count", "weight", "size", "copy_number"]
    )
    mixed = mix_sources(docs, {None: 1, "a": 3}, epochs=12).collect()
    assert {row[:3] for row in mixed} == set(rows)
    assert set(
        Counter(row.copy_number for row in mixed if row.doc_id == 2).values()
    ) == {2}
    assert all(
        row[name] == name for row in mixed for name in ("count", "row", "dotted.name")
    )


def test_empty_corpus_or_zero_weights_return_no_rows(spark):
    assert mix_sources(corpus(spark), {"a": 1}).isEmpty()
    assert mix_sources(corpus(spark, a=3, b=3), {"a": 0, "b": None}).isEmpty()


@pytest.mark.parametrize("weight", [-1.0, math.inf, math.nan])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(corpus(spark, a=3), {"a": weight})


@pytest.mark.parametrize("doc_id", [None, 7])
def test_null_or_duplicate_ids_are_sampled_independently_without_skew(spark, doc_id):
    rows = [(doc_id, "web", f"text {i}") for i in range(4_000)]
    docs = create_df(spark, "doc_id long, source string, text string", rows)
    mixed = (
        mix_sources(docs, {"web": 1.0}).select("text", F.spark_partition_id()).collect()
    )
    assert len(mixed) == pytest.approx(len(rows), rel=0.06)
    assert len({text for text, _ in mixed}) == pytest.approx(
        len(rows) * 0.632, rel=0.06
    )
    assert max(Counter(partition for _, partition in mixed).values()) < 0.3 * len(mixed)
