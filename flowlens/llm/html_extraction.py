"""Extracts the main text of web pages using wrappers inferred from all pages of each host.

Inference is a tree aggregation. Each task pre-aggregates pages by host and structure. The partial
wrappers are then aligned and merged within each salt bucket, and finally per host. Wrapper size
depends on a host's distinct page sections, not on how many pages repeat them. Merge order depends
only on the structures, so the result is independent of input partitioning.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.batches import SLICE_ROWS
from flowlens.llm.columns import pack_row, unpack_row, sanitize_text
from flowlens.llm.html_tokens import tokenize
from flowlens.llm.main_text import extract_article_text, extract_non_boilerplate_text
from flowlens.llm.urls import extract_host
from flowlens.llm.wrappers import (
    Pattern,
    WrapperIndex,
    absorb,
    merge_wrappers,
    mark_as_single_page,
    dumps,
    loads,
    build_page_pattern,
)
from flowlens.operators.joins import broadcast_if_small
from flowlens.session import checkpoint

_SALT_BUCKETS = 32
# Larger wrappers are co-partitioned with their pages instead of being joined onto every row.
_MAX_JOIN_WRAPPER_BYTES = 1 << 15
_PARTIAL_WRAPPER_SCHEMA = (
    "host string, salt long, structure string, wrapper string, expression string"
)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` with its JSON ``wrapper`` and a human-readable ``expression``.

    A wrapper retains every section of every page, so it covers both rare and common layouts.
    """
    html_df = pages.select(
        extract_host("url").alias("host"), sanitize_text("html").alias("html")
    ).dropna()
    partials_df = html_df.mapInArrow(_aggregate_by_structure, _PARTIAL_WRAPPER_SCHEMA)
    for keys, order in ((["host", "salt"], "structure"), (["host"], "salt")):
        merge_partition = partial(_merge_sorted_wrappers, keys, order)
        partials_df = partials_df.repartition(*keys).sortWithinPartitions(*keys, order)
        partials_df = partials_df.mapInArrow(merge_partition, _PARTIAL_WRAPPER_SCHEMA)
    return partials_df.select("host", "wrapper", "expression")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the article blocks from ``html``, space-joined in page order.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    ``wrappers`` can be reused from an earlier crawl; by default they are inferred from ``pages``.

    Null or empty HTML produces an empty string. Malformed HTML is parsed in full, regardless of
    length or depth. If ``url`` is null or its host is unknown, only the page's own structure is
    used. All rows and columns are preserved, including duplicate rows; an existing ``text`` column
    is overwritten. Empty input produces an empty DataFrame.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    wrappers = checkpoint(wrappers.select("host", "wrapper"))
    is_large = F.octet_length("wrapper") > _MAX_JOIN_WRAPPER_BYTES
    packed_df = pages.select(pack_row(), extract_host("url").alias("host"))
    if (large_wrappers := wrappers.filter(is_large)).isEmpty():
        texts_df = _extract_texts_by_join(packed_df, wrappers)
    else:
        hosts_df = broadcast_if_small(large_wrappers.select("host"))
        texts_df = _extract_texts_by_join(
            packed_df.join(hosts_df, "host", "anti"), wrappers.filter(~is_large)
        )
        texts_df = texts_df.union(
            _extract_texts_by_shuffle(
                packed_df.join(hosts_df, "host", "semi"), large_wrappers
            )
        )
    return texts_df.select(*unpack_row(pages, "text"), "text")


def _extract_texts_by_join(packed_df: DataFrame, wrappers: DataFrame) -> DataFrame:
    text = F.arrow_udf(_extract_texts, "string")(sanitize_text("row.html"), "wrapper")
    return packed_df.join(broadcast_if_small(wrappers), "host", "left").select(
        "row", text.alias("text")
    )


def _extract_texts_by_shuffle(packed_df: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text by partitioning on host and salt, with each group's wrapper sorted first."""
    salted_pages = packed_df.withColumn(
        "salt", F.pmod(F.xxhash64("row.url", "row.html"), F.lit(_SALT_BUCKETS))
    )
    salted_wrappers = wrappers.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    sorted_df = (
        salted_pages.unionByName(salted_wrappers, allowMissingColumns=True)
        .repartition("host", "salt")
        .sortWithinPartitions("host", "salt", F.isnull("wrapper"))
        .select("row", sanitize_text("row.html").alias("text"), "wrapper")
    )
    return sorted_df.mapInArrow(
        _extract_sorted_batches, sorted_df.drop("wrapper").schema
    )


def _parse_page_pattern(html: str) -> Pattern:
    """Parse HTML into a pattern. Pages that differ only in boilerplate count as one page."""
    pattern = build_page_pattern(tokenize(html))
    return mark_as_single_page(
        pattern, zlib.crc32(extract_non_boilerplate_text(pattern).encode())
    )


def _extract_texts(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    texts = [""] * len(pages)
    encoded_wrappers = wrappers.dictionary_encode(null_encoding="encode")
    get_wrapper_id = encoded_wrappers.indices.to_pylist().__getitem__
    for wrapper_id, rows in groupby(
        sorted(range(len(pages)), key=get_wrapper_id), get_wrapper_id
    ):
        wrapper_json = encoded_wrappers.dictionary[wrapper_id].as_py()
        wrapper = WrapperIndex(loads(wrapper_json)) if wrapper_json else None
        for row in rows:
            texts[row] = _extract_page_text(pages[row].as_py(), wrapper)
    return pa.array(texts, pa.string())


def _extract_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    wrapper = None
    for batch in batches:
        texts = []
        for html, wrapper_json in zip(batch["text"], batch["wrapper"], strict=True):
            if wrapper_json.is_valid:
                wrapper = WrapperIndex(loads(wrapper_json.as_py()))
            else:
                texts.append(_extract_page_text(html.as_py(), wrapper))
        rows = batch["row"].filter(batch["wrapper"].is_null())
        yield pa.record_batch(
            {"row": rows, "text": pa.array(texts, batch["text"].type)}
        )


def _extract_page_text(html: str, wrapper: WrapperIndex | None) -> str:
    pattern = _parse_page_pattern(html)
    return extract_article_text(
        absorb(pattern, wrapper.excerpt(pattern)) if wrapper else pattern
    )


def _aggregate_by_structure(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_aggregates() -> Iterator[tuple[dict, Pattern]]:
        aggregates: dict[tuple[str, str], Pattern] = {}
        for row in _iter_rows(batches):
            pattern = _parse_page_pattern(row["html"])
            key = row["host"], xxhash.xxh64_hexdigest(pattern.notation().encode())
            aggregates[key] = (
                absorb(aggregates[key], pattern) if key in aggregates else pattern
            )
            if len(aggregates) > SLICE_ROWS:
                yield pop_aggregate(aggregates, next(iter(aggregates)))
        yield from (pop_aggregate(aggregates, key) for key in list(aggregates))

    def pop_aggregate(aggregates: dict, key: tuple[str, str]) -> tuple[dict, Pattern]:
        host, structure_hash = key
        salt = int(structure_hash, 16) % _SALT_BUCKETS
        return {
            "host": host,
            "salt": salt,
            "structure": structure_hash,
        }, aggregates.pop(key)

    return _to_record_batches(iter_aggregates())


def _merge_sorted_wrappers(
    keys: list[str], order: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge sorted wrappers by ``keys``, first combining those with the same ``order`` value."""

    def iter_merged_wrappers() -> Iterator[tuple[dict, Pattern]]:
        for key_values, rows in groupby(
            _iter_rows(batches), lambda row: [row[key] for key in keys]
        ):
            aggregates = (
                reduce(absorb, (loads(row["wrapper"]) for row in group))
                for _, group in groupby(rows, itemgetter(order))
            )
            yield dict(zip(keys, key_values, strict=True)), merge_wrappers(aggregates)

    return _to_record_batches(iter_merged_wrappers())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield from batch.slice(start, SLICE_ROWS).to_pylist()


def _to_record_batches(
    partial_wrappers: Iterable[tuple[dict, Pattern]],
) -> Iterator[pa.RecordBatch]:
    defaults = {"host": "", "salt": 0, "structure": ""}
    rows = (
        defaults | keys | {"wrapper": dumps(wrapper), "expression": wrapper.notation()}
        for keys, wrapper in partial_wrappers
    )
    while batch := list(islice(rows, SLICE_ROWS)):
        yield pa.RecordBatch.from_pylist(batch)
