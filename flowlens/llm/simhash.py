"""Groups near-duplicate texts by SimHash, with covering locality-sensitive hashing.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (STOC 2002), and Pagh,
"Locality-sensitive Hashing without False Negatives" (SODA 2016).

Fingerprints are deduplicated before the search. An oversized bucket is split with a new covering
family over its unmasked bits, roughly halving those bits, so no edge is lost and no task compares
more than ``bucket_limit`` fingerprints at once. Each bucket emits a spanning forest rather than all
matching pairs.
"""

from __future__ import annotations

from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.batches import map_texts
from flowlens.llm.columns import pack_row
from flowlens.operators.components import connected_components
from flowlens.operators.joins import broadcast_if_small, join_strategy
from flowlens.session import checkpoint, create_literal_df

FINGERPRINT_BITS = 64
_SIGNED_BIT_MASKS = [
    *(1 << bit for bit in range(FINGERPRINT_BITS - 1)),
    -(1 << FINGERPRINT_BITS - 1),
]
# A covering family has 2 ** (distance + 1) - 1 masks, so larger distances are impractical.
_MAX_HAMMING_DISTANCE = 7
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 512,
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. ``bucket_limit`` affects only the query plan.

    Long text is never truncated. Null, empty and blank texts have fingerprint zero and are grouped
    like any other. Duplicate rows are preserved. A row with a null id is still part of the graph;
    its component id is null only if every id in the group is null. Other columns are ignored, and
    empty input produces an empty result.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_limit)
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("size")
    )
    component_ids = checkpoint(groups.filter(F.col("size") > 1).drop("size"))
    return members.join(broadcast_if_small(component_ids), "root", "left").select(
        "doc_id", "fingerprint", F.coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 512,
) -> DataFrame:
    """Deduplicate to one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the minimum ``doc_id`` (nulls last) is kept. Ties are broken by text hash, and any
    remaining ties arbitrarily.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_limit)
    groups = members.groupBy("root").agg(
        F.min("identity").alias("keeper"), F.count("*").alias("n")
    )
    canonical_keys = checkpoint(groups.filter(F.col("n") > 1).drop("n"))
    duplicate_keys = checkpoint(
        members.join(broadcast_if_small(canonical_keys), "root")
        .groupBy("identity", (F.col("identity") == F.col("keeper")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
        .select("identity", "stays")
    )
    strategy = join_strategy(duplicate_keys)
    rows = docs.select(pack_row(), _row_key())
    unique_rows = rows.join(duplicate_keys.hint(strategy), "identity", "left_anti")
    tied_rows = rows.join(
        duplicate_keys.filter("stays").hint(strategy), "identity", "left_semi"
    )
    return unique_rows.unionByName(tied_rows.dropDuplicates(["identity"])).select(
        "row.*"
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed SimHash by bitwise majority vote over the XXH64 hashes of word shingles.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(width)), strict=False)
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(42))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while hashes := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def build_covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Build a covering family of signed bit masks that all include ``base_mask``.

    For any ``max_distance`` bits outside ``base_mask``, at least one mask excludes all of them.

    Each free bit is assigned a non-zero binary vector of dimension ``max_distance + 1``. Mask v
    includes the bits whose vector has an odd dot product with v. With fewer vectors than
    dimensions, some v is orthogonal to all of them, and its mask excludes their bits. Every mask
    has more bits set than ``base_mask``, provided that more than ``max_distance`` bits are free.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = list(
        zip((bit for bit in _SIGNED_BIT_MASKS if not base_mask & bit), cycle(vectors))
    )
    return sorted(
        {
            base_mask
            | sum(bit for bit, vector in free_bits if (vector & v).bit_count() % 2)
            for v in vectors
        }
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Find spanning edges that connect all distinct fingerprint pairs within ``max_distance``."""
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_HAMMING_DISTANCE}")

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def build_forests(buckets: pa.Array) -> pa.Array:
        forests = [
            _span(np.sort(bucket.values.to_numpy()), max_distance) for bucket in buckets
        ]
        return pa.array(
            forests, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()}))
        )

    edges = create_literal_df(fingerprints.sparkSession, "a long, b long")
    initial_masks = F.lit(build_covering_masks(max_distance)).cast("array<long>")
    entries = fingerprints.withColumn("mask", F.explode(initial_masks))
    is_leaf = (F.col("size") <= bucket_limit) | (
        FINGERPRINT_BITS - F.bit_count("mask") <= max_distance
    )
    while True:
        collisions = _find_bucket_collisions(entries)
        buckets = collisions.filter(is_leaf).groupBy("mask", "key")
        members = buckets.agg(F.collect_list("fingerprint").alias("members"))
        edges = edges.union(members.select(F.inline(build_forests("members"))))
        if (
            entries := _split_oversized_buckets(
                collisions.filter(~is_leaf), max_distance
            )
        ) is None:
            return edges


def _find_bucket_collisions(entries: DataFrame) -> DataFrame:
    """Return the entries that share a bucket, with the bucket's ``key`` and ``size``."""
    keyed = entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    bucket_sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("size"))
    collision_buckets = checkpoint(bucket_sizes.filter(F.col("size") > 1))
    return checkpoint(
        keyed.join(broadcast_if_small(collision_buckets), ["mask", "key"])
    )


def _split_oversized_buckets(entries: DataFrame, max_distance: int) -> DataFrame | None:
    """Rebucket entries with masks that cover their free bits, or return None for empty input."""
    masks = [mask for (mask,) in entries.select("mask").distinct().collect()]
    if not masks:
        return None
    families = [(mask, build_covering_masks(max_distance, mask)) for mask in masks]
    families_df = create_literal_df(
        entries.sparkSession, "mask long, family array<long>", families
    )
    joined = entries.join(broadcast_if_small(families_df), "mask")
    return joined.select("fingerprint", F.explode("family").alias("mask")).distinct()


def _span(members: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Return edges from each fingerprint in a sorted bucket to its local component's minimum."""
    unsigned = members.view(np.uint64)
    adjacency = np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    roots, prev_roots = adjacency.argmax(axis=1), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        roots = np.where(adjacency, roots[roots], len(members)).min(axis=1)
    non_root = members[roots] != members
    return list(
        zip(members[non_root].tolist(), members[roots[non_root]].tolist(), strict=True)
    )


def _row_key() -> Column:
    """Build a row key that disambiguates duplicate or null ids and sorts the row to keep first."""
    is_null_id = F.col("doc_id").isNull().alias("no_id")
    return F.struct(is_null_id, "doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "identity"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``root`` (its component's minimum fingerprint)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.StringArray) -> pa.Array:
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded_texts], pa.int64()
        )

    hashed = docs.select(
        _row_key(), map_texts(compute_fingerprints, "long").alias("fingerprint")
    )
    rows = checkpoint(hashed)
    edges = find_spanning_edges(
        rows.select("fingerprint").distinct(), max_distance, bucket_limit
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    joined = rows.join(broadcast_if_small(roots), "fingerprint", "left")
    return joined.withColumns(
        {"doc_id": F.col("identity.doc_id"), "root": F.coalesce("root", "fingerprint")}
    )
