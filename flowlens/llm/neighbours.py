"""Approximate nearest neighbour search using stable projections and a chi-square stopping test.

See Sun, Wang, Qin, Zhang and Lin, "SRS: Solving c-Approximate Nearest Neighbor Queries in High
Dimensional Euclidean Space with a Tiny Index" (VLDB 2014). Under m Gaussian projections, the ratio
of projected to true squared distance is chi-square with m degrees of freedom. Candidates are
therefore verified in order of projected distance. The search stops once a point closer than the
current k-th neighbour would already have been visited with the requested confidence.

Vectors are hash-partitioned by id into bounded shards, and queries into blocks, so duplicate
vectors cause no skew and neither input is broadcast. Each block searches each shard's index, in
rounds that cover increasingly many shards. Each query's current k-th neighbour bounds the next
round, enabling early termination and pruning worse candidates before the shuffle. The number of
candidates per query therefore grows logarithmically with the number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.batches import broadcast_model
from flowlens.llm.kd_tree import KdTree, squared_norms
from flowlens.session import checkpoint, create_literal_df

_MIN_SHARDS = 8
_ROUND_GROWTH_FACTOR = 8
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_FIRST_STEP, _LARGEST_STEP = 16, 1024
# Projections of identical vectors can differ by rounding error but must match at distance zero.
_ROUNDING_TOLERANCE = 1e-24


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    *,
    projections: int = 12,
    confidence: float = 0.95,
    values_per_task: int = 1 << 23,
    seed: int = 0,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The
    score is the double-precision Euclidean distance between the original vectors, with ties broken
    by the smaller id. Each true neighbour is found with probability at least ``confidence``; at 1
    the search is exact. A shard or block holds up to roughly ``values_per_task`` components.

    A query is compared with vectors of the same dimension, excluding those with the same id. Rows
    are dropped if their id is null or their vector is null, zero or has a null or non-finite
    component. Duplicate vector ids and query ids are deduplicated, keeping the minimum distance.
    Queries without candidates produce no rows, so empty inputs return an empty DataFrame.
    """
    if k < 1 or projections < 2 or projections % 2 or not 0 < confidence <= 1:
        raise ValueError(
            "k must be positive, projections even and confidence in (0, 1]"
        )
    vectors_df = _filter_valid_vectors(vectors_df)
    queries_df = _filter_valid_vectors(queries_df)
    num_shards = max(_MIN_SHARDS, _parts(vectors_df, values_per_task))
    num_blocks = _parts(queries_df, values_per_task)
    threshold = chi_square_quantile(confidence, projections)
    searcher_bc = broadcast_model(
        vectors_df.sparkSession, _ShardSearcher(k, projections, threshold, seed)
    )

    def search_shard(
        key: tuple, vector_table: pa.Table, query_table: pa.Table
    ) -> pa.Table:
        return searcher_bc.value.run(key[0].as_py(), vector_table, query_table)

    group_keys = ("shard", "block", "length")
    shards_df = vectors_df.withColumn("shard", _hash_partition_id(num_shards))
    query_blocks_df = queries_df.withColumn("block", _hash_partition_id(num_blocks))
    top_k_df = _first(create_literal_df(vectors_df.sparkSession, _CANDIDATE_SCHEMA), k)
    for shard_ids in _iter_search_rounds(num_shards):
        top_k_df = checkpoint(top_k_df) if shard_ids.start else top_k_df
        round_df = shards_df.filter(F.col("shard").between(shard_ids[0], shard_ids[-1]))
        vector_groups = round_df.withColumn(
            "block", _explode_partition_ids(range(num_blocks))
        ).groupBy(*group_keys)
        query_groups = (
            _with_kth_neighbour(query_blocks_df, top_k_df, k)
            .withColumn("shard", _explode_partition_ids(shard_ids))
            .groupBy(*group_keys)
        )
        candidates_df = vector_groups.cogroup(query_groups).applyInArrow(
            search_shard, _CANDIDATE_SCHEMA
        )
        top_k_df = _first(candidates_df.unionByName(top_k_df.drop("rank")), k)
    return top_k_df


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if ``exact_df`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(*join_keys).join(
        retrieved_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined_df.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the inverse CDF for even degrees of freedom, whose tail is a finite Poisson sum."""
    if probability == 1:
        return math.inf
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        half_mid = (low + high) / 4
        tail = math.exp(-half_mid) * sum(
            half_mid**n / math.factorial(n) for n in range(dof // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail < probability else (low, 2 * half_mid)
        )
    return high


@dataclass(frozen=True)
class _Query:
    """A query and its k-th neighbour from earlier rounds, used to prune candidates."""

    vector: np.ndarray
    id: int
    kth_score: float
    kth_id: int


@dataclass(frozen=True)
class _ShardSearcher:
    """Searches one shard. ``reach`` is the chi-square quantile of the stopping test."""

    k: int
    projections: int
    reach: float
    seed: int

    def run(
        self, shard_id: int, vector_table: pa.Table, query_table: pa.Table
    ) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        if not len(vector_table) or not len(query_table):
            return schema.empty_table()
        ids = vector_table["vec_id"].to_numpy()
        vectors = _to_matrix(vector_table)
        projection_matrix = np.random.default_rng(
            [self.seed, shard_id]
        ).standard_normal((vectors.shape[1], self.projections))
        tree = KdTree(vectors @ projection_matrix)
        results = []
        query_fields = (
            query_table[name].to_pylist() for name in ("vec_id", "kth_score", "kth_id")
        )
        for query in map(_Query, _to_matrix(query_table), *query_fields):
            candidates = _iter_growing_batches(
                tree.nearest_first(query.vector @ projection_matrix)
            )
            top_k_ids, scores = self._verify(candidates, query, ids, vectors)
            results.append((np.full(len(top_k_ids), query.id), top_k_ids, scores))
        result_table = pa.table(
            [*map(np.concatenate, zip(*results, strict=True))], schema=schema
        )
        grouped = result_table.group_by(["query_id", "vec_id"], use_threads=False)
        return grouped.aggregate([("score", "min")]).rename_columns(
            {"score_min": "score"}
        )

    def _verify(
        self,
        candidates: Iterator[tuple[np.ndarray, np.ndarray]],
        query: _Query,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        top_k_ids, scores = ids[:0], np.empty(0)
        kth_score, kth_id = query.kth_score, query.kth_id
        tolerance = _ROUNDING_TOLERANCE * (query.vector @ query.vector)
        for rows, projected_sq_dists in candidates:
            rows = rows[(projected_sq_dists - tolerance) / self.reach <= kth_score**2]
            if not len(rows):
                break
            distances = np.sqrt(squared_norms(vectors[rows] - query.vector))
            candidate_ids = ids[rows]
            is_better = (distances < kth_score) | (
                (distances == kth_score) & (candidate_ids < kth_id)
            )
            is_better &= candidate_ids != query.id
            if is_better.any():
                top_k_ids, scores = self._best(
                    np.append(top_k_ids, candidate_ids[is_better]),
                    np.append(scores, distances[is_better]),
                )
            if len(scores) == self.k:
                kth_score, kth_id = scores[-1], top_k_ids[-1]
        return top_k_ids, scores

    def _best(
        self, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, scores))
        _, first_indices = np.unique(ids[order], return_index=True)
        top_k_indices = order[np.sort(first_indices)[: self.k]]
        return ids[top_k_indices], scores[top_k_indices]


def _iter_growing_batches(
    candidates: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield growing batches, starting small because the search radius shrinks quickly at first."""
    size = _FIRST_STEP
    for rows, projected_sq_dists in candidates:
        while len(rows):
            yield rows[:size], projected_sq_dists[:size]
            rows = rows[size:]
            projected_sq_dists = projected_sq_dists[size:]
            size = min(2 * size, _LARGEST_STEP)


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
        F.size("embedding").alias("length"),
    )


def _parts(df: DataFrame, values_per_task: int) -> int:
    num_values = df.agg(F.sum("length")).first()[0]
    return math.ceil((num_values or 1) / values_per_task)


def _iter_search_rounds(num_shards: int) -> Iterator[range]:
    start, end = 0, _MIN_SHARDS
    while start < num_shards:
        yield range(start, min(end, num_shards))
        start, end = end, end * _ROUND_GROWTH_FACTOR


def _first(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _with_kth_neighbour(
    queries_df: DataFrame, top_k_df: DataFrame, k: int
) -> DataFrame:
    """Add each query's current k-th neighbour, defaulting to a bound that accepts any candidate."""
    kth_df = (
        top_k_df.filter(F.col("rank") == k)
        .drop("rank")
        .toDF("vec_id", "kth_id", "kth_score")
    )
    joined_df = queries_df.join(kth_df.hint("merge"), "vec_id", "left")
    return joined_df.fillna({"kth_id": np.iinfo(np.int64).max, "kth_score": math.inf})


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(partition_ids: range) -> Column:
    return F.explode(F.sequence(F.lit(partition_ids[0]), F.lit(partition_ids[-1])))
