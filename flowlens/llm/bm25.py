"""A BM25 inverted index with block-max WAND retrieval of all hits that meet a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011). Blocks
are entry ID ranges aligned across all posting lists, as in Dimopoulos, Nepomnyachiy and Suel (WSDM
2013).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.batches import expand_ranges

_K1, _B = 1.2, 0.75
_BLOCK_ENTRIES = 32
# Tolerance for floating-point error when the same weights are summed in a different order.
_ROUNDING_TOLERANCE = 1e-9

# (query ID, entry ID, score)
Hit = tuple[int, int, float]


def build_weighted_postings(entries: DataFrame) -> DataFrame:
    """Build one posting per ``entry`` and distinct ``term`` in ``words``, with its ``weight``.

    Weights are BM25 term scores, normalised to sum to 1 per entry. A query's score is therefore a
    fraction of the entry's self-match score, so one threshold works for entries of any length.
    """
    num_entries, avg_length = entries.agg(F.count("*"), F.avg(F.size("words"))).first()
    terms = entries.withColumn("length", F.size("words")).withColumn(
        "term", F.explode("words")
    )
    postings = terms.groupBy("entry", "length", "term").agg(
        F.count("*").alias("frequency")
    )
    doc_freqs = postings.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log1p((num_entries - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.col("length") / (avg_length or 1.0))
    score = idf * F.col("frequency") * (_K1 + 1) / (F.col("frequency") + length_norm)
    weight = score / F.sum(score).over(Window.partitionBy("entry"))
    return postings.join(doc_freqs, "term").select(
        "entry", "term", weight.alias("weight")
    )


class BlockMaxIndex:
    """An inverted index over zero-based entry IDs with vectorised multi-query search.

    A block holds a term's postings within one span of entry IDs, and cursors advance block by
    block. Block IDs are assigned in span order. A cursor packs a query ID (high bits) and a block
    ID (low bits) into one integer, so sorting cursors orders each query's posting lists for WAND.
    """

    def __init__(
        self, entries: np.ndarray, terms: pa.Array, weights: np.ndarray
    ) -> None:
        self.vocabulary = pc.unique(terms)
        spans, offsets = np.divmod(entries.astype(np.int64), _BLOCK_ENTRIES)
        keys = spans << 32 | self.term_ids(terms)
        order = np.argsort(keys, kind="stable")
        self._offsets = offsets[order]
        self._weights = weights[order]
        block_keys, self._size = np.unique(keys, return_counts=True)
        self._start = np.cumsum(self._size) - self._size
        self._span, self._term = _unpack_pairs(block_keys)
        self._exhausted = len(block_keys)

        self._block_max = np.maximum.reduceat(self._weights, self._start)
        term_max = np.zeros(len(self.vocabulary))
        np.maximum.at(term_max, self._term, self._block_max)
        self._list_max = term_max[self._term]

        term_order = np.argsort(self._term, kind="stable")
        list_keys = self._term[term_order] << 32 | self._span[term_order]
        self._list_keys = np.append(list_keys, np.iinfo(np.int64).max)
        self._list_blocks = np.append(term_order, self._exhausted)
        self._first = self._seek(np.arange(len(self.vocabulary)), 0)
        self._next = self._seek(self._term, self._span + 1)

    def term_ids(self, words: pa.Array) -> np.ndarray:
        """Return each word's term ID, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(words, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[Hit]:
        """Return all hits that meet the threshold, given queries as (query ID, term ID) pairs."""
        hits: list[Hit] = []
        threshold -= _ROUNDING_TOLERANCE
        cursors = np.sort(queries << 32 | self._first[terms])
        cursors = cursors[np.diff(cursors, prepend=-1) != 0]
        while len(cursors):
            queries, blocks, at_pivot = self._move_to_pivots(
                *_unpack_pairs(cursors), threshold
            )
            pivot_qids = queries[at_pivot]
            pivot_blocks = blocks[at_pivot]
            mask = (
                np.bincount(pivot_qids, self._block_max[pivot_blocks])[pivot_qids]
                >= threshold
            )
            hits += self._score(pivot_qids[mask], pivot_blocks[mask], threshold)
            blocks[at_pivot] = self._next[pivot_blocks]
            cursors = np.sort((queries << 32 | blocks)[blocks != self._exhausted])
        return hits

    def _move_to_pivots(
        self, queries: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance to each query's pivot, the first span whose upper bound meets the threshold.

        The upper bound is the sum of the posting lists' maximum weights. Returns the cursors and
        the indices of those at a pivot. If a query has no pivot, its cursors are marked exhausted.
        """
        starts = np.flatnonzero(np.append(True, queries[1:] != queries[:-1]))
        ends = np.append(starts[1:], len(queries))
        max_scores = self._list_max[blocks]
        spans = self._span[blocks]
        prefix_sums = np.cumsum(max_scores)
        idx = np.searchsorted(
            prefix_sums, prefix_sums[starts] - max_scores[starts] + threshold
        )
        pivots = np.where(idx < ends, spans.take(idx, mode="clip"), -1).repeat(
            ends - starts
        )
        lagging = np.flatnonzero(spans < pivots)
        blocks[lagging] = self._seek(self._term[blocks[lagging]], pivots[lagging])
        advanced = lagging[blocks[lagging] != self._exhausted]
        spans[advanced] = self._span[blocks[advanced]]
        blocks[pivots < 0] = self._exhausted
        return queries, blocks, np.flatnonzero(spans == pivots)

    def _score(
        self, queries: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Hit]:
        """Sum posting weights by query and entry, and return the hits that meet the threshold.

        All blocks for a given query must belong to the same span.
        """
        cursor_indices, postings = expand_ranges(
            self._start[blocks], self._size[blocks]
        )
        bins = (queries * _BLOCK_ENTRIES)[cursor_indices] + self._offsets[postings]
        scores = np.bincount(bins, self._weights[postings])
        hit_bins = np.flatnonzero(scores >= threshold)
        hit_qids, offsets = np.divmod(hit_bins, _BLOCK_ENTRIES)
        entries = (
            self._span[blocks[np.searchsorted(queries, hit_qids)]] * _BLOCK_ENTRIES
            + offsets
        )
        return zip(
            hit_qids.tolist(), entries.tolist(), scores[hit_bins].tolist(), strict=True
        )

    def _seek(self, terms: np.ndarray, spans: np.ndarray | int) -> np.ndarray:
        """Return each term's first block at or after the given span, or the exhausted sentinel."""
        positions = np.searchsorted(self._list_keys, terms << 32 | spans)
        in_list = self._list_keys[positions] >> 32 == terms
        return np.where(in_list, self._list_blocks[positions], self._exhausted)


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF
