"""Detects training documents that are contaminated with benchmark items.

Items are split into entries of at most 32 words and indexed with BM25. Documents are split into
64-word passages. Both use 50% overlap, so a copied entry is fully contained in some passage. Each
passage is used as a query, and each retrieved item is verified by word n-gram overlap, checking the
question and answer separately and combined. The index is broadcast, so the corpus is never shuffled
and there is no key skew.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from flowlens.llm.batches import map_texts, expand_ranges, broadcast_model
from flowlens.llm.bm25 import BlockMaxIndex, Hit, build_weighted_postings
from flowlens.llm.columns import pack_row
from flowlens.llm.words import split_words
from flowlens.session import checkpoint

_ENTRY_WORDS = 32
_PASSAGES_PER_SEARCH = 1024
# The question ends at the last question mark or answer label that is followed by a word.
_QUESTION_PATTERN = r"(?is)^.*(?:\?|\banswer\s*:)(?=[^\p{L}\p{N}?]*[\p{L}\p{N}])"

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
            "item_id": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A passage retrieves an item if it scores at least ``min_score`` times an entry's BM25
    self-score. An item word overlaps if it belongs to an n-gram of ``ngram_words`` words that also
    occurs near such a passage. The question or answer counts as copied if its overlap ratio reaches
    ``min_overlap`` or its overlapping word count reaches ``plenty_words``. The same test applies to
    the whole item and, if it has no question marker, to any window of half its length. A leak
    requires at least ``min_words`` overlapping words in the copied text, to exclude chance matches.

    Items shorter than ``min_words`` require an exact word-for-word match. Those also shorter than
    one n-gram are common in ordinary prose, so they must match the entire document.
    """

    min_score: float = 0.4
    ngram_words: int = 4
    min_overlap: float = 0.6
    plenty_words: int = 25
    min_words: int = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    words_per_index: int = 1_000_000,
) -> DataFrame:
    """Add a ``leaks`` column of items found in ``text``, with scores and overlaps, best first.

    ``benchmark`` needs an integer ``item_id`` and either ``text`` or ``question`` and ``answer``.
    Item text is split after its last question mark or "Answer:", falling back to the midpoint.
    Case, punctuation and whitespace are ignored. A benchmark larger than ``words_per_index`` is
    indexed in shards of about that size. Each shard costs one pass over the documents, and sharding
    does not affect the result.

    Null and empty documents have no leaks, and long documents are not truncated. Null item fields
    are treated as empty, and items are deduplicated. All rows and columns of ``docs`` are
    preserved, including duplicate rows; an existing ``leaks`` column is overwritten. An empty
    benchmark produces no leaks.
    """
    if not 0 < rule.min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    items = checkpoint(_prepare_items(benchmark).where(F.size("words") > 0))
    num_shards = math.ceil(
        (items.agg(F.sum(F.size("words"))).first()[0] or 0) / words_per_index
    )
    postings = checkpoint(
        build_weighted_postings(_split_into_entries(items)).select(
            "entry.*", "term", "weight"
        )
    )
    docs = docs.withColumn("leaks", F.array().cast(from_arrow_type(_LEAKS_TYPE)))
    for shard in range(num_shards):
        in_shard = F.pmod("item", F.lit(num_shards)) == shard
        matcher = _LeakMatcher(
            items.where(in_shard).toArrow(), postings.where(in_shard).toArrow(), rule
        )
        # Materialize the previous pass so each executor holds only one index in memory.
        docs = checkpoint(docs) if shard else docs
        docs = docs.withColumn("leaks", F.concat("leaks", _leaks_column(docs, matcher)))
    return docs.withColumn("leaks", F.sort_array("leaks", asc=False))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks`` and return the rest unchanged."""
    packed_df = docs.select(pack_row(), "text")
    return (
        find_leaks(packed_df, benchmark, rule)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


def _prepare_items(benchmark: DataFrame) -> DataFrame:
    """Tokenize and deduplicate items. The first ``question_words`` words form the question."""
    if "text" in benchmark.columns:
        texts_df = benchmark.withColumn(
            "question", F.regexp_extract("text", _QUESTION_PATTERN, 0)
        )
    else:
        texts_df = benchmark.withColumn("text", F.concat_ws(" ", "question", "answer"))
    tokenized_df = texts_df.select(
        F.col("item_id").cast("long").alias("item_id"),
        map_texts(split_words, "array<string>").alias("words"),
        F.size(map_texts(split_words, "array<string>", "question")).alias("marked"),
    )
    question_words = F.coalesce(
        F.nullif("marked", F.lit(0)), F.ceil(F.size("words") / 2)
    )
    return tokenized_df.distinct().select(
        F.xxhash64("item_id", "words", "marked").alias("item"),
        "item_id",
        "words",
        question_words.alias("question_words"),
        (F.col("marked") == 0).alias("halved"),
    )


def _split_into_entries(items: DataFrame) -> DataFrame:
    """Split each item into evenly sized index entries with 50% overlap."""
    num_strides = 2 * F.ceil(F.size("words") / _ENTRY_WORDS)
    exploded_df = items.select(
        "*", F.explode(F.sequence(F.lit(0), num_strides - 2)).alias("number")
    )
    start, end = (
        F.floor((F.col("number") + step) * F.size("words") / num_strides)
        for step in (0, 2)
    )
    length = (end - start).cast("int")
    return exploded_df.select(
        F.struct("item", "number", length.alias("length")).alias("entry"),
        F.slice("words", (start + 1).cast("int"), length).alias("words"),
    )


def _leaks_column(docs: DataFrame, matcher: _LeakMatcher) -> Column:
    broadcast_matcher = broadcast_model(docs.sparkSession, matcher)
    return map_texts(
        lambda texts: broadcast_matcher.value.leaks(texts), from_arrow_type(_LEAKS_TYPE)
    )


class _LeakMatcher:
    """A BM25 index over one shard of items, plus their terms for n-gram verification."""

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakRule) -> None:
        # Equal-length entries have similar weights, so ordering IDs by length tightens block maxima.
        keys = np.column_stack(
            [postings[name].to_numpy() for name in ("length", "item", "number")]
        )
        entries, entry_ids = np.unique(keys, axis=0, return_inverse=True)
        terms = postings["term"].combine_chunks()
        weights = postings["weight"].to_numpy()
        self._index = BlockMaxIndex(entry_ids, terms, weights)
        self._item_of_entry = pc.index_in(
            pa.array(entries[:, 1]), items["item"]
        ).to_pylist()
        words = items["words"].combine_chunks()
        self._item_terms = self._index.term_ids(words.flatten())
        self._item_starts = words.offsets.to_pylist()
        self._question_words = items["question_words"].to_pylist()
        self._halved = items["halved"].to_pylist()
        self._item_ids = items["item_id"].to_pylist()
        self._rule = rule

    def leaks(self, texts: pa.StringArray) -> pa.Array:
        """Return the verified leaks for each text."""
        words = split_words(texts)
        terms = self._index.term_ids(words.values)
        offsets = words.offsets.to_numpy()
        doc_indices, starts, ends = _split_into_passages(offsets.astype(np.int64))
        candidates = defaultdict(list)
        for passage, entry, score in self._retrieve(terms, starts, ends):
            candidates[doc_indices[passage], self._item_of_entry[entry]].append(
                (score, starts[passage])
            )
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (row, item), hits in candidates.items():
            doc_terms = terms[offsets[row] : offsets[row + 1]]
            if overlaps := self._verify(
                item, doc_terms, {start - offsets[row] for _, start in hits}
            ):
                leaks[row].append(
                    (round(max(hits)[0], 6), *overlaps, self._item_ids[item])
                )
        return pa.array(leaks, _LEAKS_TYPE)

    def _retrieve(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[Hit]:
        """Query the index with every passage, using bounded batches even for very long texts."""
        known_positions = np.flatnonzero(terms >= 0)
        known_starts = np.searchsorted(known_positions, starts)
        counts = np.searchsorted(known_positions, ends) - known_starts
        for batch_start in range(0, len(starts), _PASSAGES_PER_SEARCH):
            batch = slice(batch_start, batch_start + _PASSAGES_PER_SEARCH)
            passages, indices = expand_ranges(known_starts[batch], counts[batch])
            hits = self._index.search(
                passages, terms[known_positions[indices]], self._rule.min_score
            )
            yield from (
                (batch_start + passage, entry, score) for passage, entry, score in hits
            )

    def _verify(
        self, item: int, doc_terms: np.ndarray, passage_starts: set[int]
    ) -> list[float] | None:
        """Return the question and answer overlap ratios, or None if the item is not leaked."""
        rule = self._rule
        question_end = self._question_words[item]
        words = self._item_terms[
            self._item_starts[item] : self._item_starts[item + 1]
        ].tolist()
        contexts = [
            doc_terms[
                max(0, start - len(words)) : start + 2 * _ENTRY_WORDS + len(words)
            ].tolist()
            for start in passage_starts
        ]
        if len(words) < rule.min_words:
            is_eligible = len(words) >= rule.ngram_words or len(words) == len(doc_terms)
            if is_eligible and _ngram_overlap_mask(words, contexts, len(words)).all():
                return [1.0, float(question_end < len(words))]
            return None
        overlaps, num_copied = [], 0
        for part in (words[:question_end], words[question_end:]):
            num_matched = int(
                _ngram_overlap_mask(
                    part, contexts, min(rule.ngram_words, len(part))
                ).sum()
            )
            overlaps.append(num_matched / max(len(part), 1))
            if overlaps[-1] >= rule.min_overlap or num_matched >= rule.plenty_words:
                num_copied += num_matched
        is_leak = num_copied >= max(rule.min_words, 1) or self._is_copied_across(
            item, words, contexts
        )
        return overlaps if is_leak else None

    def _is_copied_across(
        self, item: int, words: list[int], contexts: list[list[int]]
    ) -> bool:
        """Check the item against the overlap thresholds, ignoring the question/answer boundary."""
        rule = self._rule
        overlap_mask = _ngram_overlap_mask(
            words, contexts, min(rule.ngram_words, len(words))
        )
        prefix_sums = np.append(0, np.cumsum(overlap_mask))
        min_words = max(rule.min_words, 1)
        window_sizes = (
            [len(words), max(len(words) // 2, 1)]
            if self._halved[item]
            else [len(words)]
        )
        max_counts = [
            ((prefix_sums[size:] - prefix_sums[:-size]).max(), size)
            for size in window_sizes
        ]
        return any(
            count >= min_words
            and (count / size >= rule.min_overlap or count >= rule.plenty_words)
            for count, size in max_counts
        )


def _split_into_passages(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's document index, start and end, given the documents' word offsets."""
    counts = np.maximum((np.diff(offsets) - 1) // _ENTRY_WORDS, 1)
    doc_indices, passage_indices = expand_ranges(np.zeros_like(counts), counts)
    starts = offsets[doc_indices] + passage_indices * _ENTRY_WORDS
    return (
        doc_indices,
        starts,
        np.minimum(starts + 2 * _ENTRY_WORDS, offsets[doc_indices + 1]),
    )


def _ngram_overlap_mask(
    terms: list[int], contexts: list[list[int]], ngram_size: int
) -> np.ndarray:
    """Return a mask of the terms covered by an n-gram that also occurs in one of the contexts."""

    def ngrams(words: list[int]) -> zip:
        return zip(*(words[shift:] for shift in range(ngram_size)), strict=False)

    unmatched = set(ngrams(terms)).difference(*map(ngrams, contexts))
    starts = (i for i, ngram in enumerate(ngrams(terms)) if ngram not in unmatched)
    mask = np.zeros(len(terms), bool)
    mask[[start + shift for start in starts for shift in range(ngram_size)]] = True
    return mask
