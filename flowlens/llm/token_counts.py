"""Computes exact token counts with a compiled transducer, without materialising the tokens.

Texts of any length are split into short chunks that are processed in parallel. A chunk's state map
gives its token count and exit state for any entry state. Maps compose associatively, so a parallel
prefix scan (Ladner and Fischer, JACM 1980) gives the running total at each chunk's end, and a
text's count is the difference of two totals. Spark distributes the texts across tasks, and no
shuffle is needed.
"""

from __future__ import annotations

import copy
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from flowlens.llm.batches import map_texts, broadcast_model
from flowlens.llm.transducer import NOTHING, START_STATE, CountingTransducer
from flowlens.llm.words import code_points, add_prefix_and_suffix

# A state map is stored as four integers. Only the chunk's head, up to the first boundary that no
# token can span, depends on the entry state; the rest always emits ``count`` tokens and ends in
# state ``exit``. Without such a boundary, the head covers the whole chunk and ``exit`` is _OPEN.
_STATE_MAP = np.dtype(
    [(name, np.int64) for name in ("start", "head_end", "count", "exit")]
)
_OPEN = -1

# Texts whose counts differ if a model normalises, trims spaces or has no byte fallback.
_PROBE_TEXTS = [
    " two  spaces ",
    "Unbelievably Mixed Case",
    "ﬁ Ａ\t\n",
    "\U00010437\x00",
    "<s>1",
]


def count_tokens(
    docs: DataFrame, model_file: str, *, chunk_length: int = 96
) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` using SentencePiece BPE with byte fallback.

    BOS and EOS tokens are not counted, and special token strings are treated as ordinary text. The
    model file is read on the driver, and unsupported model types are rejected.

    Null or empty text has zero tokens, and long text is never truncated. All rows and columns are
    preserved, including duplicate rows, but an existing ``n_tokens`` column is overwritten. Empty
    input produces an empty result.
    """
    transducer = broadcast_model(docs.sparkSession, compile_tokenizer(model_file))

    def count_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(count_slice_tokens(transducer.value, texts, chunk_length))

    return docs.withColumn("n_tokens", map_texts(count_batch, "long"))


def compile_tokenizer(model_file: str) -> CountingTransducer:
    """Compile a model into a transducer and validate that their counts match on the probe texts."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    transducer = CountingTransducer.from_model(model)
    counts = count_slice_tokens(
        copy.copy(transducer), pa.array(_PROBE_TEXTS), chunk_length=8
    )
    if counts.tolist() != [len(model.encode(text)) for text in _PROBE_TEXTS]:
        raise ValueError(
            f"{model_file} is not a BPE model with byte fallback and no normalisation"
        )
    return transducer


def count_slice_tokens(
    transducer: CountingTransducer, texts: pa.Array, chunk_length: int
) -> np.ndarray:
    """Return the token count of each text in a slice."""
    if not len(texts):
        return np.zeros(0, np.int64)
    # The tokenizer prepends a space to non-empty text. A non-emitting symbol separates the texts.
    codepoints, lengths = code_points(add_prefix_and_suffix(texts, " ", "\0"))
    text_ends = np.cumsum(lengths)
    symbols, boundaries = transducer.begin(codepoints)
    symbols[text_ends - 1] = symbols[text_ends[lengths == 2] - 2] = NOTHING

    ends = np.union1d(np.arange(chunk_length, len(symbols), chunk_length), text_ends)
    state_maps = _build_state_maps(
        transducer, symbols, boundaries, np.append(0, ends[:-1]), ends
    )
    totals = _prefix_scan(
        state_maps, partial(_compose_state_maps, transducer, symbols)
    )["count"]
    return np.diff(totals[np.searchsorted(ends, text_ends)], prepend=0)


def _build_state_maps(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    boundaries: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    head_ends = np.minimum(
        np.append(boundaries, len(symbols))[np.searchsorted(boundaries, starts)], ends
    )
    exit_states, counts = transducer.run(
        symbols, np.full(len(starts), START_STATE), head_ends, ends
    )
    state_maps = np.empty(len(starts), _STATE_MAP)
    state_maps["start"], state_maps["head_end"], state_maps["count"] = (
        starts,
        head_ends,
        counts,
    )
    state_maps["exit"] = np.where(head_ends < ends, exit_states, _OPEN)
    return state_maps


def _compose_state_maps(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
) -> np.ndarray:
    """Compose the state maps of adjacent segments pairwise, applying ``first`` then ``second``."""
    composed = second.copy()
    composed["start"] = first["start"]
    has_exit = first["exit"] != _OPEN
    first, second = first[has_exit], second[has_exit]
    states, head_counts = transducer.run(
        symbols, first["exit"], second["start"], second["head_end"]
    )
    composed["head_end"][has_exit] = first["head_end"]
    composed["count"][has_exit] += first["count"] + head_counts
    composed["exit"][has_exit] = np.where(
        second["exit"] == _OPEN, states, second["exit"]
    )
    return composed


def _prefix_scan(items: np.ndarray, combine: Callable[..., np.ndarray]) -> np.ndarray:
    """Run an inclusive scan with a vectorised associative function (O(log n) calls, 2n work)."""
    prefixes = items.copy()
    if len(items) > 1:
        prefixes[1::2] = _prefix_scan(combine(items[:-1:2], items[1::2]), combine)
        prefixes[2::2] = combine(prefixes[1:-1:2], items[2::2])
    return prefixes
