"""Splits a batch of texts into words or code points without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Matches a character from a script without spaces (kept) or a non-ASCII separator (dropped).
_NON_ASCII_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pM\pN]"
)
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split texts into lowercase alphanumeric words. Each ideograph or kana counts as a word."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_BOUNDARY_PATTERN, r" \1 "
    )
    text_offsets, data = _get_offsets_and_data(add_prefix_and_suffix(spaced, " ", " "))
    word_mask = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    words = pa.StringArray.from_buffers(
        len(starts),
        pa.py_buffer(np.append(0, np.cumsum(ends - starts)).astype(np.int32)),
        pa.py_buffer(np.frombuffer(data, np.uint8)[word_mask]),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, text_offsets).astype(np.int32), words
    )


def add_prefix_and_suffix(
    texts: pa.StringArray, prefix: str, suffix: str
) -> pa.StringArray:
    """Add a constant prefix and suffix to each text."""
    return pc.binary_join_element_wise(prefix, texts, suffix, "")


def code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the code point count of each text."""
    _, data = _get_offsets_and_data(texts)
    flat_code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    return flat_code_points, pc.utf8_length(texts).to_numpy().astype(np.int64)


def _get_offsets_and_data(texts: pa.StringArray) -> tuple[np.ndarray, bytes]:
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, texts.offset * 4)
    return offsets - offsets[0], data_buffer[offsets[0] : offsets[-1]].to_pybytes()
