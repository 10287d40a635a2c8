"""Apply vectorised functions to a text column in slices small enough to fit in the CPU cache."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

import flowlens.llm
from flowlens.llm.columns import sanitize_text

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(flowlens.llm)

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 10


def map_texts(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: DataType | str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to a text column as a scalar Arrow UDF, passing nulls as empty strings."""

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for text_slice in iter_slices(texts)])

    return apply_to_slices(sanitize_text(column))


def iter_slices(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield slices of at most ``SLICE_ROWS`` rows and ``SLICE_BYTES`` bytes plus one text."""
    sizes = pc.binary_length(texts).to_numpy() + SLICE_BYTES // SLICE_ROWS
    offsets = np.cumsum(sizes) - sizes
    boundaries = np.flatnonzero(np.diff(offsets // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end].cast(pa.string())


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size model and its code, sending them once per Python worker."""
    return spark.sparkContext.broadcast(_PickledModel(model))


class _PickledModel:
    """Wrapper that serialises a model with cloudpickle and unpickles as the model itself.

    A plain broadcast would pickle the model's class by reference, without its code.
    """

    def __init__(self, model: Any) -> None:
        self._bytes = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._bytes,)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges, returning each element's range index and value."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )
