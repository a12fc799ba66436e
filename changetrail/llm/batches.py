"""Running NumPy code over columns of text, in blocks that keep a worker's memory bounded.

A block never splits a text, so the memory needed follows the block size or the longest text, whichever is more.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from changetrail.llm.arrays import blocks, lengths_to_offsets, lengths_to_segment_ids

BLOCK_BYTES = 1 << 20

_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())
_LIST_ITEM_BYTES = 32

# The code travels with the tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values laid end to end, and their offsets. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.Array:
    """`data` cut into consecutive values of these lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(values: pa.Array, owners: np.ndarray, n_lists: int) -> pa.ListArray:
    """`values` dealt into `n_lists` lists by their ascending `owners`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(owners, minlength=n_lists)).astype(np.int32),
        values,
    )


def flatten_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's list of `start` and `end`, as places in the texts laid end to end at `offsets`."""
    shifts = offsets[
        lengths_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    ]
    values = spans.flatten()
    return (
        values.field("start").to_numpy() + shifts,
        values.field("end").to_numpy() + shifts,
    )


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    """The size of each text, or roughly that of each list. Values of other types count as nothing."""
    if column.type in _TEXT_TYPES:
        return pc.binary_length(column).fill_null(0).to_numpy()
    if pa.types.is_list(column.type):
        return (
            column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            * _LIST_ITEM_BYTES
        )
    return np.zeros(len(column), np.int64)


def iter_text_blocks(
    columns: Iterable[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Row ranges in which the texts and lists among the `columns` together hold about `block_bytes`."""
    return blocks(
        np.sum(
            [_estimate_row_bytes(column) for column in columns], axis=0, dtype=np.int64
        ),
        block_bytes,
    )


def make_text_udf(
    kernel: Callable[..., pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
    **settings: object,
) -> Callable[..., Column]:
    """A column function that calls `kernel(*columns, **settings)` on each block of rows for a value per row."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = (
            [column[rows] for column in columns]
            for rows in iter_text_blocks(columns, block_bytes)
        )
        return pa.concat_arrays([kernel(*part, **settings) for part in parts])

    apply.__name__ = kernel.__name__
    return F.arrow_udf(apply, return_type)
