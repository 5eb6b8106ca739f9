"""Ragged array helpers: n variable-length lists stored as a flat value array and n + 1 offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

WHITE_SPACE = b"\t\n\v\f\r "


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    return np.where(
        np.diff(offsets) > 0, np.add.reduceat(np.append(values, 0), offsets[:-1]), 0
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_lists(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Pack each list into a single binary or string value."""
    byte_offsets = pa.array(values.itemsize * offsets.astype(np.int64), pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def unpack_lists(
    array: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat values and offsets, treating nulls as empty."""
    array = array.cast(pa.binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(
        offsets or bytes(4), np.int32, len(array) + 1, 4 * array.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on whitespace and ASCII ``separators``. Return words and offsets."""
    data, offsets = unpack_lists(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalised = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    parts = pc.ascii_split_whitespace(pack_lists(normalised, offsets, pa.string()))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )
