"""Map Python functions over Arrow batches without materialising a whole batch as Python objects."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

_CHUNK_VALUES = 64


def map_values(
    values: pa.Array, func: Callable[[pa.Scalar], object], return_type: pa.DataType
) -> pa.Array:
    """Apply ``func`` to each value and return the results as an array of ``return_type``.

    Short strings use several times more memory in Python, so results are converted in small chunks.
    """
    chunks = (
        values.slice(start, _CHUNK_VALUES)
        for start in range(0, len(values), _CHUNK_VALUES)
    )
    results = [
        pa.array([func(value) for value in chunk], return_type) for chunk in chunks
    ]
    return pa.concat_arrays(results) if results else pa.array([], return_type)
