"""Split Arrow batches into chunks to limit Python worker memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertone.runtime import use_small_batches as use_small_batches

CHUNK_BYTES = 6 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 512


def chunk_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``budget``. An oversized item gets its own slice."""
    cumulative_costs = np.concatenate([[0], np.cumsum(costs, dtype=np.int64)])
    start = 0
    while start < len(costs):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` without splitting individual texts."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def iter_text_chunks(
    batches: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in order, in chunks of about ``max_bytes``, replacing nulls with empty strings."""
    for texts in batches:
        for chunk in text_chunk_slices(texts, max_bytes):
            yield texts[chunk].fill_null("")


def split_text(
    text: AnyStr, separator: AnyStr, length: int = 1 << 16
) -> Iterator[AnyStr]:
    """Split a text losslessly into chunks of about ``length``, breaking only at ``separator``."""
    start = 0
    while (end := text.find(separator, start + length)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes without decoding them first."""
    return texts.cast(pa.large_binary()).to_pylist()
