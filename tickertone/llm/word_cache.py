"""Cache expensive per-word results within a Python worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 48 << 20
_MAX_CHUNKS = 1024


class WordCache:
    """Caches the columns that ``compute`` returns for each word, using up to ``max_bytes``."""

    def __init__(
        self,
        compute: Callable[[pa.Array], dict[str, pa.Array]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self.known = self._computed(pa.array([], pa.string()))

    def look_up(self, distinct_words: pa.Array) -> dict[str, pa.Array]:
        """Return the columns for ``distinct_words`` in input order, computing any cache misses."""
        # Probe the few requested words with the many cached ones to keep the hash table small.
        input_indices = pc.index_in(self.known["word"], value_set=distinct_words)
        cache_hits = self.known.filter(input_indices.is_valid())
        row_indices = np.full(len(distinct_words), -1)
        row_indices[input_indices.drop_null().to_numpy()] = np.arange(len(cache_hits))
        miss_indices = np.flatnonzero(row_indices < 0)
        row_indices[miss_indices] = len(cache_hits) + np.arange(len(miss_indices))

        new_entries = self._computed(distinct_words.take(miss_indices))
        self._remember(new_entries)
        results = pa.concat_tables([cache_hits, new_entries]).drop_columns("word")
        return {
            name: results[name].combine_chunks().take(row_indices)
            for name in results.column_names
        }

    def _computed(self, words: pa.Array) -> pa.Table:
        return pa.table({"word": words} | self._compute(words))

    def _remember(self, entries: pa.Table) -> None:
        """Append without copying the cache. Evict newest first, since common words appear early."""
        cached = pa.concat_tables([self.known, entries])
        while len(cached) and cached.nbytes > self._max_bytes:
            cached = cached[: len(cached) * 7 // 8]
        self.known = (
            cached.combine_chunks()
            if cached["word"].num_chunks > _MAX_CHUNKS
            else cached
        )
