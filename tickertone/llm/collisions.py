"""Query-aware LSH collision counting within one block of vectors (Huang et al., VLDB 2015).

Vectors are sorted along each of many random projections. A vector collides with a query in a
projection if it lies in a window centred on the query. Widening the windows replaces rehashing with
wider buckets (virtual rehashing), and only vectors that reach the collision threshold are scored.

For inner product search, a shard's vectors are scaled by their maximum norm and lifted onto the unit
sphere with an extra coordinate, so that a larger inner product corresponds to a smaller distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

_SMALLEST_SHARD, _LARGEST_SHARD = 256, 4096
_NORM_RATIO = 0.7
_PAGES = 128
_DIAMETER = 2.0
_ROUNDING = 1e-6
_PRODUCT_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Parameters for a collision-counting search.

    At radius r, a window has half-width ``window`` * r. The radius starts at ``first_radius`` and
    is multiplied by ``growth`` until it contains k verified vectors. ``miss_chance`` is the collision
    threshold's false negative rate for a vector at the full radius; it is lower for closer vectors.
    """

    projections: int = 256
    window: float = 1.5
    first_radius: float = 0.25
    growth: float = 1.25
    miss_chance: float = 0.03
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.projections, self.window, self.first_radius) <= 0
            or self.growth <= 1
        ):
            raise ValueError("The settings must be positive, and the growth above 1.")

    @property
    def threshold(self) -> int:
        collision_prob = math.erf(self.window / math.sqrt(2))
        mean = self.projections * collision_prob
        margin = NormalDist().inv_cdf(self.miss_chance) * math.sqrt(
            mean * (1 - collision_prob)
        )
        return max(int(mean + margin), 1)

    def search(
        self, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, top_k: TopK
    ) -> None:
        """Build an index over the vectors and run a single search."""
        BlockIndex(vectors, ids, self).search(queries, top_k)


class BlockIndex:
    """A reusable index of sorted projections for a block of vectors, sharded by norm."""

    def __init__(
        self, vectors: np.ndarray, ids: np.ndarray, config: CollisionSearchConfig
    ):
        self._vectors = vectors
        self._ids = ids
        self._settings = config
        shape = config.projections, vectors.shape[1] + 1
        self._directions = np.random.default_rng(config.seed).standard_normal(shape)
        self._shards = [
            (shard_rows, SortedProjections(vectors[shard_rows], self._directions))
            for shard_rows in _shards(_norms(vectors), ids)
        ]

    def search(self, queries: np.ndarray, top_k: TopK) -> None:
        """Update ``top_k`` with each query's colliding vectors. Their dimensions need not match."""
        query_norms = _norms(queries)
        dim = self._vectors.shape[1]
        queries = np.pad(
            queries[:, :dim], [(0, 0), (0, max(dim - queries.shape[1], 0))]
        )
        centres = self._directions[:, :-1] @ (queries / query_norms[:, None]).T
        for shard_rows, shard in self._shards:
            for query_rows, local_rows in self._candidates(
                shard, centres, query_norms, top_k
            ):
                rows = shard_rows[local_rows]
                top_k.offer(
                    query_rows,
                    self._ids[rows],
                    _inner_products(queries, query_rows, self._vectors, rows),
                )

    def _candidates(
        self,
        shard: SortedProjections,
        centres: np.ndarray,
        query_norms: np.ndarray,
        top_k: TopK,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield new (query, shard row) pairs, growing the radius until it covers the k-th result."""
        config = self._settings

        def kth_cosine() -> np.ndarray:
            return top_k.floor / query_norms / shard.scale

        def kth_distance() -> np.ndarray:
            return np.sqrt(np.maximum(2 - 2 * kth_cosine(), 0)) + _ROUNDING

        target_radius = kth_distance()
        radius = np.where(
            np.isfinite(target_radius), target_radius, config.first_radius
        )
        active = np.flatnonzero(kth_cosine() <= 1 + _ROUNDING)
        seen = np.zeros((len(radius), shard.n_words), np.uint64)
        while len(active):
            half_width = np.where(
                radius[active] < _DIAMETER, config.window * radius[active], np.inf
            )
            candidates = threshold_bitsets(
                shard.windows(centres[:, active], half_width), config.threshold
            )
            unseen = candidates & ~seen[active]
            seen[active] |= unseen
            has_unseen = unseen.any(axis=1)
            bits = np.unpackbits(
                unseen[has_unseen].view(np.uint8), axis=1, bitorder="little"
            )
            query_rows, local_rows = np.divmod(
                np.flatnonzero(bits.view(bool)), bits.shape[1]
            )
            yield active[has_unseen][query_rows], local_rows
            target_radius = kth_distance()
            active = active[
                radius[active] < np.minimum(target_radius[active], _DIAMETER)
            ]
            radius = np.minimum(radius * config.growth, target_radius)


class SortedProjections:
    """A shard's vectors sorted along each projection and split into pages, like B-tree leaves.

    Each page boundary stores a prefix bitset of the vectors before it, so the vectors in any
    window are the difference of two bitsets.
    """

    def __init__(self, vectors: np.ndarray, directions: np.ndarray):
        norms = _norms(vectors)
        self.scale = norms.max()
        self.n_words = math.ceil(len(vectors) / 64)
        lifted = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        projected = directions @ lifted.T
        order = np.argsort(projected, axis=1)
        projected = np.take_along_axis(projected, order, axis=1)

        page_ids = np.arange(len(vectors)) // math.ceil(len(vectors) / _PAGES)
        self._firsts = projected[:, np.flatnonzero(np.diff(page_ids, prepend=-1))]
        self._lasts = projected[:, np.flatnonzero(np.diff(page_ids, append=-1))]
        bitsets = np.zeros((len(directions), page_ids[-1] + 2, self.n_words), np.uint64)
        indices = np.arange(len(directions))[:, None], page_ids + 1, order // 64
        bits = np.uint64(1) << (order % 64).astype(np.uint64)
        np.add.at(
            bitsets.ravel(),
            np.ravel_multi_index(indices, bitsets.shape).ravel(),
            bits.ravel(),
        )
        self._before = np.cumsum(bitsets, axis=1, out=bitsets)

    def windows(
        self, centres: np.ndarray, half_width: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, per projection, each query's bitset of vectors in pages overlapping its window."""
        for prefixes, page_mins, page_maxes, centre in zip(
            self._before, self._firsts, self._lasts, centres
        ):
            start = np.searchsorted(page_maxes, centre - half_width, "left")
            stop = np.searchsorted(page_mins, centre + half_width, "right")
            yield prefixes.take(stop, axis=0) ^ prefixes.take(start, axis=0)


class TopK:
    """Running top-k results per query, with ties broken by smaller id. ``floor`` is the k-th score."""

    def __init__(self, k: int, n_queries: int, query_ids: np.ndarray | None = None):
        self._k, self._own_ids = k, query_ids
        self.queries = self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.floor = np.full(n_queries, -np.inf)
        self.n_verified = 0

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.n_verified += len(queries)
        is_eligible = scores >= self.floor[queries]
        if self._own_ids is not None:
            is_eligible &= ids != self._own_ids[queries]
        queries = np.append(self.queries, queries[is_eligible])
        ids = np.append(self.ids, ids[is_eligible])
        scores = np.append(self.scores, scores[is_eligible])
        order = np.lexsort([ids, -scores, queries])
        rank = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_rows = order[rank < self._k]
        kth_rows = order[rank == self._k - 1]
        self.queries, self.ids, self.scores = (
            queries[top_rows],
            ids[top_rows],
            scores[top_rows],
        )
        self.floor[queries[kth_rows]] = scores[kth_rows]


def threshold_bitsets(bitsets: Iterator[np.ndarray], threshold: int) -> np.ndarray:
    """Return the bits that are set in at least ``threshold`` of the bitsets.

    Counters are bit-sliced (one bitset per binary digit), so each word operation updates 64 at once.
    """
    bit_planes: list[list[np.ndarray]] = []

    def carry_save_add(position: int, bits: np.ndarray) -> None:
        if position == len(bit_planes):
            bit_planes.append([])
        bit_planes[position].append(bits)
        if len(bit_planes[position]) == 3:
            a, b, c = bit_planes[position]
            partial_sum = a ^ b
            bit_planes[position] = [partial_sum ^ c]
            carry_save_add(position + 1, a & b | partial_sum & c)

    for bits in bitsets:
        carry_save_add(0, bits)
    zero = np.zeros_like(bit_planes[0][0])
    meets_threshold, position = ~zero, 0
    while position < len(bit_planes):
        if len(bit_planes[position]) == 2:
            carry_save_add(position, zero)
        plane = bit_planes[position][0]
        meets_threshold = (
            plane & meets_threshold
            if threshold >> position & 1
            else plane | meets_threshold
        )
        position += 1
    return zero if threshold >> position else meets_threshold


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, scaling by the largest component to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _shards(norms: np.ndarray, ids: np.ndarray) -> Iterator[np.ndarray]:
    """Shard rows by descending norm, so lifting does not cluster low-norm vectors at one pole."""
    remaining = np.lexsort([ids, -norms])
    while len(remaining):
        has_similar_norm = (
            norms[remaining[:_LARGEST_SHARD]] >= _NORM_RATIO * norms[remaining[0]]
        )
        shard_rows, remaining = np.split(
            remaining, [max(has_similar_norm.sum(), _SMALLEST_SHARD)]
        )
        yield shard_rows


def _inner_products(
    a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs. Identical rows give exactly equal results."""
    products = np.empty(len(a_rows))
    batch_size = max(_PRODUCT_BATCH_SIZE // a.shape[1], 1)
    for start in range(0, len(a_rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (
            a.take(a_rows[batch], axis=0) * b.take(b_rows[batch], axis=0)
        ).sum(axis=1)
    return products
