"""Vantage-point trees over 64-bit fingerprints, with vectorized range search.

A node holds a vantage point and a median radius, and splits its fingerprints into those within
the radius and those beyond. By the triangle inequality, a query's distance to the boundary is a
lower bound on its distance to any point on the other side.

Hamming distances over 64 bits concentrate around 32, so that bound alone rarely exceeds a few bits
and prunes few branches. Instead, each level measures distance on its own bit field. Distances on
disjoint fields are additive, and so are the bounds along a path: a search with maximum distance
``r`` crosses at most ``r`` boundaries, and visits a polylogarithmic number of leaves.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np

BITS = 64
VANTAGE_TRIALS = 3


def bit_fields(depth: int) -> list[int]:
    """Return disjoint bitmasks, one per tree level, widest first.

    Widths are odd because only then can a radius split uniformly distributed points in half.
    """
    pairs, extra = divmod((BITS - depth) // 2, max(depth, 1))
    offsets = accumulate(
        (1 + 2 * (pairs + (level < extra)) for level in range(depth)), initial=0
    )
    return [(1 << high) - (1 << low) for low, high in pairwise(offsets)]


def _hamming_distances(
    points: np.ndarray, vantages: np.ndarray, mask: int
) -> np.ndarray:
    return np.bitwise_count((points ^ vantages) & np.uint64(mask)).view(np.int8)


@dataclass(frozen=True)
class Level:
    """The nodes at one tree depth. Node ``n`` has inner child ``2n`` and outer child ``2n + 1``."""

    field: int
    vantages: np.ndarray
    radii: np.ndarray

    def beyond_radius(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each point's signed distance past its node's radius; zero or less is inside."""
        return (
            _hamming_distances(points, self.vantages[nodes], self.field)
            - self.radii[nodes]
        )


def _fit_level(points: np.ndarray, nodes: np.ndarray, n_nodes: int, mask: int) -> Level:
    """Sample vantage points from each node's points and keep the most balanced split."""
    level = Level(mask, np.zeros(n_nodes, np.uint64), np.zeros(n_nodes, np.int8))
    min_imbalance = np.full(n_nodes, np.inf)
    n_bins = mask.bit_count() + 1
    for trial in range(VANTAGE_TRIALS):
        order = np.random.default_rng(trial).permutation(len(points))
        vantages = np.zeros(n_nodes, np.uint64)
        vantages[nodes[order]] = points[order]
        bins = nodes * n_bins + _hamming_distances(points, vantages[nodes], mask)
        n_within = (
            np.bincount(bins, minlength=n_nodes * n_bins)
            .reshape(n_nodes, n_bins)
            .cumsum(axis=1)
        )
        imbalance = np.abs(2 * n_within - n_within[:, -1:])
        improved = imbalance.min(axis=1) < min_imbalance
        min_imbalance[improved] = imbalance.min(axis=1)[improved]
        level.vantages[improved] = vantages[improved]
        level.radii[improved] = imbalance.argmin(axis=1)[improved]
    return level


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree. Fitting affects only leaf balance, never search results."""

    levels: tuple[Level, ...]

    @classmethod
    def fit(cls, points: np.ndarray, masks: Sequence[int]) -> "VantageTree":
        """Build a tree with one level per bitmask."""
        levels = []
        nodes = np.zeros(len(points), np.int64)
        for depth, mask in enumerate(masks):
            levels.append(_fit_level(points, nodes, 1 << depth, mask))
            nodes = 2 * nodes + (levels[-1].beyond_radius(points, nodes) > 0)
        return cls(tuple(levels))

    @property
    def leaf_count(self) -> int:
        """The number of leaves."""
        return 1 << len(self.levels)

    def most_visits(self, max_distance: int) -> int:
        """Return the maximum number of leaves that a single query can visit."""
        return sum(
            comb(len(self.levels), crossings) for crossings in range(max_distance + 1)
        )

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        return self.visits(points, 0)[1]

    def visits(
        self, queries: np.ndarray, max_distance: int, onward: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find all leaves that may contain points within ``max_distance`` of each query.

        Returns query indices, leaf indices and distance lower bounds. A bound is zero only for the
        query's own leaf. ``onward`` skips the leaves before that one, which still finds every pair
        in a self-join.
        """
        query_indices = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        bounds = np.zeros(len(queries), np.int8)
        for level in self.levels:
            margins = level.beyond_radius(queries[query_indices], nodes)
            is_outer = margins > 0
            sibling_bounds = bounds + np.maximum(margins, 1 - margins)
            in_range = sibling_bounds <= max_distance
            crossing = np.flatnonzero(
                in_range & (~is_outer | (bounds > 0)) if onward else in_range
            )
            nodes = 2 * nodes + is_outer
            query_indices = np.concatenate((query_indices, query_indices[crossing]))
            nodes = np.concatenate((nodes, nodes[crossing] ^ 1))
            bounds = np.concatenate((bounds, sibling_bounds[crossing]))
        return query_indices, nodes, bounds
