"""Hamming-distance neighbour search over fingerprints, using a distributed vantage-point tree.

The top of the tree is fitted on a bounded sample and partitions the fingerprints into shards. Each
fingerprint is indexed in one shard (as a resident) and sent as a query to the later shards whose
boundaries it is close to. A task builds the rest of the tree from a shard's residents and streams
the queries through it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.batches import list_array
from tickbook.llm.vantage import VantageTree, bit_fields

LEAF_SIZE = 16
MIN_SHARD_SIZE = 1 << 12
MAX_SHARD_SIZE = 1 << 20
SHARDS_PER_CORE = 2
SAMPLES_PER_SHARD = 64
MAX_SAMPLE = 1 << 20
SHARD_VISIT_BATCH_SIZE = 1 << 21
LEAF_VISIT_BATCH_SIZE = 1 << 17
# Sentinel distance bound for a shard's residents, so that they sort before its queries.
RESIDENT = -1


@dataclass(frozen=True)
class ShardPlan:
    """The top of the tree. Leaf ``n`` maps to shards ``first_shard[n]:first_shard[n + 1]``.

    A leaf has multiple shards only if a dense cluster prevented an even split.
    """

    top: VantageTree
    first_shard: np.ndarray
    lower_fields: list[int]
    max_distance: int

    def parcels(self, points: np.ndarray) -> pa.RecordBatch:
        """Group points by target shard, as residents or queries, and by distance bound."""
        query_indices, leaves, bounds = self.top.visits(
            points, self.max_distance, onward=True
        )
        queries = points[query_indices]
        shard_counts = np.diff(self.first_shard)[leaves]
        hashes = (queries * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).view(
            np.int64
        )
        shard_offsets = np.where(bounds == 0, hashes % shard_counts, 0)
        fanout = shard_counts - shard_offsets
        visits = np.repeat(np.arange(len(queries)), fanout)
        replicas = np.arange(len(visits)) - (np.cumsum(fanout) - fanout)[visits]
        shards = (self.first_shard[leaves] + shard_offsets)[visits] + replicas
        shard_bounds = np.where(
            (bounds[visits] == 0) & (replicas == 0), RESIDENT, bounds[visits]
        )
        group_keys = (shards << 8) + (shard_bounds - RESIDENT)
        order = np.argsort(group_keys)
        _, starts, sizes = np.unique(
            group_keys[order], return_index=True, return_counts=True
        )
        return pa.record_batch(
            {
                "shard": shards[order[starts]],
                "bound": shard_bounds[order[starts]].astype(np.int8),
                "points": list_array(sizes, queries[visits[order]].view(np.int64)),
            }
        )


def _tree_depth(num_points: int, leaf_size: int) -> int:
    return max(0, (num_points - 1) // leaf_size).bit_length()


def plan_shards(
    points: DataFrame, max_distance: int, shard_size: int | None = None
) -> ShardPlan:
    """Fit the top of the tree on at most ``MAX_SAMPLE`` fingerprints, targeting 64 per shard."""
    count = points.count()
    if shard_size is None:
        target_size = count // (
            SHARDS_PER_CORE * points.sparkSession.sparkContext.defaultParallelism
        )
        shard_size = min(MAX_SHARD_SIZE, max(MIN_SHARD_SIZE, target_size))
    top_depth = _tree_depth(count, shard_size)
    fields = bit_fields(max(top_depth, _tree_depth(count, LEAF_SIZE)))
    sample_size = min(MAX_SAMPLE, SAMPLES_PER_SHARD << top_depth)
    stride = count // sample_size + 1
    sampled = points.where(F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0).limit(
        MAX_SAMPLE
    )
    sample = np.sort(sampled.toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    top_tree = VantageTree.fit(sample, fields[:top_depth])
    estimated_sizes = (
        np.bincount(top_tree.leaves(sample), minlength=top_tree.leaf_count) * stride
    )
    first_shard = np.concatenate(
        ([0], np.cumsum(np.maximum(1, estimated_sizes // shard_size)))
    )
    return ShardPlan(top_tree, first_shard, fields[top_depth:], max_distance)


class Shard:
    """A vantage-point tree of a shard's residents, with a union-find of connected components."""

    def __init__(self, residents: np.ndarray, plan: ShardPlan) -> None:
        self.max_distance = plan.max_distance
        residents = np.sort(residents)
        self.tree = VantageTree.fit(residents, plan.lower_fields)
        leaves = self.tree.leaves(residents)
        order = np.argsort(leaves, kind="stable")
        self.residents = residents[order]
        self.leaf_starts = np.searchsorted(
            leaves[order], np.arange(self.tree.leaf_count + 1)
        )
        self.parents = np.arange(len(residents))
        self.runs = sliding_window_view(
            np.pad(self.residents, (0, LEAF_SIZE), "edge"), LEAF_SIZE
        )

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self.parents[nodes]
        while (self.parents[roots] != roots).any():
            roots = self.parents[nodes] = self.parents[roots]
        return roots

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self.parents, np.maximum(left, right), np.minimum(left, right)
            )

    def _near_pairs(
        self, queries: np.ndarray, radius: int, forward_only: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of queries and neighbouring residents, scanning leaves in fixed windows.

        A window may overlap the next leaf, which is safe because every distance is exact.
        """
        query_indices, leaves, _ = self.tree.visits(queries, radius, forward_only)
        starts = self.leaf_starts[leaves]
        ends = self.leaf_starts[leaves + 1]
        while len(starts):
            differences = self.runs[starts]
            differences ^= queries[query_indices, None]
            matches = np.flatnonzero(np.bitwise_count(differences) <= self.max_distance)
            rows, offsets = np.divmod(matches, LEAF_SIZE)
            yield query_indices[rows], np.minimum(
                starts[rows] + offsets, len(self.residents) - 1
            )
            pending = np.flatnonzero(starts + LEAF_SIZE < ends)
            query_indices = query_indices[pending]
            starts = starts[pending] + LEAF_SIZE
            ends = ends[pending]

    def _anchors(
        self, queries: np.ndarray, radius: int, forward_only: bool
    ) -> np.ndarray:
        """Union each query's neighbouring residents and return the index of one, or -1 if none."""
        neighbours = np.full(len(queries), -1)
        for query_indices, resident_indices in self._near_pairs(
            queries, radius, forward_only
        ):
            is_unassigned = neighbours[query_indices] < 0
            neighbours[query_indices[is_unassigned]] = resident_indices[is_unassigned]
            self._unite(neighbours[query_indices], resident_indices)
        return neighbours

    def links(self, queries: np.ndarray, bound: int) -> pa.RecordBatch:
        """Return edges from each query with a neighbour to that neighbour's component root."""
        radius = self.max_distance - max(bound, 0)
        batch_size = max(1, LEAF_VISIT_BATCH_SIZE // self.tree.most_visits(radius))
        neighbours = np.concatenate(
            [
                self._anchors(
                    queries[start : start + batch_size], radius, bound == RESIDENT
                )
                for start in range(0, len(queries), batch_size)
            ]
        )
        return self._rooted(queries[neighbours >= 0], neighbours[neighbours >= 0])

    def _rooted(self, points: np.ndarray, neighbours: np.ndarray) -> pa.RecordBatch:
        roots = self.residents[self._roots(neighbours)]
        is_non_root = points != roots
        return pa.record_batch(
            {
                "left": points[is_non_root].view(np.int64),
                "right": roots[is_non_root].view(np.int64),
            }
        )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        bounds = batch["bound"].to_numpy()
        starts = np.flatnonzero(
            np.diff(shards, prepend=-1) | np.diff(bounds, prepend=0)
        )
        for start, stop in zip(starts, [*starts[1:], len(shards)], strict=False):
            points = batch["points"][start:stop].flatten().to_numpy().view(np.uint64)
            yield int(shards[start]), int(bounds[start]), points


def _search_shards(
    batches: Iterator[pa.RecordBatch], plan: ShardPlan
) -> Iterator[pa.RecordBatch]:
    for _, shard_group in groupby(_unpack_batches(batches), itemgetter(0)):
        shard = None
        for bound, bound_group in groupby(shard_group, itemgetter(1)):
            if bound == RESIDENT:
                shard = Shard(
                    np.concatenate([points for *_, points in bound_group]), plan
                )
            elif shard is not None:
                yield from (shard.links(points, bound) for *_, points in bound_group)
        # Emit resident edges last, so they also reflect components merged by incoming queries.
        if shard is not None:
            yield shard.links(shard.residents, RESIDENT)


def find_spanning_edges(
    points: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges (``left``, ``right``) spanning the connected components of the neighbour graph.

    ``points`` must be a materialized table of distinct, non-null ``fingerprint`` values. Every pair
    within ``max_distance`` is found, but a shard emits at most one edge per fingerprint, so dense
    clusters do not produce quadratic output. ``shard_size`` affects only performance: larger shards
    mean fewer queries to shuffle, but longer tasks.
    """
    points = points.select("fingerprint")
    plan = plan_shards(points, max_distance, shard_size)
    batch_size = max(1, SHARD_VISIT_BATCH_SIZE // plan.top.most_visits(max_distance))

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            for start in range(0, len(fingerprints), batch_size):
                yield plan.parcels(fingerprints[start : start + batch_size])

    return (
        points.mapInArrow(
            route_to_shards, "shard bigint, bound tinyint, points array<bigint>"
        )
        .repartitionById(int(plan.first_shard[-1]), F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "bound")
        .mapInArrow(
            lambda batches: _search_shards(batches, plan), "left bigint, right bigint"
        )
    )
