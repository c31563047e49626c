"""Tests of SimHash fingerprints, VP-tree search and near-duplicate groups against brute force."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    random_text,
    read_sample_rows,
    arrow_to_df,
)
from tickbook.llm import neighbours, queries, simhash
from tickbook.llm.components import component_roots
from tickbook.llm.vantage import VantageTree, bit_fields


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_component_labels(points: np.ndarray, max_distance: int = 4) -> np.ndarray:
    """Label each point with the lowest index in its connected component."""
    adjacency = np.bitwise_count(points[:, None] ^ points) <= max_distance
    labels = np.arange(len(points))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(points)).min(axis=1))
    ).any():
        labels = min_labels[min_labels]
    return labels


def clustered_points(seed: int = 0) -> np.ndarray:
    """Generate random points, chains with 3 to 5 bit flips per step, and one dense cluster."""
    rng = np.random.default_rng(seed)

    def make_random_mask(bit_count: int, width: int = 64) -> int:
        return sum(1 << int(bit) for bit in rng.choice(width, bit_count, replace=False))

    points = rng.integers(0, 2**64, 900, np.uint64).tolist()
    for point in points[:60]:
        for _ in range(15):
            points.append(point := point ^ make_random_mask(rng.integers(3, 6)))
    points += [
        points[0] ^ (make_random_mask(rng.integers(1, 9), 20) << 44) for _ in range(900)
    ]
    return np.unique(np.array(points, np.uint64).view(np.int64)).view(np.uint64)


def test_search_visits_all_leaves_with_neighbours_and_prunes_most_others():
    points = clustered_points()
    tree = VantageTree.fit(points, bit_fields(11))
    assigned_leaves = tree.leaves(points)
    query_indices, visited_leaves, _ = tree.visits(points, 4, onward=True)
    visited = set(zip(query_indices.tolist(), visited_leaves.tolist(), strict=True))
    for i, j in np.argwhere(np.bitwise_count(points[:, None] ^ points) <= 4):
        assert (
            assigned_leaves[j] < assigned_leaves[i]
            or (i, assigned_leaves[j]) in visited
        )
    assert len(visited) < len(points) * tree.leaf_count / 8


@pytest.mark.parametrize(
    ("shard_size", "distance"), [(None, 4), (300, 4), (20, 4), (100, 0), (99, 7)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(shard_size, distance):
    points = clustered_points()
    signed_points = points.view(np.int64)
    fingerprints_df = arrow_to_df(pa.table({"fingerprint": signed_points})).repartition(
        3
    )
    roots = dict(
        component_roots(
            neighbours.find_spanning_edges(fingerprints_df, distance, shard_size)
        ).collect()
    )
    expected = signed_points[reference_component_labels(points, distance)]
    assert [
        roots.get(point, point) for point in signed_points.tolist()
    ] == expected.tolist()


def test_dense_cluster_is_split_across_shards_and_yields_few_edges():
    points = clustered_points()
    fingerprints_df = arrow_to_df(pa.table({"fingerprint": points.view(np.int64)}))
    batches = (
        neighbours.plan_shards(fingerprints_df, 4, 200).parcels(points).to_pylist()
    )
    shard_sizes = [
        len(batch["points"])
        for batch in batches
        if batch["bound"] == neighbours.RESIDENT
    ]
    assert sum(shard_sizes) == len(points)
    assert max(shard_sizes) < 400
    assert neighbours.find_spanning_edges(fingerprints_df, 4, 200).count() < 2 * len(
        points
    )


def test_connected_components_of_path_and_star_graphs(either_join):
    path = np.random.default_rng(1).permutation(300).tolist()
    edges = [
        *zip(path, path[1:], strict=False),
        *((2000, n) for n in range(1000, 1500)),
        (7, 7),
    ]
    left, right = zip(*edges, (5000, 5000), strict=True)
    roots = dict(
        component_roots(arrow_to_df(pa.table({"left": left, "right": right}))).collect()
    )
    star_roots = dict.fromkeys([*range(1001, 1500), 2000], 1000)
    assert roots == dict.fromkeys(range(1, 300), 0) | star_roots


ORIGINAL = random_text("original", 3000)
ROWS = [
    (5, ORIGINAL),
    *[(3, ORIGINAL.upper().replace(" ", "\n "))] * 2,
    (8, ORIGINAL + " and a tail"),
    (None, ORIGINAL),
    (5, random_text("other text under a used id", 50)),
    *[(None, random_text("nameless", 50))] * 2,
    (9, random_text("long", 70_000)),
    *enumerate(EDGE_CASE_TEXTS, 100),
]


def test_edge_case_fingerprints_and_groups_match_brute_force(either_join):
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in ROWS], np.uint64
    )
    labels = reference_component_labels(fingerprints)
    expected = Counter()
    for (doc_id, _), fingerprint, label in zip(
        ROWS, fingerprints.view(np.int64), labels, strict=True
    ):
        member_ids = [ROWS[index][0] for index in np.flatnonzero(labels == label)]
        expected[
            doc_id,
            fingerprint,
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        ] += 1
    groups_df = simhash.near_duplicate_groups(make_documents_df(ROWS))
    assert (
        to_multiset(groups_df, "doc_id", "fingerprint", "component_id", "group_size")
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(either_join):
    docs_df = make_documents_df(ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [3, 5, None, 9, 100, *range(104, 100 + len(EDGE_CASE_TEXTS))]
    assert to_multiset(deduplicated_df, "doc_id", "key") == Counter(
        (doc_id, "key") for doc_id in expected_ids
    )


def test_empty_input_produces_no_groups():
    assert simhash.near_duplicate_groups(make_documents_df([])).count() == 0
    assert simhash.drop_near_duplicates(make_documents_df([])).count() == 0


def test_simhash_groups_match_brute_force(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir), key=lambda row: row["doc_id"])
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    labels = reference_component_labels(np.array(fingerprints, np.uint64))
    assert len(set(labels)) < len(set(fingerprints))
    expected = Counter(
        (row["doc_id"], f"{fingerprint:016x}", rows[label]["doc_id"])
        for row, fingerprint, label in zip(rows, fingerprints, labels, strict=True)
    )
    groups_df = queries.simhash_groups(spark, sample_dir)
    assert to_multiset(groups_df, "doc_id", "fingerprint", "component_id") == expected
