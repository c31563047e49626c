"""Tests for Hilbert curve indexing, quantisation and shard assignment."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    read_sample_rows,
    arrow_to_df,
)
from tickbook.llm import queries, sharding
from tickbook.llm.hilbert import hilbert_index
from tickbook.session import session_settings
from tickbook.sources.scratch import materialize


def assert_balanced_and_contiguous(sharded_df, shard_count: int) -> None:
    assignments = sorted(
        map(tuple, sharded_df.select("shard", "slot", "curve_index").collect())
    )
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    counts = [shard_sizes[shard] for shard in range(shard_count)]
    assert max(counts) - min(counts) <= 1
    expected_slots = [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]
    assert [assignment[:2] for assignment in assignments] == expected_slots
    assert all(previous[2] <= current[2] for previous, current in pairwise(assignments))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 2), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    coordinates = [
        F.shiftright("id", bits * axis) % 2**bits for axis in range(dimensions)
    ]
    grid_df = spark.range(2 ** (dimensions * bits))
    traversal = sorted(
        grid_df.select(
            hilbert_index(coordinates, bits), F.array(*coordinates)
        ).collect()
    )
    assert [index for index, _ in traversal] == list(range(len(traversal)))
    for (_, cell), (_, next_cell) in pairwise(traversal):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell, strict=True)) == 1


@pytest.mark.parametrize("convert", [int, float, "{:09d}".format])
def test_quantise_buckets_values_by_exact_rank(convert):
    values = [convert(n**3) for n in range(300)] + [convert(1000)] * 150
    df = arrow_to_df(pa.table({"value": [*values, None]})).repartition(3)
    buckets = dict(df.select("value", sharding.quantise(df, "value", 4)).collect())

    def get_expected_bucket(value) -> int:
        midrank = sum(other < value for other in values) + values.count(value) / 2
        return int(midrank * 16 / len(values))

    assert buckets == {value: get_expected_bucket(value) for value in values} | {
        None: 0
    }


@pytest.mark.parametrize("shard_count", [1, 7, 100])
def test_edge_case_rows_are_sharded_evenly(shard_count):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(1, "again", "en", "a")] * 20,
        (None, None, "de", "b"),
    ]
    docs_df = make_documents_df(rows, (*CONFLICTING_COLUMNS, "shard"))
    sharded_df = sharding.assign_shards(
        docs_df, ("source", "lang", "n_chars"), shard_count
    )
    assert sharded_df.columns == [*docs_df.columns, "curve_index", "slot"]
    assert to_multiset(sharded_df, "doc_id", "text", "row", "run") == to_multiset(
        docs_df, "doc_id", "text", "row", "run"
    )
    assert_balanced_and_contiguous(sharded_df, shard_count)


def test_empty_input_produces_no_shards():
    assert (
        sharding.assign_shards(make_documents_df([]), ("source", "n_chars"), 4).count()
        == 0
    )


def test_skewed_key_rows_are_numbered_across_multiple_tasks(spark):
    skewed_df = materialize(
        spark.range(8000).select(F.lit(1).alias("doc_id")), "equal-rows"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = sharding.assign_shards(skewed_df, ["doc_id"], 3)
    assert len(sharded_df.inputFiles()) > 4
    assert_balanced_and_contiguous(sharded_df, 3)


def test_filter_on_any_dimension_prunes_most_shards(tmp_path):
    rng = random.Random(0)
    dimensions = ("x", "y", "z")
    columns = {name: [rng.random() for _ in range(6400)] for name in dimensions}
    df = arrow_to_df(pa.table({"doc_id": range(6400), **columns}))
    sharded_df = sharding.assign_shards(df, dimensions, 64)
    shard_stats = sharding.write_shards(
        sharded_df, str(tmp_path / "shards"), dimensions
    ).collect()
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 64
    assert {shard.n_rows for shard in shard_stats} == {100}
    for name in dimensions:
        assert (
            sum(
                shard[f"min_{name}"] <= 0.1 <= shard[f"max_{name}"]
                for shard in shard_stats
            )
            < 28
        )


def test_hilbert_shards_assigns_every_document(spark, sample_dir):
    sharded_df = queries.hilbert_shards(spark, sample_dir)
    assert_balanced_and_contiguous(sharded_df, 40)
    expected_sizes = (
        (row["doc_id"], len(row["text"].encode()) + 16)
        for row in read_sample_rows(sample_dir)
    )
    assert to_multiset(sharded_df, "doc_id", "size") == Counter(expected_sizes)
