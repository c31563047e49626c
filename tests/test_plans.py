"""Query plan tests for scalability: scan pruning, predicate pushdown, shuffle counts and skew."""

import re
from itertools import takewhile
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NAN,
    make_df,
    parse_date,
    make_feed_row,
    make_tick,
    write_parquet,
)
from tests.compare import assert_same_rows, run_duckdb
from tests.plans import executed_plan_nodes, wide_shuffle_row_counts
from tests.test_queries import REFERENCE_SQL
from tickbook import LoadRequest
from tickbook.operators import bars, grid, joins, marks, reads
from tickbook.operators.joins import broadcast_if_small
from tickbook.operators.rollups import opening_candidates, opening_rows
from tickbook.plans import loading
from tickbook.plans.compaction import stage_clustered
from tickbook.queries.catalog import QUERIES
from tickbook.schema import TICK_SCHEMA
from tickbook.session import session_settings
from tickbook.sources import ledger
from tickbook.sources.inputs import read_input, read_ticks
from tickbook.sources.table import ChunkTable

# Lower Spark's size thresholds so that test-sized partitions are treated as large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8kb",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8kb",
}
NUM_COPIES = 40_000


@pytest.fixture
def plan_of(spark, capsys):
    def get_final_plan(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.toArrow()
            df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


def replicate_row(spark, row: dict):
    columns = (F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in TICK_SCHEMA)
    return spark.range(NUM_COPIES, numPartitions=8).select(
        F.col("id").alias("mark_id"), *columns
    )


def test_daily_bars_read_three_columns_and_never_sort(spark, sample_dir, plan_of):
    plan = plan_of(bars.daily_bars(read_ticks(spark, sample_dir)))
    assert "ReadSchema: struct<time:timestamp,fund:string,base_price:float>" in plan
    assert "Sort" not in plan


@pytest.mark.parametrize(
    ("name", "filters"),
    [
        ("day_data", ["EqualTo(fund", "GreaterThanOrEqual(time", "LessThan(time"]),
        (
            "one_strike_series",
            ["EqualTo(fund", "EqualTo(expiry_date", "EqualTo(strike"],
        ),
        ("surface_slice", ["(basevol_moneyness,", "(vola_time_to_expiry,"]),
        ("snapshot_latest", ["EqualTo(fund", "EqualTo(time,ScalarSubquery"]),
        (
            "snapshot_all_funds",
            ["GreaterThanOrEqual(time,2023", "LessThanOrEqual(time,2023"],
        ),
        ("chain_as_of", ["LessThan(time", "GreaterThanOrEqual(expiry_date"]),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of, name, filters):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*", plan_of(QUERIES[name](spark, sample_dir)))
    )
    assert [expected for expected in filters if expected not in pushed_filters] == []


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("expiry_pricing", 1),
        ("put_call_parity", 1),
        ("implied_volatility", 1),
        ("strike_arbitrage", 2),
        ("smile_fit", 2),
        ("surface_calibration", 2),
        ("top_volatility_movers", 2),
        ("calendar_audit", 3),
        ("level_constancy", 4),
    ],
)
def test_ticks_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, sample_dir, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert "partial_" in plan.rpartition("Exchange")[2]


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["top_volatility_movers"](spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_grid_of_unknown_size_is_not_broadcast(spark, sample_dir, capsys):
    tables = ("load_requests", "option_marks", "underlying_marks")
    marks.requested_ticks(
        *(read_input(spark, sample_dir, name) for name in tables)
    ).explain()
    lines = capsys.readouterr().out.splitlines()

    def get_depth(line):
        return len(line) - len(line.lstrip(" :+-"))

    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            subtree = takewhile(
                lambda node, root_depth=get_depth(line): get_depth(node) > root_depth,
                lines[i + 1 :],
            )
            assert not any("Generate" in node for node in subtree)


@pytest.mark.parametrize(
    ("name_length", "join"), [(1, "BroadcastHash"), (1000, "SortMerge")]
)
def test_join_side_is_broadcast_only_within_byte_limit(plan_of, name_length, join):
    ticks_df = make_df([make_tick(fund="A" * name_length)] * 10)
    funds_df = broadcast_if_small(ticks_df.select("fund"), limit=1000)
    assert f"{join}Join" in plan_of(ticks_df.join(funds_df, "fund", "left_semi"))


@pytest.mark.parametrize(
    "name",
    ["batch_strike_series", "chain_as_of", "snapshot_all_funds", "ingest_pricing"],
)
def test_results_match_reference_with_broadcast_disabled(
    spark, awkward_dir, plan_of, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = QUERIES[name](spark, awkward_dir)
        assert "Broadcast" not in plan_of(result_df)
        assert_same_rows(result_df, run_duckdb(awkward_dir, REFERENCE_SQL[name]))


def test_batch_strike_series_prefilters_ticks_before_joining_by_day(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["batch_strike_series"](spark, awkward_dir))
    assert re.search(
        r"SortMergeJoin[^\n]*day#.*BroadcastHashJoin.*LeftSemi", plan, re.DOTALL
    )


def test_opening_rows_are_prefiltered_when_keys_exceed_broadcast_limit(
    spark, sample_dir
):
    ticks_df = read_ticks(spark, sample_dir)
    with patch.object(joins, "fits_broadcast", return_value=False):
        candidates_df = opening_candidates(ticks_df)
    assert wide_shuffle_row_counts(candidates_df) == []
    assert candidates_df.count() < ticks_df.count() / 2
    with patch.object(joins, "FILTER_BITS", 64):
        assert_same_rows(
            opening_rows(opening_candidates(ticks_df)), opening_rows(ticks_df)
        )


def test_ingest_joins_marks_once(spark, awkward_dir):
    original_write, join_nodes = ChunkTable.write, []

    def write_spy(table, df, *args):
        join_nodes.extend(executed_plan_nodes(df, "SortMergeJoin"))
        return original_write(table, df, *args)

    with (
        session_settings(spark, LARGE_DATA_CONF),
        patch.object(ChunkTable, "write", write_spy),
    ):
        stored_df = QUERIES["ingest_pricing"](spark, awkward_dir)
    assert join_nodes == wide_shuffle_row_counts(stored_df) == []


def test_both_ingest_writes_share_one_materialized_cache(spark, awkward_dir):
    cache_loaded_flags = []

    def append_spy(table, df, *args, **kwargs):
        plan = df._jdf.queryExecution().withCachedData()
        cache_loaded_flags.append(
            plan.collectLeaves().head().cacheBuilder().isCachedColumnBuffersLoaded()
        )
        return ledger.append_new(table, df, *args, **kwargs)

    with (
        patch.object(loading, "append_new", append_spy),
        patch.object(ledger, "cached", wraps=ledger.cached) as cache_spy,
    ):
        QUERIES["ingest_pricing"](spark, awkward_dir)
    assert set(cache_loaded_flags) == {True}
    assert cache_spy.call_count == 0


def test_feed_loaded_for_refresh_is_shuffled_once(spark, awkward_dir):
    original_write = ChunkTable.write
    shuffle_row_counts = []

    def write_spy(table, df, *args):
        shuffle_row_counts.extend(wide_shuffle_row_counts(df))
        return original_write(table, df, *args)

    with (
        session_settings(spark, LARGE_DATA_CONF),
        patch.object(ChunkTable, "write", write_spy),
    ):
        QUERIES["ohlc_refresh_window"](spark, awkward_dir)
    assert len(shuffle_row_counts) == 1


def test_large_upsert_shuffles_unmatched_rows_only_on_write(spark, tmp_path):
    existing_rows = [
        make_tick(strike=strike)
        for strike in (NAN, -0.0, 1.0, *map(float, range(1, 1000)))
    ]
    feed = [
        make_feed_row(n, make_tick(strike=k, price=2.0))
        for n, k in enumerate((NAN, 0.0, 1.0, 0.5))
    ]
    write_parquet(tmp_path / "raw_pricing.parquet", existing_rows)
    write_parquet(tmp_path / "pricing_feed.parquet", feed, "pricing_feed")
    original_write = ChunkTable.write
    shuffle_row_counts = []

    def write_spy(table, df, *args):
        shuffle_row_counts.extend(wide_shuffle_row_counts(df))
        return original_write(table, df, *args)

    broadcast_disabled = patch.object(joins, "fits_broadcast", return_value=False)
    with broadcast_disabled, patch.object(ChunkTable, "write", write_spy):
        merged_df = QUERIES["upsert_corrections"](spark, str(tmp_path))
    outcome_counts = dict(merged_df.groupBy("outcome").count().collect())
    assert outcome_counts == {"kept": 998, "updated": 3, "inserted": 1}
    assert_same_rows(merged_df, QUERIES["upsert_corrections"](spark, str(tmp_path)))
    assert sum(shuffle_row_counts + wide_shuffle_row_counts(merged_df)) < 1.1 * len(
        existing_rows
    )


def test_single_request_is_expanded_by_multiple_tasks(spark):
    request_df = LoadRequest(
        "AAA", parse_date("11-06"), parse_date("11-06"), num_strikes=30
    ).to_frame(spark)
    partition_counts = (
        grid.contract_grid(request_df).groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        max(count for _, count in partition_counts)
        < sum(count for _, count in partition_counts) / 3
    )


def test_hot_key_in_marks_triggers_skew_join(spark, plan_of):
    skewed_df = (
        replicate_row(spark, make_tick())
        .drop("base_price")
        .withColumn("vol_clock", F.lit(1.0))
    )
    prices_df = make_df([make_tick(mark_id=1)], "underlying_marks")
    with session_settings(spark, LARGE_DATA_CONF):
        marks_df = skewed_df.withColumn(
            "fund", F.when(F.col("mark_id") >= 0, F.col("fund"))
        )
        assert "skew=true" in plan_of(marks.option_features(marks_df, prices_df))


def test_identical_rows_are_written_sorted_and_compacted_by_multiple_tasks(
    spark, store
):
    with session_settings(spark, LARGE_DATA_CONF):
        store.ticks.append(replicate_row(spark, make_tick()))
        assert len(store.ticks.read().inputFiles()) > 3

        sorted_df = reads.day_data(store.ticks, "AAA", parse_date("11-06"))
        partition_sizes = sorted_df.rdd.mapPartitions(
            lambda rows: [sum(1 for _ in rows)]
        ).collect()
        assert max(partition_sizes) < NUM_COPIES / 3

        staged = stage_clustered(store.ticks, store.ticks.log().live, 4)
        compacted_df = store.ticks.read({staged: staged.chunks})
        assert (len(compacted_df.inputFiles()), compacted_df.count()) == (4, NUM_COPIES)
