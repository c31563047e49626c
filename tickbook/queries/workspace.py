"""Input readers and scratch store factories shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.operators.feed import filter_valid_rows
from tickbook.sources.inputs import input_path, read_feed, read_ticks
from tickbook.sources.scratch import new_scratch_path
from tickbook.store import TickStore
from tickbook.tables import TICKS, Rollup


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered pricing feed from the data directory."""
    return read_feed(spark, input_path(data_dir, "pricing_feed"))


def read_valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated feed rows that satisfy the tick table's constraints."""
    return filter_valid_rows(read_raw_feed(spark, data_dir))


def create_empty_store(spark: SparkSession) -> TickStore:
    """Create an empty store in a scratch directory."""
    return TickStore.create(spark, new_scratch_path(spark, "store"))


def create_store_with_external_history(spark: SparkSession, data_dir: str) -> TickStore:
    """Create a store that references the input tick files in place."""
    history_path = input_path(data_dir, TICKS.name)
    return TickStore.create(spark, new_scratch_path(spark, "store"), history_path)


def create_store_with_rollup(
    spark: SparkSession, data_dir: str, rollup: Rollup
) -> TickStore:
    """Create a store containing only the given rollup, built directly from the input ticks."""
    store = TickStore(spark, new_scratch_path(spark, "store"))
    store.table(rollup.layout).append(rollup.build_in_bulk(read_ticks(spark, data_dir)))
    return store


def create_store_with_copied_history(spark: SparkSession, data_dir: str) -> TickStore:
    """Create a store with a copy of the input ticks, partitioned by day and fund slot."""
    store = create_empty_store(spark)
    store.ticks.append(read_ticks(spark, data_dir))
    return store
