"""File listings and disk usage reports for a store, including adopted history files."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.numeric import finite_sum
from tickbook.sources.commits import ChunksByCommit
from tickbook.sources.history import get_history_file_stats
from tickbook.sources.layout import in_chunks
from tickbook.sources.table import ChunkTable, build_partition_filter
from tickbook.sources.writing import create_empty_df
from tickbook.store import TickStore
from tickbook.tables import MAINTAINED_ROLLUPS

FILE_SCHEMA = """write_id string, chunk_day date, fund_slot int,
    file_path string, file_bytes bigint, written_at timestamp_ltz"""
CHUNK_SIZE_SCHEMA = pa.schema(
    {
        "write_id": "string",
        "chunk_day": "date32",
        "slot": "int32",
        "chunk_bytes_before": "int64",
    }
)


def _tables(store: TickStore) -> list[ChunkTable]:
    return [store.ticks, *(store.table(rollup.layout) for rollup in MAINTAINED_ROLLUPS)]


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _list_folder_files(table: ChunkTable, folders: list[str]) -> DataFrame:
    if not folders:
        return create_empty_df(table.spark, FILE_SCHEMA)
    files_df = table.spark.read.load(
        folders, "binaryFile", basePath=f"{table.path}/data"
    )
    slot_expr = "fund_slot" if table.layout.by_fund else "int(NULL) AS fund_slot"
    metadata_exprs = (
        "path AS file_path",
        "length AS file_bytes",
        "modificationTime AS written_at",
    )
    return files_df.selectExpr("write_id", "chunk_day", slot_expr, *metadata_exprs)


def list_files(table: ChunkTable, chunks_by_commit: ChunksByCommit) -> DataFrame:
    """List the write id, chunk, path, size and modification time of the given commits' data files.

    The files are not opened. An adopted history file may span several chunks, in which case it is
    listed once per chunk with that chunk's share of its bytes.
    """
    managed = {
        commit: chunks
        for commit, chunks in chunks_by_commit.items()
        if not commit.history
    }
    managed_files = _list_folder_files(
        table, [table.folder(commit.write_id) for commit in managed]
    )
    history_files = (
        get_history_file_stats(table, commit)
        .where(in_chunks(chunks))
        .withColumn("write_id", F.lit(commit.write_id))
        .select(managed_files.columns)
        for commit, chunks in chunks_by_commit.items()
        if commit.history
    )
    return _union(
        [managed_files.where(build_partition_filter(managed)), *history_files]
    )


def _table_listing(table: ChunkTable) -> DataFrame:
    live = table.log().live
    join_keys = ["write_id", "chunk_day", "slot"]
    records = [
        dict(
            zip(
                CHUNK_SIZE_SCHEMA.names,
                (commit.write_id, day, slot or 0, size),
                strict=True,
            )
        )
        for commit in live
        for (day, slot), size in commit.bytes_before.items()
    ]
    compacted = table.spark.createDataFrame(
        pa.Table.from_pylist(records, CHUNK_SIZE_SCHEMA)
    )
    share = F.col("file_bytes") / F.sum("file_bytes").over(
        Window.partitionBy(*join_keys)
    )
    bytes_before = F.when(
        F.col("chunk_bytes_before").isNotNull(), share * F.col("chunk_bytes_before")
    )
    return (
        list_files(table, live)
        .withColumn("slot", F.coalesce("fund_slot", F.lit(0)))
        .join(compacted, join_keys, "left")
        .select(
            F.lit(table.layout.name).alias("table_name"),
            "chunk_day",
            "fund_slot",
            "file_path",
            "file_bytes",
            F.round(bytes_before).cast("long").alias("bytes_before"),
            "written_at",
        )
    )


def file_listing(store: TickStore) -> DataFrame:
    """Return one row per committed data file and chunk of the tick table and both rollups.

    Used for size reports. A chunk's pre-compaction size is allocated to its files in proportion to
    their current sizes.
    """
    return _union(map(_table_listing, _tables(store)))


def rollup_views(store: TickStore) -> DataFrame:
    """Map each rollup's view name to its table name in the file listing."""
    names = [rollup.name for rollup in MAINTAINED_ROLLUPS]
    return store.spark.createDataFrame(
        pa.table({"view_name": names, "table_name": names})
    )


def _table_inventory(table: ChunkTable) -> DataFrame:
    live = table.log().live
    counts = (
        table.partitioned(live)
        .groupBy("chunk_day")
        .agg(F.count("*").alias("row_count"))
    )
    sizes = (
        list_files(table, live)
        .groupBy("chunk_day")
        .agg(
            F.count_distinct("file_path").alias("files"),
            F.sum("file_bytes").alias("total_bytes"),
        )
    )
    return counts.join(sizes, "chunk_day").select(
        F.lit(table.layout.name).alias("table_name"), "*"
    )


def daily_inventory(store: TickStore) -> DataFrame:
    """Return row, file and byte counts per table and UTC day, computed from the committed files."""
    return _union(map(_table_inventory, _tables(store)))


def day_report(ticks: ChunkTable) -> DataFrame:
    """Report the tick table's history row count, summary stats and compacted size per UTC day."""
    log = ticks.log()
    is_compacted = F.col("write_id").isin(
        [commit.write_id for commit in log.live if commit.bytes_before]
    )
    ticks_by_day = ticks.partitioned(log.live).groupBy("chunk_day")
    tick_stats = ticks_by_day.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("fund").alias("funds"),
        finite_sum("price").alias("price_sum"),
    )
    files_by_day = list_files(ticks, log.live).groupBy("chunk_day")
    sizes = files_by_day.agg(
        F.bool_and(is_compacted).alias("compacted"),
        F.when(F.bool_and(is_compacted), F.sum("file_bytes")).alias("compacted_bytes"),
    )
    listings = (
        get_history_file_stats(ticks, commit)
        for commit in log.commits
        if commit.history
    )
    empty_df = create_empty_df(ticks.spark, "chunk_day date, row_count bigint")
    history_stats = _union(
        [empty_df, *(listing.select(empty_df.columns) for listing in listings)]
    )
    history_counts = history_stats.groupBy("chunk_day").agg(
        F.sum("row_count").alias("history_rows")
    )
    report = history_counts.join(tick_stats, "chunk_day", "right").join(
        sizes, "chunk_day"
    )
    return report.fillna(0, "history_rows")


def unused_folders(table: ChunkTable) -> list[str]:
    """List folders the latest version does not reference: replaced, uncommitted or in progress.

    Jobs never delete data. These folders are safe to remove once every job that started before this
    call has ended.
    """
    on_disk = table.chunk_folders("w*")
    used = {
        (commit.write_id, chunk)
        for commit, chunks in table.log().live.items()
        for chunk in chunks
    }

    def parse_write_id(path: str) -> str:
        return path.rpartition("write_id=")[2].partition("/")[0]

    return [
        path
        for path, chunk in on_disk.items()
        if (parse_write_id(path), chunk) not in used
    ]


def reclaimable_bytes(table: ChunkTable) -> int:
    """Return the number of bytes that deleting the unused folders would free."""
    return (
        _list_folder_files(table, unused_folders(table))
        .agg(F.sum("file_bytes"))
        .first()[0]
        or 0
    )
