"""Size reports over a file listing, and row profiles of stored chunks.

A listing has one row per data file: ``table_name``, ``chunk_day``, ``fund_slot``, ``file_bytes``
and ``bytes_before``, which is null unless compaction wrote the file.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions.numeric import ColumnOrName, finite_sum
from tickbook.functions.sizes import format_size


def _size_aggregates() -> list[Column]:
    total_bytes = F.coalesce(F.sum("file_bytes"), F.lit(0))
    return [
        F.count("*").alias("files"),
        total_bytes.alias("total_bytes"),
        format_size(total_bytes).alias("size"),
    ]


def table_size(listing: DataFrame, table_name: str) -> DataFrame:
    """Return one row with the table's file count, total bytes and human-readable size."""
    return listing.where(F.col("table_name") == table_name).agg(*_size_aggregates())


def rollup_sizes(listing: DataFrame, views: DataFrame) -> DataFrame:
    """Return the sizes of rollups with files; ``views`` maps ``view_name`` to ``table_name``."""
    sizes = listing.groupBy("table_name").agg(*_size_aggregates())
    return views.join(sizes, "table_name").select(
        "view_name", "files", "total_bytes", "size"
    )


def compression_stats(listing: DataFrame, table_name: str) -> DataFrame:
    """Report, per chunk of a table, whether any files are compacted and the space saved."""
    compacted_files = F.count("bytes_before")
    before_bytes = F.sum("bytes_before")
    after_bytes = F.sum(F.when(F.col("bytes_before").isNotNull(), F.col("file_bytes")))
    status = F.when(compacted_files > 0, "Compressed").otherwise("Uncompressed")
    return (
        listing.where(F.col("table_name") == table_name)
        .groupBy("chunk_day", "fund_slot")
        .agg(
            F.count("*").alias("files"),
            compacted_files.alias("compacted_files"),
            status.alias("compression_status"),
            F.sum("file_bytes").alias("total_bytes"),
            before_bytes.alias("before_bytes"),
            after_bytes.alias("after_bytes"),
            F.try_divide(before_bytes, after_bytes).alias("ratio"),
        )
    )


def maintenance_backlog(
    listing: DataFrame, views: DataFrame, tick_table: str, compaction_cutoff: date
) -> DataFrame:
    """List the chunks overdue for maintenance, with the affected file count and bytes.

    Tick chunks before ``compaction_cutoff`` are ``not_compacted`` if compaction missed them, and
    have ``late_files`` if rows arrived after compaction. Chunks of unknown tables are ``orphaned``.
    """
    is_uncompacted = F.col("bytes_before").isNull()
    is_tick_table = F.col("table_name") == tick_table
    is_overdue = ~is_tick_table | (
        is_uncompacted & (F.col("chunk_day") < compaction_cutoff)
    )
    finding = (
        F.when(~is_tick_table, "orphaned")
        .when(F.bool_and(is_uncompacted), "not_compacted")
        .otherwise("late_files")
    )
    chunks = listing.groupBy("table_name", "chunk_day", "fund_slot").agg(
        finding.alias("finding"),
        F.count_if(is_overdue).alias("files"),
        F.sum(F.when(is_overdue, F.col("file_bytes"))).alias("total_bytes"),
    )
    return chunks.where(F.col("files") > 0).join(views, "table_name", "left_anti")


def row_profile(ticks: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute the row count, time span and price sum per group to check a rewrite for data loss."""
    return ticks.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        finite_sum("price").alias("price_sum"),
    )
