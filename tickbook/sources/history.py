"""Registration of external Parquet files as table history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.errors import ConstraintError
from tickbook.functions.constraints import (
    VIOLATION_PREFIX,
    find_null_violation,
    has_invalid_kind,
)
from tickbook.sources import files
from tickbook.sources.commits import Commit
from tickbook.sources.table import ROW_REJECTION_MARKER, ChunkTable, new_write_id
from tickbook.sources.writing import require_columns, write_parquet

LISTINGS = "history"


def register_history(table: ChunkTable, path: str) -> None:
    """Validate external history files and register them in place. Registration is idempotent.

    The files are treated as read-only and must not change. A chunk is rewritten into the table's
    own directories when it is first compacted or corrected.
    """
    spark, base_log, path = (
        table.spark,
        table.log(),
        files.qualify_path(table.spark, path),
    )
    if any(commit.history == path for commit in base_log.commits):
        return
    require_columns(spark.read.parquet(path).columns, table.layout.schema.names)
    history_df = spark.read.schema(table.layout.schema).parquet(path)
    write_id = new_write_id()
    file_metadata = history_df.metadataColumn("_metadata")
    listing = history_df.groupBy(
        *table.layout.chunk_columns(),
        file_metadata["file_path"].alias("file_path"),
        file_metadata["file_size"].alias("whole_bytes"),
        file_metadata["file_modification_time"].alias("written_at"),
    ).agg(
        F.count("*").alias("row_count"),
        F.bool_or(has_invalid_kind()).alias("other_kind"),
    )
    if violation := find_null_violation(history_df):
        raise ConstraintError(f"{table.layout.name} {ROW_REJECTION_MARKER}{violation}")
    listing = write_parquet(listing, table.folder(write_id, LISTINGS))
    chunk_rows = (
        listing.select("chunk_day", "fund_slot", "other_kind").distinct().collect()
    )
    if any(chunk.other_kind for chunk in chunk_rows):
        raise ConstraintError(
            f"{table.layout.name} {ROW_REJECTION_MARKER}{VIOLATION_PREFIX}option_kind"
        )
    table.commit(
        base_log,
        Commit(write_id, frozenset(chunk[:2] for chunk in chunk_rows), history=path),
    )


def get_history_file_stats(table: ChunkTable, history_commit: Commit) -> DataFrame:
    """Return ``row_count`` and ``file_bytes`` (prorated by rows) per external file and chunk."""
    listing = table.spark.read.parquet(table.folder(history_commit.write_id, LISTINGS))
    file_window = Window.partitionBy("file_path")
    row_count = F.col("row_count")
    cumulative_rows = F.sum(row_count).over(
        file_window.orderBy("chunk_day", "fund_slot")
    )
    bytes_per_row = F.col("whole_bytes") / F.sum(row_count).over(file_window)
    chunk_bytes = F.round(cumulative_rows * bytes_per_row) - F.round(
        (cumulative_rows - row_count) * bytes_per_row
    )
    return listing.withColumn("file_bytes", chunk_bytes.cast("long"))
