"""Compaction of chunks that no longer change into a few sorted, highly compressed files."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.clock import EPOCH, as_utc
from tickbook.plans.inventory import list_files
from tickbook.sources.commits import Commit, CommitLog, ChunksByCommit
from tickbook.sources.layout import (
    DAYS_PER_COMMIT,
    FUND_SLOTS,
    Chunk,
    between,
    batch_chunks_by_day,
    in_chunks,
)
from tickbook.sources.table import ChunkTable
from tickbook.tables import COMPACT_AFTER

MIN_TASK_BYTES = 8 * 1024**2
MAX_TASK_BYTES = 256 * 1024**2
# Sorting takes ten or more times a row's stored size in memory, so cap the row count too.
MAX_TASK_ROWS = 400_000
# A chunk with this few rows sorts in a few megabytes and is never worth splitting.
MIN_SPLIT_ROWS = 10_000
UNCOMPACTED_WRITES_THRESHOLD = 32
# Compacted data is rewritten only if it is at most this many times the size of all newer data.
MERGE_RATIO = 4


def _uncompacted_writes(writes: ChunksByCommit) -> ChunksByCommit:
    return {write: chunks for write, chunks in writes.items() if not write.bytes_before}


def _uncompacted_writes_per_chunk(table: ChunkTable) -> Counter[Chunk]:
    return Counter(
        chunk
        for chunks in _uncompacted_writes(table.log().live).values()
        for chunk in chunks
    )


def _uncompacted_sizes(table: ChunkTable, writes: ChunksByCommit) -> Counter[Chunk]:
    sizes = (
        list_files(table, _uncompacted_writes(writes))
        .groupBy("chunk_day", "fund_slot")
        .sum("file_bytes")
    )
    return Counter({(day, slot): size for day, slot, size in sizes.collect()})


def _select_compaction_candidates(
    table: ChunkTable, base_log: CommitLog, chunks: set[Chunk]
) -> tuple[ChunksByCommit, Counter[Chunk], dict[Chunk, int]]:
    """Return the writes to compact, their uncompacted sizes and each chunk's last retained version.

    Writes are scanned newest first. For each chunk, selection stops at the first compacted write
    that is much larger than all newer ones combined. A chunk's write count and its write
    amplification therefore grow logarithmically with its size.
    """
    writes = base_log.holding(chunks)
    candidates = {}
    sizes = _uncompacted_sizes(table, writes)
    retained_versions = {}
    for version, write in reversed(list(enumerate(base_log.commits, start=1))):
        live_chunks = writes.get(write, frozenset())
        for chunk in live_chunks.difference(retained_versions):
            size = write.bytes_before.get(chunk, 0)
            if size > MERGE_RATIO * sizes[chunk]:
                retained_versions[chunk] = version
            else:
                sizes[chunk] += size
        if selected_chunks := live_chunks.difference(retained_versions):
            candidates[write] = selected_chunks
    return candidates, sizes, retained_versions


def _task_count(table: ChunkTable, sizes: Counter[Chunk], row_count: int) -> int:
    """Use one task per core, unless that would split small chunks or exceed per-task limits."""
    min_tasks = math.ceil(
        max(sizes.total() / MAX_TASK_BYTES, row_count / MAX_TASK_ROWS)
    )
    max_tasks = len(sizes) + sizes.total() // MIN_TASK_BYTES
    return max(min_tasks, min(max_tasks, table.spark.sparkContext.defaultParallelism))


def _row_counts(table: ChunkTable, writes: ChunksByCommit) -> Counter[Chunk]:
    counts = table.partitioned(writes).groupBy("chunk_day", "fund_slot").count()
    return Counter({(day, slot): count for day, slot, count in counts.collect()})


def _bin_pack_chunks(
    df: DataFrame, counts: Mapping[Chunk, int], rows_per_task: int
) -> DataFrame:
    """Bin-pack whole chunks, in order, into partitions of up to ``rows_per_task`` rows."""
    entries, partition_id, partition_rows = [], 0, 0
    for (day, slot), count in sorted(counts.items()):
        if partition_rows and partition_rows + count > rows_per_task:
            partition_id, partition_rows = partition_id + 1, 0
        partition_rows += count
        entries.append(
            f"{(day - EPOCH.date()).days * FUND_SLOTS + (slot or 0)}, {partition_id}"
        )
    chunk_id = F.unix_date("chunk_day") * FUND_SLOTS + F.coalesce("fund_slot", F.lit(0))
    partition_map = F.expr(f"map({', '.join(entries)})")
    return df.where(in_chunks(counts)).repartitionById(
        partition_id + 1, partition_map[chunk_id]
    )


def stage_clustered(
    table: ChunkTable,
    writes: ChunksByCommit,
    num_tasks: int,
    counts: Counter[Chunk] | None = None,
) -> Commit:
    """Stage a rewrite of the given writes, sorted across files and with stronger compression.

    Range partitioning costs Spark an extra pass to sample the input. When ``counts`` provides
    per-chunk row counts, only chunks that exceed the per-task row target are range-partitioned.
    """
    layout = table.layout
    df = table.partitioned(writes)
    chunk_cols = layout.partition_columns
    sort_cols = layout.compact_by or layout.sort_by
    counts = counts or Counter()
    rows_per_task = math.ceil(counts.total() / num_tasks)
    large = Counter(
        {
            chunk: n
            for chunk, n in counts.items()
            if n > max(rows_per_task, MIN_SPLIT_ROWS)
        }
    )
    small = counts - large
    if not small:
        clustered = df.repartitionByRange(
            num_tasks, *chunk_cols, *sort_cols, "position"
        )
    else:
        clustered = _bin_pack_chunks(df, small, rows_per_task)
        if large:
            num_ranges = math.ceil(large.total() / rows_per_task)
            large_df = df.where(in_chunks(large))
            clustered = clustered.unionByName(
                large_df.repartitionByRange(
                    num_ranges, *chunk_cols, *sort_cols, "position"
                )
            )
    return table.write(
        clustered.select(*layout.schema.names, *chunk_cols), sort_cols, "zstd"
    )


def _compact_chunks(
    table: ChunkTable, eligible: Iterable[Chunk], days_per_commit: int
) -> set[Chunk]:
    eligible = set(eligible)
    for chunks in batch_chunks_by_day(eligible, days_per_commit):
        base_log = table.log()
        writes, sizes, retained_versions = _select_compaction_candidates(
            table, base_log, chunks
        )
        # Adopted files are not partitioned by chunk, so small chunks cannot be read separately.
        counts = (
            None
            if any(write.history for write in writes)
            else _row_counts(table, writes)
        )
        row_count = counts.total() if counts else table.read(writes).count()
        staged = stage_clustered(
            table, writes, _task_count(table, sizes, row_count), counts
        )
        table.commit(
            base_log,
            replace(staged, bytes_before=sizes, spared=retained_versions),
            chunks,
        )
    return eligible


def cutoff_day(as_of: datetime, older_than: timedelta = COMPACT_AFTER) -> date:
    """Return the first UTC day that had not ended by ``as_of - older_than``."""
    return (as_utc(as_of) - older_than).date()


def compact(
    table: ChunkTable,
    as_of: datetime,
    older_than: timedelta = COMPACT_AFTER,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> set[Chunk]:
    """Compact the days that ended at least ``older_than`` before ``as_of``; return the chunks.

    Only chunks with uncompacted files, including adopted files, are rewritten. The job is therefore
    idempotent, and an interrupted run keeps the batches it has committed. Small amounts of late
    data are compacted separately from a chunk's large files, then merged once enough accumulates.
    """
    eligible = between(
        _uncompacted_writes_per_chunk(table), None, cutoff_day(as_of, older_than)
    )
    return _compact_chunks(table, eligible, days_per_commit)


def compact_crowded(
    table: ChunkTable, limit: int = UNCOMPACTED_WRITES_THRESHOLD
) -> set[Chunk]:
    """Compact chunks with at least ``limit`` uncompacted writes, regardless of age."""
    counts = _uncompacted_writes_per_chunk(table)
    return _compact_chunks(
        table, (chunk for chunk in counts if counts[chunk] >= limit), DAYS_PER_COMMIT
    )


def read_with_compaction_status(table: ChunkTable) -> DataFrame:
    """Read the table with a ``compacted`` column that flags rows stored in compacted files."""
    writes = table.log().live
    is_compacted = F.col("write_id").isin(
        [write.write_id for write in writes if write.bytes_before]
    )
    return table.partitioned(writes).select(
        *table.layout.schema.names, is_compacted.alias("compacted")
    )
