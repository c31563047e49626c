"""Idempotent appends that deduplicate rows by key across jobs and redeliveries.

Each append also writes a ledger entry listing the keys of its rows. One commit publishes both the
rows and the entry, so they stay consistent. Entries survive compaction and corrections, so a row
that was loaded and later replaced is not loaded again. A load reads only the entries whose time
ranges overlap its own.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tickbook.operators.joins import broadcast_if_small
from tickbook.session import get_parallelism
from tickbook.sources.commits import Commit, CommitLog
from tickbook.sources.layout import Chunk, in_chunks
from tickbook.sources.scratch import cached
from tickbook.sources.table import ChunkTable
from tickbook.sources.writing import write_parquet

ROWS_PER_TASK = 2_000_000

TimeRanges = dict[str, list[int]]


@dataclass(frozen=True)
class DedupLedger:
    """A ledger's name and non-null key columns. Rows with the same key must be identical."""

    name: str
    keys: tuple[str, ...]

    @property
    def area(self) -> str:
        return f"ledgers/{self.name}"

    def listed(self, table: ChunkTable) -> list[str]:
        """Return the ledger's columns: the time column used for lookups, and the keys."""
        return list(dict.fromkeys((table.layout.time_column, *self.keys)))


def _profile_keys(
    keys: DataFrame, *group_by: str
) -> tuple[dict[tuple, int], TimeRanges]:
    """Return row counts per group and each timestamp column's min and max in epoch microseconds."""
    names = [
        field.name for field in keys.schema if isinstance(field.dataType, TimestampType)
    ]
    bounds = (
        F.array(F.min(F.unix_micros(n)), F.max(F.unix_micros(n))).alias(n)
        for n in names
    )
    groups = (
        keys.groupBy(*group_by)
        .agg(F.count("*").alias("size"), *bounds)
        .where("size > 0")
        .collect()
    )
    timestamps = {
        name: [bound for group in groups for bound in group[name]] for name in names
    }
    ranges = {
        name: [min(values), max(values)]
        for name, values in timestamps.items()
        if values
    }
    return {group[: len(group_by)]: group.size for group in groups}, ranges


def _ranges_overlap(one: TimeRanges, other: TimeRanges) -> bool:
    return all(
        one[name][0] <= other[name][1] and other[name][0] <= one[name][1]
        for name in one
    )


def _filter_to_ranges(rows: DataFrame, ranges: TimeRanges) -> DataFrame:
    for name, bounds in ranges.items():
        rows = rows.where(
            F.col(name).between(*(F.timestamp_micros(F.lit(ts)) for ts in bounds))
        )
    return rows


def _read_loaded_keys(
    table: ChunkTable,
    snapshot: CommitLog,
    ledger: DedupLedger,
    incoming_keys: DataFrame,
) -> DataFrame | None:
    """Read ledger keys in the time ranges of ``incoming_keys``; ``None`` if no entry overlaps."""
    entries = {
        c.write_id: entry
        for c in snapshot.commits
        if (entry := c.progress.get(ledger.area))
    }
    ranges = _profile_keys(incoming_keys)[1] if entries else {}
    overlapping_ids = [
        write_id
        for write_id, entry in entries.items()
        if ranges and _ranges_overlap(ranges, entry)
    ]
    if not overlapping_ids:
        return None
    paths = (table.folder(write_id, ledger.area) for write_id in overlapping_ids)
    loaded_keys = table.spark.read.schema(incoming_keys.schema).parquet(*paths)
    return _filter_to_ranges(loaded_keys, ranges).select(*ledger.keys)


def exclude_loaded_rows(
    table: ChunkTable, log: CommitLog, ledger: DedupLedger, rows: DataFrame
) -> DataFrame:
    """Return the rows not already loaded by a commit in ``log``."""
    loaded_keys = _read_loaded_keys(
        table, log, ledger, rows.select(ledger.listed(table))
    )
    return (
        rows
        if loaded_keys is None
        else rows.join(loaded_keys.hint("merge"), list(ledger.keys), "left_anti")
    )


def _salted_partition_id(salt_counts: dict[Chunk, int], keys: Sequence[str]) -> Column:
    """Build a salt that splits large chunks by key hash, keeping duplicates in one partition."""
    num_salts = F.lit(1)
    for n in set(salt_counts.values()) - {1}:
        num_salts = F.when(
            in_chunks(c for c in salt_counts if salt_counts[c] == n), n
        ).otherwise(num_salts)
    return F.pmod(F.xxhash64(*keys), num_salts)


def _stage_deduplicated(
    table: ChunkTable,
    rows: DataFrame,
    keys: Sequence[str],
    row_counts: dict[Chunk, int],
) -> Commit:
    """Stage unique rows, using one shuffle and one sort for both deduplication and file layout."""
    partition_columns = table.layout.partition_columns
    salt_counts = {
        chunk: 1 << ((n - 1) // ROWS_PER_TASK).bit_length()
        for chunk, n in row_counts.items()
    }
    num_partitions = min(get_parallelism(table.spark), 2 * sum(salt_counts.values()))
    salted_df = table.placed(rows, keys).withColumn(
        "task", _salted_partition_id(salt_counts, keys)
    )
    dedup_window = Window.partitionBy(
        *dict.fromkeys((*partition_columns, *table.layout.sort_by, *keys, "task"))
    )
    ranked_df = salted_df.repartition(
        num_partitions, *partition_columns, "task"
    ).withColumn("copy", F.row_number().over(dedup_window.orderBy("task")))
    return table.write(ranked_df.where("copy = 1").drop("task", "copy"))


def append_new(
    table: ChunkTable,
    rows: DataFrame,
    ledger: DedupLedger,
    cached_keys: DataFrame | None = None,
) -> Commit | None:
    """Atomically append rows whose keys are not in the ledger. Return ``None`` if none are new.

    The data files include the key columns even if the table schema does not. Pass ``cached_keys``,
    the cached key, time and fund columns of exactly these rows, to scan ``rows`` only once.
    """
    snapshot = table.log()
    keys = list(ledger.keys)
    ledger_columns = ledger.listed(table)
    incoming_df = rows if cached_keys is None else cached_keys
    new_keys = incoming_df.select(*ledger_columns, *table.layout.chunk_columns())
    loaded_keys = _read_loaded_keys(
        table, snapshot, ledger, incoming_df.select(ledger_columns)
    )
    if loaded_keys is not None:
        new_keys = new_keys.join(loaded_keys.hint("merge"), keys, "left_anti")
    is_cached = cached_keys is not None and loaded_keys is None
    with nullcontext() if is_cached else cached(new_keys):
        row_counts, ranges = _profile_keys(new_keys, "chunk_day", "fund_slot")
        if not row_counts:
            return None
        if loaded_keys is not None:
            # Push the time ranges down to the scan so it skips previously delivered data.
            rows = _filter_to_ranges(rows, ranges)
            rows = rows.join(
                broadcast_if_small(new_keys.select(keys)), keys, "left_semi"
            )
        staged = _stage_deduplicated(table, rows, keys, row_counts)
        write_parquet(
            new_keys.select(ledger_columns), table.folder(staged.write_id, ledger.area)
        )
        table.commit(snapshot, staged, progress={ledger.area: ranges})
    return staged
