"""Partitioned Parquet tables with atomic commits.

On-disk layout::

    <table>/data/write_id=<id>/chunk_day=2023-11-06/fund_slot=7/part-*.parquet
    <table>/commits/0000000012.json

Spark handles partition discovery and pruning. This module never deletes or overwrites a file, so
jobs can be interrupted safely and readers get snapshot isolation. A table supports one writer at
a time; a conflicting writer fails instead of overwriting the other's commit.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property, reduce
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from tickbook.errors import ConcurrentWriteError, ConstraintError
from tickbook.functions.clock import ONE_DAY, in_range, utc_day
from tickbook.functions.constraints import VIOLATION_PREFIX, is_valid, violation_reason
from tickbook.sources import files
from tickbook.sources.commits import Commit, CommitLog, ChunksByCommit
from tickbook.sources.layout import (
    Chunk,
    TableLayout,
    get_chunk_days,
    fund_slot,
    in_chunks,
)
from tickbook.sources.writing import (
    SPARK_FAILURES,
    conform_to_schema,
    file_position,
    create_empty_df,
    with_retries,
    write_settings,
)

CHUNK_FOLDER = re.compile(r"chunk_day=(?P<day>[\d-]+)(/fund_slot=(?P<slot>\d+))?$")
GLOB_CHARACTERS = frozenset("*?[]{}\\`")
PARTITION_FIELDS = (
    StructField("write_id", StringType()),
    StructField("chunk_day", DateType()),
    StructField("fund_slot", IntegerType()),
)
LONG_BACKLOG_THRESHOLD = 100
ROW_REJECTION_MARKER = "refused a row: "


def new_write_id() -> str:
    """Generate a unique write ID, prefixed so Spark cannot infer a numeric partition type."""
    return f"w{uuid4().hex}"


def build_partition_filter(chunks_by_commit: ChunksByCommit) -> Column:
    """Build a partition filter that excludes the unselected chunks of each given commit."""
    is_excluded = F.when(F.lit(False), False)
    for commit, chunks in chunks_by_commit.items():
        if excluded_chunks := commit.chunks - chunks:
            is_excluded = is_excluded.when(
                F.col("write_id") == commit.write_id, in_chunks(excluded_chunks)
            )
    return ~is_excluded.otherwise(False)


class ChunkTable:
    """A Parquet table backed by a commit log. Created empty if it does not exist when opened."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        if GLOB_CHARACTERS.intersection(path):
            raise ValueError(
                f"Spark would read {path} as a pattern; choose a plainer path"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._log = CommitLog()
        self._listed: tuple[int, DataFrame] | None = None
        if not self.log().commits:
            self.commit(self._log)

    def log(self) -> CommitLog:
        """Refresh and return the commit log, including commits from other writers."""
        entries = self._entries_after(self._log.version)
        if any(
            entry.get("columns", self._columns) != self._columns for entry in entries
        ):
            raise ConstraintError(f"{self.path} holds a table with other columns")
        if entries:
            self._log = CommitLog((*self._log.commits, *map(Commit.from_json, entries)))
        return self._log

    def folder(self, write_id: str, subdir: str = "data") -> str:
        """Return the directory for a write's data or metadata files."""
        return f"{self.path}/{subdir}/write_id={write_id}"

    def chunk_folders(self, write_id: str) -> dict[str, Chunk]:
        """Map a write's partition directories on disk to chunks, whether committed or not."""
        pattern = "".join(f"/{name}=*" for name in self.layout.partition_columns)
        matches = map(
            CHUNK_FOLDER.search, files.glob(self.spark, self.folder(write_id) + pattern)
        )
        return {
            match.string: (
                date.fromisoformat(match["day"]),
                match["slot"] and int(match["slot"]),
            )
            for match in matches
        }

    def partitioned(self, chunks_by_commit: ChunksByCommit | None = None) -> DataFrame:
        """Read all committed rows or the given chunks, with partition columns and ``position``."""
        if chunks_by_commit is None:
            # Spark lists files when it creates a relation, so reuse it until the next commit.
            log = self.log()
            if self._listed is None or self._listed[0] != log.version:
                self._listed = log.version, self.partitioned(log.live)
            return self._listed[1]
        managed_chunks = {
            c: chunks for c, chunks in chunks_by_commit.items() if not c.history
        }
        external_dfs = [
            self._adopted(c, chunks_by_commit[c]) for c in chunks_by_commit if c.history
        ]
        return reduce(
            DataFrame.unionByName, external_dfs, self._written(managed_chunks)
        )

    def read(self, chunks_by_commit: ChunksByCommit | None = None) -> DataFrame:
        """Read all committed rows, or only the given chunks."""
        return self.partitioned(chunks_by_commit).drop(
            "write_id", "chunk_day", "fund_slot", "position"
        )

    def placed(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Conform ``df`` to the table schema plus ``extra_columns`` and add partition columns.

        If the layout enforces constraints, invalid rows raise an error on evaluation.
        """
        day = utc_day(self.layout.time_column)
        if self.layout.checked:
            constraint_error = F.raise_error(
                F.concat(F.lit(ROW_REJECTION_MARKER), violation_reason())
            )
            day = F.when(is_valid(), day).otherwise(constraint_error)
        extra_fields = [
            df.schema[name]
            for name in extra_columns
            if name not in self.layout.schema.names
        ]
        schema = StructType([*self.layout.schema, *extra_fields])
        prepared_df = conform_to_schema(df, schema).withColumn("chunk_day", day)
        return (
            prepared_df.withColumn("fund_slot", fund_slot())
            if self.layout.by_fund
            else prepared_df
        )

    def write(
        self, df: DataFrame, sort_by: Sequence[str] = (), codec: str = "snappy"
    ) -> Commit:
        """Write the output of ``placed`` to a new, uncommitted directory without repartitioning."""
        partition_columns = self.layout.partition_columns
        sorted_df = df.sortWithinPartitions(
            *partition_columns, *(sort_by or self.layout.sort_by)
        )

        def attempt_write() -> Commit:
            write_id = new_write_id()
            writer = sorted_df.write.partitionBy(*partition_columns)
            try:
                with write_settings(self.spark):
                    writer.parquet(self.folder(write_id), compression=codec)
            except SPARK_FAILURES as exc:
                violation = re.search(
                    f"{ROW_REJECTION_MARKER}{VIOLATION_PREFIX}[a-z_,]+", str(exc)
                )
                if violation:
                    raise ConstraintError(
                        f"{self.layout.name} {violation[0]}"
                    ) from None
                raise
            return Commit(write_id, frozenset(self.chunk_folders(write_id).values()))

        return with_retries(attempt_write, f"write to {self.layout.name}")

    def stage(self, df: DataFrame) -> Commit:
        """Prepare and write rows without committing, rebalancing large chunks across tasks."""
        return self.write(
            self.placed(df).hint("rebalance", *self.layout.partition_columns)
        )

    def commit(
        self,
        snapshot: CommitLog,
        staged: Commit | None = None,
        replaces: Iterable[Chunk] = (),
        progress: Mapping[str, Any] | None = None,
    ) -> CommitLog:
        """Atomically commit a staged write and progress. ``snapshot`` is the log the job read."""
        commit = replace(
            staged or Commit(), replaces=frozenset(replaces), progress=progress or {}
        )
        entry = {"version": snapshot.version + 1, **commit.to_json()}
        if not snapshot.commits:
            entry["columns"] = self._columns
        try:
            files.publish_json(self.spark, self._commit_path(entry["version"]), entry)
        except FileExistsError:
            raise ConcurrentWriteError(
                f"another job has changed {self.layout.name}"
            ) from None
        self._log = CommitLog((*snapshot.commits, commit))
        return self._log

    def append(self, df: DataFrame) -> None:
        """Append rows atomically, matching columns by name."""
        staged = self.stage(df)
        self.commit(self.log(), staged)

    @cached_property
    def _columns(self) -> str:
        return self.layout.schema.simpleString()

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _entries_after(self, version: int) -> list[dict[str, Any]]:
        """Read log entries after ``version``, using Spark to fetch a long backlog in parallel."""
        prefetched, entries = {}, []
        if files.exists(
            self.spark, self._commit_path(version + LONG_BACKLOG_THRESHOLD)
        ):
            lines = self.spark.read.text(f"{self.path}/commits").collect()
            prefetched = {
                entry["version"]: entry
                for entry in (json.loads(line) for (line,) in lines)
            }
        for next_version in count(version + 1):
            path = self._commit_path(next_version)
            if next_version not in prefetched and not files.exists(self.spark, path):
                return entries
            entries.append(
                prefetched.get(next_version) or files.read_json(self.spark, path)
            )

    def _written(self, chunks_by_commit: ChunksByCommit) -> DataFrame:
        schema = StructType([*self.layout.schema, *PARTITION_FIELDS])
        if not chunks_by_commit:
            return create_empty_df(self.spark, schema).withColumn(
                "position", F.expr("0L")
            )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(
            *(self.folder(commit.write_id) for commit in chunks_by_commit)
        )
        return df.withColumn("position", file_position(df)).where(
            build_partition_filter(chunks_by_commit)
        )

    def _adopted(self, commit: Commit, chunks: frozenset[Chunk]) -> DataFrame:
        history_df = self.spark.read.schema(self.layout.schema).parquet(commit.history)
        df = history_df.select(
            "*",
            F.lit(commit.write_id).alias("write_id"),
            *self.layout.chunk_columns(),
            file_position(history_df).alias("position"),
        )
        if chunks == commit.chunks:
            return df
        days = get_chunk_days(chunks)
        time_filter = in_range(self.layout.time_column, days[0], days[-1] + ONE_DAY)
        return df.where(time_filter & in_chunks(chunks))
