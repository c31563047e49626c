"""Filtered scans over a stored table or any DataFrame of ticks.

Spark cannot infer the day partition from a time range, or the slot from a fund. These functions
add explicit filters on the partition columns to enable partition pruning.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.clock import (
    ONE_DAY,
    ONE_MICROSECOND,
    as_utc,
    in_range,
    timestamp_lit,
    utc_day,
)
from tickbook.sources.layout import TableLayout, between, get_chunk_days, fund_slot
from tickbook.sources.table import ChunkTable
from tickbook.sources.writing import file_position

TickSource = ChunkTable | DataFrame


def _get_range_column(layout: TableLayout) -> str:
    """Return the column for range filters, preferring the finer-grained ``time`` to ``bucket``."""
    has_finer_time = layout.time_column == "bucket" and "time" in layout.schema.names
    return "time" if has_finer_time else layout.time_column


def scan(
    source: TickSource,
    fund: str | None = None,
    start: date | None = None,
    end: date | None = None,
    positions: bool = False,
) -> DataFrame:
    """Return the rows for ``fund`` in ``[start, end)``. Each filter is optional.

    ``positions`` adds a ``position`` column with each row's index in its source file.
    """
    if isinstance(source, ChunkTable):
        df = source.partitioned()
        time_column = _get_range_column(source.layout)
        if start is not None:
            df = df.where(F.col("chunk_day") >= utc_day(timestamp_lit(start)))
        if end is not None:
            df = df.where(
                F.col("chunk_day")
                <= utc_day(timestamp_lit(as_utc(end) - ONE_MICROSECOND))
            )
        if fund is not None and source.layout.by_fund:
            df = df.where(F.col("fund_slot") == fund_slot())
        df = df.drop(
            "write_id", "chunk_day", "fund_slot", *([] if positions else ["position"])
        )
    else:
        df = (
            source.withColumn("position", file_position(source))
            if positions
            else source
        )
        time_column = "time"
    if fund is not None:
        df = df.where(F.col("fund") == fund)
    return df.where(in_range(time_column, start, end))


def scan_from_edge(
    source: TickSource, fund: str, start: datetime, end: datetime, newest: bool
) -> DataFrame:
    """Scan enough of the range to include the fund's latest tick (earliest if not ``newest``).

    For a stored table, the search starts with one day and doubles until it finds a row.
    """
    if isinstance(source, ChunkTable):
        days = get_chunk_days(
            between(source.log().chunks, start.date(), end.date() + ONE_DAY)
        )
        num_days = 1
        while num_days < len(days):
            search_range = (
                (as_utc(days[-num_days]), end)
                if newest
                else (start, as_utc(days[num_days]))
            )
            df = scan(source, fund, *search_range)
            if df.count():
                return df
            num_days *= 2
    return scan(source, fund, start, end)


def scan_days(
    source: TickSource, ticks: DataFrame, positions: bool = False
) -> DataFrame:
    """Return a superset of the rows sharing a fund and day with ``ticks``, pruning other chunks."""
    if isinstance(source, ChunkTable):
        df = source.partitioned(source.log().holding(source.layout.chunks_of(ticks)))
        return df.select(
            *source.layout.schema.names, *(["position"] if positions else [])
        )
    return scan(source, positions=positions)


def scan_near(source: TickSource, probe_df: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``probe_df`` on time, and on chunk for stored tables.

    The probe's time ranges, one per day for stored tables, are pushed down to the scan.
    """
    is_table = isinstance(source, ChunkTable)
    if is_table and not source.log().live:
        return source.read()
    time_column = source.layout.time_column if is_table else "time"
    micros = F.unix_micros(time_column)
    bounds = F.min(micros).alias("first"), F.max(micros).alias("last")
    if is_table:
        day, slot = source.layout.chunk_columns()
        ranges = (
            probe_df.groupBy(day)
            .agg(F.collect_set(slot).alias("slots"), *bounds)
            .collect()
        )
        chunks = (
            (row.chunk_day, slot) for row in ranges for slot in row.slots or [None]
        )
        source = source.read(source.log().holding(chunks))
    else:
        ranges = probe_df.agg(*bounds).collect()
    template = f"`{time_column}` BETWEEN timestamp_micros({{0.first}}) AND timestamp_micros({{0.last}})"
    conditions = [template.format(row) for row in ranges if row.first is not None]
    return source.where(" OR ".join(conditions) or "false")
