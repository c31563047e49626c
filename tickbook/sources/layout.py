"""Table layout definitions and partitioning helpers.

A *chunk* is a Spark partition directory, keyed by UTC day and, for large tables, by one of 16
fund hash buckets (*slots*).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbook.functions.clock import EPOCH, utc_day

FUND_SLOTS = 16
# The slot depends only on the fund name, which may contain any characters.
FUND_SLOT_SQL = f"int(crc32(binary(fund)) % {FUND_SLOTS})"
# Six weeks covers all late-arriving feed data, so routine maintenance fits in one commit.
DAYS_PER_COMMIT = 42

Chunk = tuple[date, int | None]


def fund_slot() -> Column:
    """Return an expression that hashes ``fund`` to its slot."""
    return F.expr(FUND_SLOT_SQL)


def get_chunk_days(chunks: Iterable[Chunk]) -> list[date]:
    """Return the distinct days of the given chunks in ascending order."""
    return sorted({day for day, _ in chunks})


def between(
    chunks: Iterable[Chunk], start: date | None, end: date | None
) -> set[Chunk]:
    """Return the chunks with ``start <= day < end``; ``None`` means unbounded."""
    return {
        chunk for chunk in chunks if (start or date.min) <= chunk[0] < (end or date.max)
    }


def batch_chunks_by_day(
    chunks: Iterable[Chunk], days_per_batch: int = DAYS_PER_COMMIT
) -> Iterator[set[Chunk]]:
    """Yield chunks in batches of days, so a long job can shuffle and commit each separately."""
    chunks = set(chunks)
    for days in batched(get_chunk_days(chunks), days_per_batch):
        yield {chunk for chunk in chunks if days[0] <= chunk[0] <= days[-1]}


def in_chunks(chunks: Iterable[Chunk]) -> Column:
    """Return a predicate matching the given chunks on ``chunk_day`` and ``fund_slot``."""
    chunk_ids = (
        (day - EPOCH.date()).days * FUND_SLOTS + (slot or 0) for day, slot in chunks
    )
    in_list = ", ".join(map(str, sorted(chunk_ids)))
    chunk_id_sql = f"unix_date(chunk_day) * {FUND_SLOTS} + coalesce(fund_slot, 0)"
    return F.expr(f"{chunk_id_sql} IN ({in_list})" if in_list else "false")


@dataclass(frozen=True)
class TableLayout:
    """A table's name, schema and physical layout."""

    name: str
    schema: StructType
    time_column: str
    """The timestamp column whose UTC day determines a row's chunk."""
    sort_by: tuple[str, ...]
    """Sort order within files; filters on the leading columns can skip row groups and pages."""
    compact_by: tuple[str, ...] | None = None
    """Sort order after compaction, if different from ``sort_by``."""
    by_fund: bool = False
    """Whether each day is subpartitioned by fund slot."""
    checked: bool = False
    """Whether rows must satisfy the tick table's constraints."""

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return ("chunk_day", "fund_slot") if self.by_fund else ("chunk_day",)

    def chunk_columns(self) -> tuple[Column, Column]:
        """Return ``chunk_day`` and ``fund_slot`` columns; the slot is null unless ``by_fund``."""
        slot = fund_slot() if self.by_fund else F.lit(None).cast("int")
        return utc_day(self.time_column).alias("chunk_day"), slot.alias("fund_slot")

    def chunks_of(self, df: DataFrame) -> set[Chunk]:
        """Collect the distinct chunks in ``df``, at most 16 per calendar day."""
        return set(map(tuple, df.select(*self.chunk_columns()).distinct().collect()))

    def within(self, df: DataFrame, chunks: Iterable[Chunk]) -> DataFrame:
        """Filter ``df`` to the rows in the given chunks."""
        return (
            df.select("*", *self.chunk_columns())
            .where(in_chunks(chunks))
            .select(df.columns)
        )
