"""Builders for small test tables. All funds and values in the tests are synthetic."""

import zlib
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbook.schema import MEASURES
from tickbook.sources.inputs import INPUT_SCHEMAS
from tickbook.sources.layout import FUND_SLOTS


def get_fund_slot(fund: str) -> int:
    return zlib.crc32(fund.encode()) % FUND_SLOTS


NAN = float("nan")
INF = float("inf")
# A fund that hashes to the default fund's slot (and so shares its files), and one that does not.
SAME_SLOT_FUND = next(
    f"N{n}" for n in range(1000) if get_fund_slot(f"N{n}") == get_fund_slot("AAA")
)
OTHER_SLOT_FUND = next(
    f"S{n}" for n in range(1000) if get_fund_slot(f"S{n}") != get_fund_slot("AAA")
)


def parse_utc(text: str) -> datetime:
    """Parse a timestamp as UTC, defaulting the year to 2023."""
    iso_text = text if text[:4].isdigit() else f"2023-{text}"
    return datetime.fromisoformat(iso_text).replace(tzinfo=UTC)


def parse_date(text: str) -> date:
    return parse_utc(text).date()


def make_tick(
    time: str | datetime = "11-06 14:30", fund: str = "AAA", **overrides: object
) -> dict:
    """Build a tick row, using defaults for unspecified columns."""
    return {
        "time": parse_utc(time) if isinstance(time, str) else time,
        "fund": fund,
        "expiry_date": parse_date("11-17"),
        "expiry_time": "15:30:00",
        "expiry_cycle": "WEEKLY",
        "contract_type": "Option",
        "option_kind": "call",
        "strike": 100.0,
        **dict.fromkeys(MEASURES, 1.0),
        **overrides,
    }


def make_feed_row(
    row_id: int, row: dict, batch_id: int = 1, sent_at: str = "11-28 12:00"
) -> dict:
    """Return a tick row with feed delivery metadata added."""
    return {
        "row_id": row_id,
        "batch_id": batch_id,
        "sent_at": parse_utc(sent_at),
        **row,
    }


def make_arrow_table(rows: Iterable[dict], table_name: str) -> pa.Table:
    schema = INPUT_SCHEMAS[table_name]
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(rows: Iterable[dict], table_name: str = "raw_pricing") -> DataFrame:
    """Build a DataFrame with the schema of the given input table."""
    return SparkSession.active().createDataFrame(make_arrow_table(rows, table_name))


def make_feed_df(rows: Iterable[dict]) -> DataFrame:
    return make_df(rows, "pricing_feed")


def write_parquet(
    path: Path, rows: Iterable[dict], table_name: str = "raw_pricing"
) -> str:
    """Write rows to a Parquet file with the schema of the given input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table_name), path)
    return str(path)
