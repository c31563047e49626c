"""Batch and streaming readers for the input tables, using explicit schemas."""

from posixpath import split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickbook.schema import FEED_SCHEMA, MEASURES, TICK_SCHEMA
from tickbook.sources.writing import require_columns

DERIVED_MEASURES = (
    "forward",
    "base_price",
    "time_to_expiry",
    "vola_time_to_expiry",
    "strike_moneyness",
    "basevol_moneyness",
)
MARK_MEASURES = tuple(name for name in MEASURES if name not in DERIVED_MEASURES)

INPUT_SCHEMAS: dict[str, StructType | str] = {
    "raw_pricing": TICK_SCHEMA,
    "pricing_feed": FEED_SCHEMA,
    "load_requests": """
        request_id bigint, fund string, start_date date, end_date date, open_time string,
        close_time string, freq_seconds int, tz string, num_expiries int, num_strikes int""",
    "underlying_marks": "mark_id bigint, time timestamp_ltz, fund string, base_price double",
    "option_marks": f"""
        mark_id bigint, time timestamp_ltz, fund string, expiry_date date, option_kind string,
        strike float, {", ".join(f"{name} float" for name in MARK_MEASURES)}, vol_clock float""",
    "read_requests": """
        request_id bigint, read_name string, fund string, start_date date, end_date date,
        start_time timestamp_ltz, end_time timestamp_ltz, direction string, expiry_date date,
        strike double""",
    "storage_files": """
        file_id bigint, table_name string, chunk_day date, fund_slot int, file_path string,
        file_bytes bigint, bytes_before bigint, written_at timestamp_ltz""",
    "rollup_views": "view_name string, table_name string",
}

MAX_BATCH_BYTES = 64 * 1024**3


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the input schema for ``table_name``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return read_files(spark, input_path(data_dir, table_name), table_name)


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tick rows from the data directory."""
    return read_input(spark, data_dir, "raw_pricing")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files, failing on missing columns that Spark would otherwise fill with nulls."""
    require_columns(spark.read.parquet(path).columns, FEED_SCHEMA.names)
    return read_files(spark, path, "pricing_feed")


def stream_files(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the files at ``path``, oldest first, using the input schema for ``table_name``.

    A backlog is split into micro-batches of ``max_bytes``; no files are skipped.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_bytes
    )
    # The file source requires a directory or a glob, so use a glob to support single files too.
    parent_dir, basename = split(path.rstrip("/"))
    return reader.parquet(f"{parent_dir or '.'}/{{{basename}}}")


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table from the data directory."""
    return stream_files(spark, input_path(data_dir, table_name), table_name)
