"""Shared write utilities: schema alignment, Parquet settings and retries."""

import logging
import time
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from datetime import date
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbook.errors import ConstraintError, WriteFailedError
from tickbook.session import session_settings

log = logging.getLogger(__name__)

RETRIES = 3
FIRST_PAUSE_SECONDS = 0.25
SPARK_FAILURES = (Py4JJavaError, PySparkException)

WRITE_SETTINGS = {
    # Spark's default, INT96, has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-file overhead dominates small loads into many chunks, so keep parallelism high.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16kb",
}

TEXT_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the Parquet write settings."""
    return session_settings(spark, WRITE_SETTINGS)


def write_rows(df: DataFrame, path: str, file_format: str) -> None:
    """Write Parquet, JSON or CSV to a new directory, preserving whitespace and microseconds."""
    with write_settings(df.sparkSession):
        df.write.options(**TEXT_OPTIONS).save(path, file_format)


def write_parquet(
    df: DataFrame, path: str, *partition_columns: str, **options: str | int
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Fail if ``path`` already exists."""
    spark = df.sparkSession
    with write_settings(spark):
        df.write.options(**options).partitionBy(*partition_columns).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def file_position(df: DataFrame) -> Column:
    """Return each row's index in its source file, or 0 if ``df`` is not file-backed.

    As the last sort key, it lets Spark split many identical rows across tasks. Unlike a random
    salt, it is deterministic across task retries.
    """
    try:
        position = df.metadataColumn("_metadata")["row_index"]
        df.select(position)
    except AnalysisException:
        return F.lit(0).cast("long")
    return position


def collect_distinct_days(df: DataFrame, day: Column) -> list[date]:
    """Collect the distinct days in ascending order. The date range bounds the result size."""
    days = [value for (value,) in df.select(day).distinct().collect()]
    if None in days:
        raise ConstraintError("a row has no time")
    return sorted(days)


def require_columns(columns: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``ConstraintError`` if any required column is missing."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise ConstraintError(f"input lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to a schema by name, whatever their order; other columns are left out."""
    require_columns(df.columns, schema.names)
    return df.to(schema)


def with_retries[T](
    action: Callable[[], T], description: str, max_retries: int = RETRIES
) -> T:
    """Run ``action``, retrying with exponential backoff. Failures must leave no visible output.

    Spark already retries lost tasks; this covers outages that fail a whole job. Analysis errors
    and constraint violations are raised immediately.
    """
    for attempt in count(1):
        try:
            return action()
        except AnalysisException:
            raise
        except (*SPARK_FAILURES, OSError) as exc:
            if attempt > max_retries:
                raise WriteFailedError(
                    f"could not {description} in {attempt} attempts"
                ) from exc
            log.warning("attempt %d to %s failed; trying again", attempt, description)
            time.sleep(FIRST_PAUSE_SECONDS * 2 ** (attempt - 1))
