"""Materialization and caching of intermediate results, resilient to executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickbook.session import is_single_machine
from tickbook.sources.files import remove_on_exit
from tickbook.sources.writing import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tickbook-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder that
    lasts as long as the process.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        base_dir = _get_process_temp_dir().name
    return f"{base_dir.rstrip('/')}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str, *partition_columns: str) -> DataFrame:
    """Write rows to a scratch table and read them back, truncating their lineage.

    Each call writes to a new directory, which is removed when the application exits.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    materialized_df = write_parquet(rows, path, *partition_columns)
    remove_on_exit(rows.sparkSession, path)
    return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
