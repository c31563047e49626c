"""Queries that ingest marks and feed rows into the tick table and copy ticks to a SQL database."""

from datetime import datetime
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.clock import utc_day
from tickbook.operators import marks
from tickbook.operators.joins import join_sparse
from tickbook.operators.storage import row_profile
from tickbook.plans import corrections, loading
from tickbook.queries.workspace import (
    create_empty_store,
    read_raw_feed,
    create_store_with_external_history,
    read_valid_feed,
)
from tickbook.schema import QUOTE_KEY
from tickbook.session import is_single_process
from tickbook.sources.database import TickDatabase
from tickbook.sources.files import get_java_class
from tickbook.sources.inputs import read_input, read_ticks
from tickbook.sources.scratch import materialize, new_scratch_path
from tickbook.sources.writing import collect_distinct_days
from tickbook.store import TickStore
from tickbook.tables import QUARANTINE

DATABASE_SETTING = "spark.tickbook.database.url"


def _read_marks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    option_marks = read_input(spark, data_dir, "option_marks")
    return option_marks, read_input(spark, data_dir, "underlying_marks")


def ingest_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the marks for each requested fund and date range, and return the stored rows."""
    requests = read_input(spark, data_dir, "load_requests")
    return loading.ingest_marks(
        create_empty_store(spark), requests, *_read_marks(spark, data_dir), "marks"
    )


def option_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward, times to expiry and moneyness for each option mark."""
    return marks.option_features(*_read_marks(spark, data_dir)).select(
        "mark_id",
        "expiry_index",
        "forward",
        "time_to_expiry",
        "vola_time_to_expiry",
        "strike_moneyness",
        "basevol_moneyness",
    )


def marks_asof_base_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each option mark to the latest fund price at or before its timestamp."""
    joined = marks.with_last_base_price(*_read_marks(spark, data_dir))
    return joined.select(
        "mark_id", "base_mark_id", "base_time", "base_price", "age_seconds"
    )


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks that have marks per requested trading day, to detect gaps before loading."""
    return marks.coverage(
        read_input(spark, data_dir, "load_requests"), *_read_marks(spark, data_dir)
    )


def bulk_load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, rejecting any batch with an invalid row, and return each batch's status."""
    batch_results = loading.load_batches(
        create_empty_store(spark), read_raw_feed(spark, data_dir)
    )
    return batch_results.drop("sent_at", "reason")


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid feed rows, and return the quarantined rows with their failing columns."""
    store = create_empty_store(spark)
    loading.load_rows(store, read_raw_feed(spark, data_dir))
    output_columns = (
        "row_id",
        "batch_id",
        "sent_at",
        "time",
        "fund",
        "option_kind",
        "bad_columns",
    )
    return store.table(QUARANTINE).read().select(*output_columns)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted feed load, resume it, and return the tick table.

    The first run stops at the worst-case point, between staging a day and committing it. The
    second run completes the load and the third is a no-op.
    """
    store = create_empty_store(spark)
    valid_rows = materialize(read_valid_feed(spark, data_dir), "valid-feed")
    days = collect_distinct_days(valid_rows, utc_day())
    if days:
        interrupted_day = days[len(days) // 2]
        loading.append_once(
            store.ticks, valid_rows.where(utc_day() < interrupted_day), "feed"
        )
        store.ticks.stage(valid_rows.where(utc_day() == interrupted_day))
    for _ in range(2):
        loading.append_once(TickStore.open(spark, store.path).ticks, valid_rows, "feed")
    return store.ticks.read()


def reload_fund_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each (fund, day) present in the feed, and profile the resulting table."""
    table = create_store_with_external_history(spark, data_dir).ticks
    outcomes = corrections.reload_fund_days(table, read_valid_feed(spark, data_dir))
    profile = row_profile(table.read(), "fund", utc_day().alias("chunk_day"))
    return outcomes.join(profile, list(corrections.FUND_DAY_KEY), "right").fillna(
        "kept", "outcome"
    )


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and late-arriving quotes, and return the table with each row's outcome."""
    table = create_store_with_external_history(spark, data_dir).ticks
    outcomes = corrections.upsert_quotes(table, read_valid_feed(spark, data_dir))
    outcomes = materialize(outcomes, "outcomes")
    return join_sparse(table.read(), outcomes, QUOTE_KEY, "left").fillna(
        "kept", "outcome"
    )


def deduplicate_tick_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left by retried loads, keeping one row per option and tick."""
    return corrections.remove_repeats(
        create_store_with_external_history(spark, data_dir).ticks
    )


def _create_database_url(spark: SparkSession) -> str:
    url = spark.conf.get(DATABASE_SETTING, None)
    if url:
        return url
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {DATABASE_SETTING} to a JDBC URL that all executors can reach"
        )
    db_dir = urlparse(new_scratch_path(spark, "database")).path
    get_java_class(spark, "java.lang.System").setProperty(
        "derby.stream.error.file", f"{db_dir}.log"
    )
    return f"jdbc:derby:{db_dir};create=true"


def database_transfer(
    spark: SparkSession,
    data_dir: str,
    fund: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Copy the ticks to a new SQL database table, one day at a time, and read them back.

    ``fund``, ``start`` and ``end`` filter the read. The default range covers all copied days, so
    every row is returned.

    The JDBC URL comes from ``spark.tickbook.database.url``. If it is unset, a single-process
    session falls back to the embedded Derby database bundled with Spark.
    """
    database = TickDatabase(
        spark, _create_database_url(spark), table=f"ticks_{uuid4().hex[:12]}"
    )
    database.create()
    database.copy(read_ticks(spark, data_dir), "history")
    return database.read(fund, start, end)
