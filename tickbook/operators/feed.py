"""Validate an incoming feed before loading it. Duplicate deliveries of a row count once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.clock import utc_day
from tickbook.functions.constraints import (
    RULES,
    bad_columns,
    violation_mask,
    invalid_column_names,
    is_valid,
)
from tickbook.schema import FEED_SCHEMA
from tickbook.sources.writing import require_columns


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``row_id``. Duplicates are identical, so any one of them can be kept."""
    return feed.dropDuplicates(["row_id"])


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the deduplicated rows that satisfy the tick table's constraints."""
    require_columns(feed.columns, FEED_SCHEMA.names)
    return deduplicate_feed(feed.where(is_valid()))


def with_bad_columns(feed: DataFrame) -> DataFrame:
    """Add ``bad_columns``, the names of the columns that violate a constraint."""
    return feed.withColumn("bad_columns", bad_columns())


def _validate_and_deduplicate(feed: DataFrame, *columns: str) -> DataFrame:
    """Validate rows before deduplicating, so that only a few narrow columns are shuffled."""
    require_columns(feed.columns, FEED_SCHEMA.names)
    return feed.select(
        "row_id", "batch_id", *columns, violation_mask().alias("faults")
    ).distinct()


def validate_batches(feed: DataFrame) -> DataFrame:
    """Report whether each batch can be loaded in full, listing invalid columns in ``reason``."""
    row_count = F.count("*")
    violation_bits = F.bit_or("faults")
    is_valid_batch = violation_bits == 0
    return (
        _validate_and_deduplicate(feed, "time", "sent_at")
        .groupBy("batch_id")
        .agg(
            row_count.alias("row_count"),
            F.count_if(F.col("faults") != 0).alias("bad_rows"),
            F.when(is_valid_batch, "loaded").otherwise("rejected").alias("status"),
            F.when(is_valid_batch, row_count).otherwise(0).alias("loaded_rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.max("sent_at").alias("sent_at"),
            F.when(~is_valid_batch, invalid_column_names(violation_bits)).alias(
                "reason"
            ),
        )
    )


def constraint_report(feed: DataFrame) -> DataFrame:
    """Count the rows and batches that violate each constraint, including zero counts."""
    bits = range(len(RULES))
    per_batch = (
        _validate_and_deduplicate(feed)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("row_count"),
            *(F.expr(f"sum(getbit(faults, {bit})) AS broken_{bit}") for bit in bits),
        )
    )
    rule_structs = ", ".join(
        f"struct('{rule.column}' AS column_name, '{rule.name}' AS rule,"
        f" coalesce(sum(broken_{bit}), 0) AS violations, count_if(broken_{bit} > 0) AS batches)"
        for bit, rule in enumerate(RULES)
    )
    totals = per_batch.selectExpr(
        f"array({rule_structs}) AS lines", "coalesce(sum(row_count), 0) AS rows_checked"
    )
    return totals.select(F.inline("lines"), "rows_checked")


def lateness_profile(feed: DataFrame) -> DataFrame:
    """Count each fund's valid rows by the number of UTC days from event time to ``sent_at``.

    ``share_by_then`` is the cumulative share of the fund's rows that were at most that late, which
    indicates the lookback window a refresh needs.
    """
    days_late = F.date_diff(utc_day("sent_at"), utc_day("time")).alias("days_late")
    delays = (
        filter_valid_rows(feed)
        .groupBy("fund", days_late)
        .agg(F.count("*").alias("row_count"))
    )
    fund_window = Window.partitionBy("fund")
    share = F.sum("row_count").over(fund_window.orderBy("days_late")) / F.sum(
        "row_count"
    ).over(fund_window)
    return delays.withColumn("share_by_then", share)
