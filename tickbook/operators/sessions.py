"""Gap-based sessionization of each fund's ticks. Session boundaries show outages and late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickbook.conventions import TICK_SECONDS
from tickbook.functions.clock import ONE_MICROSECOND, time_bucket

MAX_GAP = timedelta(seconds=2 * TICK_SECONDS)

SESSION_SCHEMA = StructType(
    [
        StructField("fund", StringType()),
        StructField("first_time", TimestampType()),
        StructField("last_time", TimestampType()),
        StructField("ticks", LongType()),
        StructField("row_count", LongType()),
        StructField("last_sent_at", TimestampType()),
    ]
)


def _aggregate_sessions(groups: GroupedData) -> DataFrame:
    sessions = groups.agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("ticks").alias("ticks"),
        F.sum("row_count").alias("row_count"),
        F.max("last_sent_at").alias("last_sent_at"),
    )
    return sessions.select(*SESSION_SCHEMA.names)


def merge_sessions(intervals: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Merge intervals (single ticks or whole sessions) that are at most ``max_gap`` apart.

    Intervals that start in the same gap-wide bin always share a session, so they are
    pre-aggregated before the shuffle. The window then processes at most one row per fund and
    bin, regardless of tick density.
    """
    gap = max_gap // ONE_MICROSECOND
    bins = _aggregate_sessions(
        intervals.groupBy("fund", time_bucket("first_time", gap))
    )
    window = Window.partitionBy("fund").orderBy("first_time")
    prev_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bins.withColumn(
        "breaks", F.unix_micros("first_time") - F.unix_micros(prev_end) > gap
    )
    sessionized = flagged.withColumn("session", F.count_if("breaks").over(window))
    return _aggregate_sessions(sessionized.groupBy("fund", "session"))
