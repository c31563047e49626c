"""Rollups of opening rows per option, values per expiry, and the latest chain per fund.

All three support incremental updates: reapplying one to its own output plus new rows gives the
same result as a full recompute.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.clock import day_bucket
from tickbook.operators.joins import join_summary
from tickbook.operators.picks import filter_boundary_ticks, first_rows
from tickbook.schema import (
    EXPIRY_MEASURES,
    MEASURES,
    OPENING_SCHEMA,
    OPTION_KEY,
    TICK_EXPIRY_KEY,
    TICK_KEY,
)


def opening_rows(ticks: DataFrame) -> DataFrame:
    """Return each option's first full row per UTC day; ties go to the smallest in table order."""
    bucketed = ticks.withColumn("bucket", day_bucket())
    opening = first_rows(bucketed, ("bucket", *OPTION_KEY), ("time", *MEASURES))
    return opening.select(*OPENING_SCHEMA.names)


def opening_candidates(ticks: DataFrame) -> DataFrame:
    """Prefilter to the few ticks that contribute a row to ``opening_rows``."""
    return filter_boundary_ticks(ticks, (day_bucket(), *OPTION_KEY), F.min)


def expiry_values(ticks: DataFrame) -> DataFrame:
    """Aggregate to one row per tick and expiry, taking each measure's maximum across options."""
    max_exprs = (F.max(name).alias(name) for name in EXPIRY_MEASURES)
    return ticks.groupBy(*TICK_EXPIRY_KEY).agg(*max_exprs)


def latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return the latest tick time for each fund."""
    return ticks.groupBy("fund").agg(F.max("time").alias("time"))


def latest_chains(ticks: DataFrame) -> DataFrame:
    """Return all rows of each fund's latest tick."""
    return join_summary(ticks, latest_ticks(ticks), TICK_KEY, "left_semi").select(
        *ticks.columns
    )
