"""Data quality reports for incoming and stored rows."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.operators import audits, feed, sketches
from tickbook.queries.workspace import read_raw_feed
from tickbook.sources.inputs import read_ticks


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's violations of each tick table constraint before loading."""
    return feed.constraint_report(read_raw_feed(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how many days late each fund's rows are sent, to help size the refresh window."""
    return feed.lateness_profile(read_raw_feed(spark, data_dir))


def level_constancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that tick-, expiry- and strike-level columns are constant within each group."""
    return audits.level_constancy(read_ticks(spark, data_dir))


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fund's missing trading days and any non-trading days that have rows."""
    return audits.calendar_findings(read_ticks(spark, data_dir))


def incomplete_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks with an incomplete option chain, e.g. after an interrupted bulk insert."""
    return audits.incomplete_chains(read_ticks(spark, data_dir))


def stored_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between stored and recomputed time-to-expiry and moneyness values."""
    return audits.feature_findings(read_ticks(spark, data_dir))


def approx_quote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of quote width, volatility and fit errors per fund."""
    return sketches.quote_quantiles(read_ticks(spark, data_dir))
