"""Resolve a batch of read requests with joins instead of one scan per request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.calendar import dates_between
from tickbook.functions.clock import timestamp_lit, utc_day
from tickbook.functions.numeric import double, finite_sum
from tickbook.operators.joins import join_summary, prefilter
from tickbook.operators.reads import DIRECTIONS, SERIES_END, SERIES_START
from tickbook.operators.timeline import as_of
from tickbook.schema import TICK_COLUMNS, TICK_KEY
from tickbook.sources.scratch import materialize


def _filter_requests(requests: DataFrame, *read_names: str) -> DataFrame:
    return requests.where(F.col("read_name").isin(*read_names))


def _snapshot_searches(requests: DataFrame) -> DataFrame:
    """Convert each snapshot request to an as-of search from ``time`` within [earliest, latest].

    An exact request searches a one-microsecond range. ``time`` is null if no match is possible.
    """
    is_exact = F.col("read_name") == "exact_snapshot"
    direction = F.when(is_exact, "desc").otherwise(
        F.coalesce("direction", F.lit("desc"))
    )
    earliest = F.col("start_time")
    latest = F.when(is_exact, earliest).otherwise(
        F.timestamp_micros(F.unix_micros("end_time") - 1)
    )
    is_searchable = direction.isin(*DIRECTIONS) & (earliest <= latest)
    is_forward = direction == "asc"
    return _filter_requests(requests, "snapshot", "exact_snapshot").select(
        "request_id",
        "fund",
        is_forward.alias("ahead"),
        F.when(is_searchable, F.when(is_forward, earliest).otherwise(latest)).alias(
            "time"
        ),
        earliest.alias("earliest"),
        latest.alias("latest"),
    )


def resolve_snapshots(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each snapshot request's matching tick, with its option chain's size and base price.

    Requests are matched by an as-of join, so a wide range costs no more than a narrow one.
    """
    chains = ticks.groupBy(*TICK_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("expiry_date").alias("expiries"),
        F.max("base_price").alias("base_price"),
    )
    chains = materialize(chains, "chain-sizes")
    searches = _snapshot_searches(requests)

    def match_nearest(is_forward: bool) -> DataFrame:
        probes = searches.where(
            F.col("time").isNotNull() & (F.col("ahead") == is_forward)
        )
        return as_of(probes, chains, is_forward).withColumn("ahead", F.lit(is_forward))

    matches = match_nearest(is_forward=False).unionByName(
        match_nearest(is_forward=True)
    )
    in_range = F.col("match.time").between(F.col("earliest"), F.col("latest"))
    snapshot = F.when(in_range, F.col("match"))
    return join_summary(searches, matches, (*TICK_KEY, "ahead"), "left").select(
        "request_id",
        "fund",
        snapshot["time"].alias("snapshot_time"),
        F.coalesce(snapshot["row_count"], F.lit(0)).alias("row_count"),
        F.coalesce(snapshot["expiries"], F.lit(0)).alias("expiries"),
        snapshot["base_price"].alias("base_price"),
    )


def strike_series(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the tick rows matching each single-strike request, tagged with its ``request_id``.

    Requests are exploded by day within their series' date range and joined by day, so a narrow
    request never joins a large series' full history. Other series are filtered before any shuffle.
    """
    series_requests = _filter_requests(requests, "one_strike_series").select(
        "request_id",
        "fund",
        "expiry_date",
        F.col("strike").alias("exact_strike"),
        F.coalesce("start_time", timestamp_lit(SERIES_START)).alias("start_time"),
        F.coalesce("end_time", timestamp_lit(SERIES_END)).alias("end_time"),
    )
    series_key = ["fund", "expiry_date", "exact_strike"]
    series_ticks = ticks.withColumns(
        {"exact_strike": double("strike"), "day": utc_day()}
    )
    series_ticks = prefilter(series_ticks, series_requests, series_key)
    date_ranges = series_ticks.groupBy(*series_key).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    first = F.greatest(utc_day("start_time"), "first")
    last = F.least(utc_day("end_time"), "last")
    days = F.explode(dates_between(first, last))
    request_days = join_summary(series_requests, date_ranges, series_key).withColumn(
        "day", days
    )
    matched = series_ticks.join(request_days.hint("merge"), [*series_key, "day"])
    in_range = (F.col("time") >= F.col("start_time")) & (
        F.col("time") < F.col("end_time")
    )
    return matched.where(in_range).select("request_id", *TICK_COLUMNS)


def opening_summaries(requests: DataFrame, opening_rows: DataFrame) -> DataFrame:
    """Return the row count, time range and price sum per opening-row request and day.

    A request covers full days, except for its end date, where it covers only midnight. Both
    summaries are computed once per fund and day, then joined to the requests by day.
    """
    at_midnight = F.col("time") == F.col("bucket")
    end_date_flags = F.when(at_midnight, F.lit([False, True])).otherwise(F.lit([False]))
    summaries = (
        opening_rows.withColumn("is_end_date", F.explode(end_date_flags))
        .groupBy("fund", "bucket", "is_end_date")
        .agg(
            F.count("*").alias("option_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            finite_sum("price").alias("price_sum"),
        )
    )
    summaries = materialize(
        summaries.withColumn("day", utc_day("bucket")), "opening-summaries"
    )
    date_ranges = summaries.groupBy("fund").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    opening_requests = _filter_requests(requests, "open_data_daily").dropna(
        subset=["start_date", "end_date"]
    )
    days = dates_between(F.greatest("start_date", "first"), F.least("end_date", "last"))
    request_days = (
        join_summary(opening_requests, date_ranges, ["fund"])
        .withColumn("day", F.explode(days))
        .withColumn("is_end_date", F.col("day") == F.col("end_date"))
    )
    # The planner cannot estimate the size of the exploded requests, so prevent a broadcast.
    matched = request_days.join(summaries.hint("merge"), ["fund", "day", "is_end_date"])
    return matched.select(
        "request_id", "bucket", "option_count", "first_time", "last_time", "price_sum"
    )


def requested_days(requests: DataFrame) -> DataFrame:
    """Count the ``day_data`` requests for each requested fund and day."""
    day_requests = _filter_requests(requests, "day_data").dropna(subset=["start_date"])
    by_day = day_requests.groupBy("fund", F.col("start_date").alias("export_day"))
    return by_day.agg(F.count("*").alias("requests"))
