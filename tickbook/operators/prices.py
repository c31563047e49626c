"""Time series of underlying fund prices: regular grids, returns and volatility.

Every job first aggregates the option rows to one row per tick. Window partitions then hold one
fund's hour or day of ticks, or one row per day, never a fund's full tick history.
"""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook import conventions
from tickbook.functions.clock import day_bucket, local_day, seconds_between
from tickbook.functions.numeric import (
    ColumnOrName,
    double,
    is_positive,
    positive_or_null,
)
from tickbook.operators import grid
from tickbook.operators.timeline import BLOCK_KEY, as_of, with_previous
from tickbook.schema import TICK_KEY
from tickbook.sources.scratch import materialize

EWMA_DECAY = 0.94
MAX_EWMA_WEIGHT = 1e100


def tick_prices(ticks: DataFrame) -> DataFrame:
    """Return each tick's max finite positive base price as ``price``; drop ticks without one."""
    valid_ticks = ticks.where(is_positive("base_price"))
    return valid_ticks.groupBy(*TICK_KEY).agg(F.max("base_price").alias("price"))


def _log_return(price: ColumnOrName, previous_price: ColumnOrName) -> Column:
    return F.ln(double(price) / double(previous_price))


def gap_filled(ticks: DataFrame) -> DataFrame:
    """Forward-fill each fund's price onto a regular tick grid from its first to its last day."""
    prices = materialize(tick_prices(ticks), "tick-prices")
    regular_hours = prices.groupBy("fund").agg(
        F.xxhash64("fund").alias("request_id"),
        local_day(F.min("time")).alias("start_date"),
        local_day(F.max("time")).alias("end_date"),
        F.lit(conventions.SESSION_OPEN).alias("open_time"),
        F.lit(conventions.SESSION_CLOSE).alias("close_time"),
        F.lit(conventions.TICK_SECONDS).alias("freq_seconds"),
        F.lit(conventions.EXCHANGE_ZONE).alias("tz"),
    )
    return as_of(grid.with_ticks(grid.sessions(regular_hours)), prices).select(
        *TICK_KEY,
        F.col("match.time").alias("source_time"),
        F.col("match.price").alias("base_price"),
        (~F.col("match.time").eqNullSafe(F.col("time"))).alias("filled"),
    )


def daily_returns(ticks: DataFrame) -> DataFrame:
    """Compute log returns, the five-day moving average and the drawdown per fund and UTC day.

    Returns are measured from the previous close.
    """
    daily_prices = (
        tick_prices(ticks)
        .groupBy("fund", day_bucket().alias("bucket"))
        .agg(
            F.min_by("price", "time").alias("open"),
            F.max_by("price", "time").alias("close"),
        )
    )
    window = Window.partitionBy("fund").orderBy("bucket")
    previous_close = F.lag("close").over(window)
    peak = F.max("close").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_prices.withColumns(
        {
            "overnight_return": _log_return("open", previous_close),
            "close_return": _log_return("close", previous_close),
            "mean_close_5": F.avg("close").over(
                window.rowsBetween(-4, Window.currentRow)
            ),
            "drawdown": 1 - double("close") / double(peak),
        }
    )


def realized_vs_implied(ticks: DataFrame) -> DataFrame:
    """Compute realized volatility and opening implied volatility per fund and UTC day.

    Both are annualized percentages. Implied volatility comes from the nearest expiry with a value.
    """
    expiries = ticks.groupBy(*TICK_KEY, "expiry_date").agg(
        F.max(positive_or_null("base_price")).alias("price"),
        F.max(positive_or_null("base_volatility")).alias("implied"),
    )
    quoted_expiry = F.when(F.col("implied").isNotNull(), F.col("expiry_date"))
    per_tick = expiries.groupBy(*TICK_KEY).agg(
        F.max("price").alias("price"),
        F.min_by("implied", quoted_expiry).alias("implied"),
    )
    previous_price = F.lag("price").over(
        Window.partitionBy("fund", "bucket").orderBy("time")
    )
    returns = (
        per_tick.where(F.col("price").isNotNull())
        .withColumn("bucket", day_bucket())
        .withColumn("change", _log_return("price", previous_price))
    )
    sum_of_squares = F.sum(F.col("change") * F.col("change"))
    elapsed = seconds_between(F.min("time"), F.max("time"))
    variance = F.try_divide(sum_of_squares * conventions.CALENDAR_YEAR_SECONDS, elapsed)
    daily_volatility = returns.groupBy("fund", "bucket").agg(
        F.count("change").alias("return_count"),
        (100 * F.sqrt(variance)).alias("realized_volatility"),
        F.min_by("implied", "time").alias("implied_volatility"),
    )
    return daily_volatility.where(F.col("return_count") > 0)


def ewma_volatility(ticks: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute annualized EWMA volatility, in percent, at every tick except each fund's first.

    The recurrence ``v = decay * v + (1 - decay) * x`` is linear, so k steps into a run of ticks
    ``v = decay**k * (v_before + sum((1 - decay) * x_i / decay**i))``, which is a cumulative sum.
    Only one summary row per run is processed sequentially, so the result reflects the full
    history without loading it into a single task.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    run_length = max(1, int(math.log(MAX_EWMA_WEIGHT) / -math.log(decay)))
    run_key = (*BLOCK_KEY, "run")

    steps = with_previous(materialize(tick_prices(ticks), "tick-prices")).dropna(
        subset="previous"
    )
    log_return = _log_return("price", "previous.price")
    elapsed = seconds_between("previous.time", "time")
    row_index = F.row_number().over(Window.partitionBy(*BLOCK_KEY).orderBy("time")) - 1
    steps = steps.select(
        *BLOCK_KEY,
        "time",
        log_return.alias("log_return"),
        (log_return * log_return * conventions.CALENDAR_YEAR_SECONDS / elapsed).alias(
            "x"
        ),
        F.floor(row_index / run_length).alias("run"),
        F.pow(F.lit(decay), row_index % run_length + 1).alias("kept"),
    )
    window = (
        Window.partitionBy(*run_key)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    steps = steps.withColumn(
        "inflow", F.sum((1 - decay) * F.col("x") / F.col("kept")).over(window)
    )

    runs = steps.groupBy(*run_key).agg(
        F.min_by("x", "time").alias("first_x"),
        F.max_by("kept", "time").alias("kept"),
        F.max_by("inflow", "time").alias("inflow"),
    )
    variance = F.col("kept") * (F.col("before") + F.col("inflow"))
    return steps.join(_initial_run_variances(runs), list(run_key)).select(
        *TICK_KEY, "log_return", (100 * F.sqrt(variance)).alias("ewma_volatility")
    )


def _initial_run_variances(runs: DataFrame) -> DataFrame:
    """Compute the initial variance of each run. A fund has about one run per trading hour."""

    def propagate_variance(fund_runs: pd.DataFrame) -> pd.DataFrame:
        ordered = fund_runs.sort_values(["block", "run"])
        variances = [ordered["first_x"].iloc[0]]
        for decay_factor, weighted_sum in zip(
            ordered["kept"], ordered["inflow"], strict=True
        ):
            variances.append(decay_factor * (variances[-1] + weighted_sum))
        return ordered[["fund", "block", "run"]].assign(before=variances[:-1])

    schema = "fund string, block bigint, run bigint, before double"
    return runs.groupBy("fund").applyInPandas(propagate_variance, schema)
