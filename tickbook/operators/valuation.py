"""Option valuation: implied volatility, P&L attribution and settlement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions import black
from tickbook.functions.clock import (
    DAY,
    wall_clock_to_date,
    day_bucket,
    time_of_day,
    to_wall_clock,
)
from tickbook.functions.numeric import double, is_finite
from tickbook.operators.joins import join_summary
from tickbook.operators.picks import first_rows, deduplicate_quotes
from tickbook.operators.prices import tick_prices
from tickbook.schema import OPTION_KEY, QUOTE_KEY


def implied_volatilities(ticks: DataFrame) -> DataFrame:
    """Return each quote's feed ``volatility`` alongside the volatility implied by its price."""
    quotes = deduplicate_quotes(
        ticks, "price", "volatility", "forward", "time_to_expiry"
    )
    implied = black.implied_volatility().alias("implied_volatility")
    return quotes.select(*QUOTE_KEY, "volatility", implied)


def explain_price_changes(ticks: DataFrame) -> DataFrame:
    """Attribute tick-to-tick price changes to the stored Greeks, per fund, UTC day and option kind.

    Each change uses the Greeks of the previous row. ``unexplained`` sums absolute residuals, so
    errors in opposite directions do not cancel.
    """
    required_cols = (
        "price",
        "forward",
        "volatility",
        "delta",
        "gamma",
        "vega",
        "theta",
    )
    window = Window.partitionBy(*OPTION_KEY, "bucket").orderBy("time")
    moves = (
        deduplicate_quotes(ticks, *required_cols)
        .where(is_finite(*required_cols))
        .withColumn("bucket", day_bucket())
        .withColumn("earlier", F.lag(F.struct("time", *required_cols)).over(window))
        .dropna(subset="earlier")
    )
    d_price, d_forward, d_volatility = (
        double(name) - double(f"earlier.{name}")
        for name in ("price", "forward", "volatility")
    )
    d_days = (F.unix_micros("time") - F.unix_micros("earlier.time")) / DAY
    pnl_terms = {
        "delta_pnl": double("earlier.delta") * d_forward,
        "gamma_pnl": double("earlier.gamma") * d_forward * d_forward / 2,
        "vega_pnl": double("earlier.vega") * d_volatility,
        "theta_pnl": double("earlier.theta") * d_days,
    }
    return moves.groupBy("fund", "bucket", "option_kind").agg(
        F.count("*").alias("moves"),
        F.sum(d_price).alias("actual"),
        *(F.sum(term).alias(name) for name, term in pnl_terms.items()),
        F.sum(F.abs(d_price - sum(pnl_terms.values()))).alias("unexplained"),
    )


def settlements(ticks: DataFrame) -> DataFrame:
    """Compute each expired option's payoff and its profit relative to its first quoted price.

    An option settles at its fund's last price on the expiry date at or before the expiry time, in
    exchange local time. That tick is looked up once per expiry, not once per option.
    """
    expiry_key = ("fund", "expiry_date", "expiry_time")
    wall_clock = to_wall_clock("time")
    prices = tick_prices(ticks).withColumns(
        {
            "expiry_date": wall_clock_to_date(wall_clock),
            "clock": F.pmod(wall_clock, F.lit(DAY)),
        }
    )
    fixings = (
        prices.join(ticks.select(*expiry_key).distinct(), ["fund", "expiry_date"])
        .where(F.col("clock") <= time_of_day("expiry_time"))
        .groupBy(*expiry_key)
        .agg(
            F.max("time").alias("settle_time"),
            F.max_by("price", "time").alias("settle_price"),
        )
    )
    options = first_rows(
        ticks.where(is_finite("strike", "price")), OPTION_KEY, ("time", "price")
    )
    payoff = black.intrinsic_value("settle_price")
    return join_summary(options, fixings, expiry_key).select(
        *OPTION_KEY,
        "settle_time",
        "settle_price",
        F.col("price").alias("first_price"),
        payoff.alias("payoff"),
        (payoff - double("price")).alias("profit"),
    )
