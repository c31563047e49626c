"""Backtest a daily short at-the-money straddle per fund, delta-hedged at every quote."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook import conventions
from tickbook.functions.clock import local_day
from tickbook.functions.numeric import double, is_finite, is_positive
from tickbook.operators.joins import broadcast_if_small
from tickbook.operators.picks import ordering_measures, first_rows
from tickbook.sources.scratch import materialize

TRADE_KEY = ("fund", "trade_date")
STRADDLE_KEY = ("expiry_date", "expiry_time", "strike")
SUMMED_MEASURES = ("price", "underlying_delta", "market_width")


def straddle_quotes(ticks: DataFrame) -> DataFrame:
    """Return one row per tick and standard straddle whose call and put are both valid.

    A single aggregation deduplicates the quotes and pairs the two legs.
    """
    standard_ticks = ticks.where(
        (F.col("expiry_cycle") == conventions.EXPIRY_CYCLE)
        & (F.col("contract_type") == conventions.CONTRACT_TYPE)
        & is_finite("strike")
    )
    measures = F.struct(*ordering_measures(*SUMMED_MEASURES, "base_price"))
    legs = standard_ticks.groupBy("fund", "time", *STRADDLE_KEY).agg(
        *(
            F.min(F.when(F.col("option_kind") == k, measures)).alias(k)
            for k in ("call", "put")
        )
    )

    def is_valid_leg(leg: str) -> Column:
        return is_finite(*(f"{leg}.{name}" for name in SUMMED_MEASURES)) & is_positive(
            f"{leg}.base_price"
        )

    return legs.where(is_valid_leg("call") & is_valid_leg("put")).select(
        "fund",
        local_day().alias("trade_date"),
        "time",
        *STRADDLE_KEY,
        double("call.base_price").alias("base_price"),
        *(
            (double(f"call.{name}") + double(f"put.{name}")).alias(name)
            for name in SUMMED_MEASURES
        ),
    )


def straddle_trades(ticks: DataFrame) -> DataFrame:
    """Return one trade per fund and exchange day, with its P&L and the fund's cumulative P&L.

    At the day's first quote, the straddle with the nearest expiry and the strike nearest the base
    price is sold. It is delta-hedged with the fund at each of its quotes and bought back at its
    last quote of the day. Entry and exit each cost half the bid-ask spread.
    """
    quotes = materialize(straddle_quotes(ticks), "straddle-quotes")
    candidates = quotes.withColumn(
        "distance", F.abs(double("strike") - F.col("base_price"))
    )
    entries = first_rows(
        candidates,
        TRADE_KEY,
        ("time", "expiry_date", "expiry_time", "distance", "strike"),
    )
    positions = broadcast_if_small(
        materialize(entries.select(*TRADE_KEY, *STRADDLE_KEY), "sold-straddles")
    )

    trade_window = Window.partitionBy(*TRADE_KEY).orderBy("time")
    price_change = F.lead("base_price").over(trade_window) - F.col("base_price")
    position_quotes = quotes.join(
        positions, [*TRADE_KEY, *STRADDLE_KEY], "left_semi"
    ).withColumn("move", price_change)
    trades = position_quotes.groupBy(*TRADE_KEY, *STRADDLE_KEY).agg(
        F.min("time").alias("entry_time"),
        F.max("time").alias("exit_time"),
        (F.min_by("price", "time") - F.max_by("price", "time")).alias("option_pnl"),
        F.sum(F.col("underlying_delta") * F.col("move")).alias("hedge_pnl"),
        (
            (F.min_by("market_width", "time") + F.max_by("market_width", "time")) / 2
        ).alias("cost"),
    )
    cumulative_window = Window.partitionBy("fund").orderBy("trade_date")
    return (
        trades.where(F.col("exit_time") > F.col("entry_time"))
        .withColumn("pnl", F.col("option_pnl") + F.col("hedge_pnl") - F.col("cost"))
        .withColumn("total_pnl", F.sum("pnl").over(cumulative_window))
    )
