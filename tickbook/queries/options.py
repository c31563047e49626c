"""Option price and volatility analytics."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.operators import arbitrage, backtest, bars, surface, valuation
from tickbook.sources.inputs import read_ticks


def option_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC bars of each option's price."""
    return bars.option_bars(read_ticks(spark, data_dir))


def atm_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the at-the-money call and put for each expiry and tick."""
    return surface.at_the_money(read_ticks(spark, data_dir))


def volatility_surface_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's daily volatility surface, binned by moneyness and time to expiry."""
    return surface.surface_grid(read_ticks(spark, data_dir))


def constant_maturity_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-day constant-maturity volatility series for each fund."""
    return surface.constant_maturity(read_ticks(spark, data_dir))


def top_volatility_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 options per day by absolute open-to-close volatility change."""
    return surface.top_movers(read_ticks(spark, data_dir))


def put_call_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find call/put pairs that violate put-call parity by more than their mean quote width."""
    return arbitrage.parity_breaks(read_ticks(spark, data_dir))


def strike_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find option prices that violate monotonicity or convexity across adjacent strikes."""
    return arbitrage.strike_breaks(read_ticks(spark, data_dir))


def monotone_strike_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression per price curve, so calls fall and puts rise with strike."""
    return arbitrage.monotone_prices(read_ticks(spark, data_dir))


def implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute implied volatility from each stored price, to validate the supplied volatility."""
    return valuation.implied_volatilities(read_ticks(spark, data_dir))


def greek_pnl_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute tick-to-tick price changes to delta, gamma, vega, theta and a residual."""
    return valuation.explain_price_changes(read_ticks(spark, data_dir))


def expiry_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each expired option's payoff and compare it with its first quoted price."""
    return valuation.settlements(read_ticks(spark, data_dir))


def straddle_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily P&L of a delta-hedged short at-the-money straddle for each fund."""
    return backtest.straddle_trades(read_ticks(spark, data_dir))
