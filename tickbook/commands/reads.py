"""Read-only commands."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.commands.options import (
    OPTIONAL_TIME_RANGE,
    DATE_RANGE,
    FUND,
    OPTIONAL_DATE_RANGE,
    SQL_QUERY_OPTIONS,
    STORE,
    TABLE,
    CommandRegistry,
    Option,
    day,
    moment,
    optional,
    required,
    boolean_flag,
    zone,
)
from tickbook.models import calibration, factors, smile
from tickbook.operators import (
    arbitrage,
    audits,
    bars,
    prices,
    reads,
    storage,
    surface,
    valuation,
)
from tickbook.operators.backtest import straddle_trades
from tickbook.operators.correlations import closest_peers
from tickbook.operators.sketches import quote_quantiles
from tickbook.plans import inventory, sql
from tickbook.queries.catalog import QUERIES
from tickbook.sources.scans import scan
from tickbook.store import TickStore
from tickbook.tables import LAYOUTS, TICKS

COMMANDS = CommandRegistry()

# Built-in queries whose only input is ticks, as functions that accept any tick DataFrame.
ANALYSES = {
    "level_constancy": audits.level_constancy,
    "calendar_audit": audits.calendar_findings,
    "incomplete_chains": audits.incomplete_chains,
    "stored_feature_audit": audits.feature_findings,
    "approx_quote_quantiles": quote_quantiles,
    "intraday_bars": bars.intraday_bars,
    "gap_filled_prices": prices.gap_filled,
    "daily_returns": prices.daily_returns,
    "realized_vs_implied": prices.realized_vs_implied,
    "ewma_volatility": prices.ewma_volatility,
    "fund_correlations": closest_peers,
    "option_daily_bars": bars.option_bars,
    "atm_term_structure": surface.at_the_money,
    "volatility_surface_grid": surface.surface_grid,
    "constant_maturity_volatility": surface.constant_maturity,
    "top_volatility_movers": surface.top_movers,
    "put_call_parity": arbitrage.parity_breaks,
    "strike_arbitrage": arbitrage.strike_breaks,
    "monotone_strike_prices": arbitrage.monotone_prices,
    "implied_volatility": valuation.implied_volatilities,
    "greek_pnl_explain": valuation.explain_price_changes,
    "expiry_settlement": valuation.settlements,
    "straddle_backtest": straddle_trades,
    "smile_fit": smile.fit_smiles,
    "surface_calibration": calibration.calibrate_surfaces,
    "term_structure_factors": factors.term_structure_factors,
}

ZONE = optional(
    "--tz", zone, dest="zone", help="the zone of dates and of times without an offset"
)


@COMMANDS.add("size", STORE)
def _size(store: TickStore) -> DataFrame:
    """Show the tick table's storage size and reclaimable bytes."""
    by_file = inventory.file_listing(store).groupBy("table_name", "file_path")
    size = storage.table_size(
        by_file.agg(F.sum("file_bytes").alias("file_bytes")), TICKS.name
    )
    return size.withColumn(
        "unused_bytes", F.lit(inventory.reclaimable_bytes(store.ticks))
    )


@COMMANDS.add("compression-stats", STORE)
def _compression_stats(store: TickStore) -> DataFrame:
    """Show the compression status and space savings of each tick chunk."""
    stats = storage.compression_stats(inventory.file_listing(store), TICKS.name)
    return stats.orderBy("chunk_day", "fund_slot")


@COMMANDS.add("rollup-sizes", STORE)
def _rollup_sizes(store: TickStore) -> DataFrame:
    """Show the storage size of each rollup."""
    sizes = storage.rollup_sizes(
        inventory.file_listing(store), inventory.rollup_views(store)
    )
    return sizes.orderBy("view_name")


@COMMANDS.add("show", STORE, TABLE, *OPTIONAL_DATE_RANGE)
def _show(store: TickStore, table: str, **days: date) -> DataFrame:
    """Show rows in the UTC date range [start, end) from any stored table, such as quarantine."""
    return scan(store.table(LAYOUTS[table]), **days)


@COMMANDS.add("unused-folders", STORE, TABLE)
def _unused_folders(store: TickStore, table: str) -> str:
    """List the directories that a table no longer references."""
    return "\n".join(inventory.unused_folders(store.table(LAYOUTS[table])))


def _register_read_command(
    name: str, read_fn: Callable[..., DataFrame], *options: Option
) -> None:
    def handler(store: TickStore, **kwargs: Any) -> DataFrame:
        return read_fn(store.ticks, **kwargs)

    handler.__doc__ = read_fn.__doc__
    COMMANDS.add(name, STORE, *options)(handler)


_register_read_command("day-data", reads.day_data, FUND, required("--day", day), ZONE)
_register_read_command(
    "open-data-daily", reads.open_data_daily, FUND, *DATE_RANGE, ZONE
)
_register_read_command(
    "snapshot",
    reads.snapshot,
    FUND,
    required("--start", moment),
    required("--end", moment),
    optional("--dir", dest="direction", choices=reads.DIRECTIONS),
    ZONE,
)
_register_read_command(
    "exact-snapshot",
    reads.exact_snapshot,
    FUND,
    required("--ts", moment, dest="time"),
    ZONE,
)
_register_read_command(
    "one-strike-series",
    reads.one_strike_series,
    FUND,
    required("--expiry", day),
    required("--strike", float),
    *OPTIONAL_TIME_RANGE,
    ZONE,
    boolean_flag("--nearest-float", "narrow the strike to 32 bits before comparing"),
)
_register_read_command(
    "expiry-history", reads.expiry_history, FUND, required("--expiry", day)
)
_register_read_command("time-range", reads.time_range, *OPTIONAL_TIME_RANGE, ZONE)
_register_read_command(
    "chain-as-of", reads.chain_as_of, required("--ts", moment, dest="time"), ZONE
)


@COMMANDS.add("sql", STORE, *SQL_QUERY_OPTIONS, ZONE, *OPTIONAL_DATE_RANGE)
def _sql(
    store: TickStore, query: str, values: Sequence = (), **options: Any
) -> DataFrame:
    """Run SQL over raw_pricing, daily_ohlc, daily_open_data and expiry_pricing."""
    return sql.run_sql(store, query, dict(values), **options)


@COMMANDS.add(
    "analyse",
    STORE,
    required("--job", choices=ANALYSES),
    optional("--fund"),
    *OPTIONAL_TIME_RANGE,
)
def _analyse(store: TickStore, job: str, **selection: Any) -> DataFrame:
    """Run an audit or analysis on stored ticks, optionally filtered by fund or UTC time range."""
    return ANALYSES[job](scan(store.ticks, **selection))


@COMMANDS.add(
    "run", required("--query", choices=QUERIES, metavar="NAME"), required("--data")
)
def _run(spark: SparkSession, query: str, data: str) -> DataFrame:
    """Run a built-in query on a directory of input tables."""
    return QUERIES[query](spark, data)
