"""Views of the volatility surface: term structure, grid, constant maturity and movers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.clock import day_bucket
from tickbook.functions.numeric import double, is_finite, is_positive
from tickbook.operators.bars import option_bars
from tickbook.operators.picks import ordering_measures, first_rows
from tickbook.schema import OPTION_KEY, TICK_EXPIRY_KEY, TICK_KEY

MONEYNESS_BINS_PER_UNIT = 200
TENOR_BINS_PER_YEAR = 52
MAX_PLAUSIBLE_MAGNITUDE = 1_000_000


def at_the_money(ticks: DataFrame) -> DataFrame:
    """Return the call and put with the strike nearest the forward, per tick and expiry.

    Ties go to the lower strike, then to the smallest row in table order.
    """
    output_cols = ("forward", "price", "volatility", "market_width", "time_to_expiry")
    keys = (*TICK_EXPIRY_KEY, "option_kind")
    valid_ticks = ticks.where(is_finite("strike", "forward", "volatility"))
    candidates = valid_ticks.withColumn(
        "distance", F.abs(double("strike") - double("forward"))
    )
    sort_cols = (
        "distance",
        "strike",
        "contract_type",
        *ordering_measures(*output_cols),
    )
    return first_rows(candidates, keys, sort_cols).select(*keys, "strike", *output_cols)


def surface_grid(ticks: DataFrame) -> DataFrame:
    """Aggregate volatility and quote width per fund, UTC day, moneyness bin and weeks to expiry."""
    input_cols = (
        "volatility",
        "market_width",
        "basevol_moneyness",
        "vola_time_to_expiry",
    )
    moneyness_bin = F.floor(MONEYNESS_BINS_PER_UNIT * double("basevol_moneyness"))
    tenor_bin = F.floor(TENOR_BINS_PER_YEAR * double("vola_time_to_expiry"))
    cells = ticks.where(
        F.greatest(*map(F.abs, input_cols)) < MAX_PLAUSIBLE_MAGNITUDE
    ).groupBy(
        "fund",
        day_bucket().alias("bucket"),
        moneyness_bin.cast("int").alias("moneyness_bin"),
        tenor_bin.cast("int").alias("tenor_bin"),
    )
    return cells.agg(
        F.count("*").alias("observations"),
        F.avg("volatility").alias("mean_volatility"),
        F.min("volatility").alias("min_volatility"),
        F.max("volatility").alias("max_volatility"),
        F.avg("market_width").alias("mean_width"),
    )


def constant_maturity(ticks: DataFrame, days: int = 30) -> DataFrame:
    """Compute the at-the-money volatility at a fixed horizon for each tick.

    Total variance is interpolated between the expiries on either side of the horizon. If only
    one side has an expiry, its volatility is extrapolated flat.
    """
    horizon = days / 365
    term_structure = (
        ticks.where(is_positive("time_to_expiry", "base_volatility"))
        .groupBy(*TICK_KEY, F.col("time_to_expiry").alias("years"))
        .agg(F.max("base_volatility").alias("volatility"))
    )
    near_tenor = F.when(double("years") <= horizon, F.col("years"))
    far_tenor = F.when(double("years") > horizon, F.col("years"))
    bracketing_expiries = term_structure.groupBy(*TICK_KEY).agg(
        F.max(near_tenor).alias("near_years"),
        F.min(far_tenor).alias("far_years"),
        F.max_by("volatility", near_tenor).alias("near"),
        F.min_by("volatility", far_tenor).alias("far"),
    )
    t0, t1, v0, v1 = map(double, ("near_years", "far_years", "near", "far"))
    w0, w1 = v0 * v0 * t0, v1 * v1 * t1
    total_variance = w0 + (w1 - w0) * (horizon - t0) / (t1 - t0)
    volatility = F.coalesce(F.sqrt(total_variance / horizon), v0, v1).alias(
        f"volatility_{days}d"
    )
    return bracketing_expiries.select(*TICK_KEY, "near_years", "far_years", volatility)


def top_movers(ticks: DataFrame, places: int = 20) -> DataFrame:
    """Return the top options by absolute open-to-close volatility change per UTC day, across funds.

    Spark applies the limit within each task first, so no single task receives a day's full set
    of options.
    """
    bars = option_bars(ticks.where(is_finite("volatility")), "volatility")
    change = double("close") - double("open")
    window = Window.partitionBy("bucket").orderBy(F.abs(change).desc(), *OPTION_KEY)
    ranked = bars.where(F.col("open_time") < F.col("close_time")).select(
        "bucket",
        F.row_number().over(window).alias("place"),
        *OPTION_KEY,
        F.col("open").alias("open_volatility"),
        F.col("close").alias("close_volatility"),
        change.alias("volatility_change"),
    )
    return ranked.where(F.col("place") <= places)
