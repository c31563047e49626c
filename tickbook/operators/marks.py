"""Transform the option and underlying mark feeds into tick rows.

*Option marks* are the pricing model's output. *Underlying marks* are the fund's own prices, where
later revisions have a higher ``mark_id``. Tick-level values are computed at one row per tick, then
joined once to the much larger set of option marks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbook import conventions
from tickbook.functions import features
from tickbook.functions.clock import to_wall_clock, whole_seconds_between
from tickbook.functions.constraints import VIOLATION_PREFIX, bad_columns
from tickbook.functions.numeric import finite_or_null, is_positive, positive_or_null
from tickbook.operators import grid
from tickbook.operators.joins import broadcast_if_small, join_summary
from tickbook.operators.picks import last_rows
from tickbook.operators.timeline import as_of
from tickbook.schema import TICK_KEY, TICK_SCHEMA
from tickbook.sources.inputs import MARK_MEASURES

LINEAGE_COLUMNS = ("request_id", "mark_id", "trade_date")


def _latest_price_revisions(underlying_marks: DataFrame) -> DataFrame:
    latest_price = F.max_by("base_price", "mark_id").alias("base_price")
    return underlying_marks.groupBy(*TICK_KEY).agg(latest_price)


def with_features(
    marks: DataFrame, wall_time: Column | None = None, whole_days: bool = False
) -> DataFrame:
    """Add the five derived columns to marks that have ``base_price`` and ``expiry_index``.

    ``wall_time`` is the tick's wall-clock time, by default in the exchange's time zone.
    A column is null if a required input is null, is not finite, or fails a positivity check.
    """
    wall_time = to_wall_clock("time") if wall_time is None else wall_time
    seconds = features.seconds_to_expiry(
        wall_time, "expiry_date", F.lit(conventions.EXPIRY_TIME)
    )
    forward = features.forward_price(positive_or_null("base_price"), "expiry_index")
    vola_years = features.volatility_years(
        seconds, finite_or_null("vol_clock"), whole_days
    )
    moneyness = features.strike_moneyness(
        forward, positive_or_null("strike"), vola_years
    )
    basevol_moneyness = features.basevol_moneyness(
        moneyness, positive_or_null("base_volatility")
    )
    return marks.withColumns(
        {
            "forward": forward,
            "time_to_expiry": features.calendar_years(seconds),
            "vola_time_to_expiry": vola_years,
            "strike_moneyness": moneyness,
            "basevol_moneyness": basevol_moneyness,
        }
    )


def option_features(
    option_marks: DataFrame, underlying_marks: DataFrame, whole_days: bool = False
) -> DataFrame:
    """Derive features for arbitrary marks, indexing expiries among those at the same tick."""
    tick_expiries = (
        option_marks.select(*TICK_KEY, "expiry_date")
        .distinct()
        .groupBy(*TICK_KEY)
        .agg(F.sort_array(F.collect_list("expiry_date")).alias("expiries"))
    )
    per_tick = tick_expiries.join(
        _latest_price_revisions(underlying_marks), list(TICK_KEY), "left"
    )
    marks = join_summary(option_marks, per_tick, TICK_KEY, "left")
    indexed_marks = marks.withColumn("expiry_index", _expiry_index()).drop("expiries")
    return with_features(indexed_marks, whole_days=whole_days)


def _expiry_index() -> Column:
    return (F.array_position("expiries", F.col("expiry_date")) - 1).cast("int")


def requested_ticks(
    requests: DataFrame,
    option_marks: DataFrame,
    underlying_marks: DataFrame,
    holiday_horizon: date | None = None,
) -> DataFrame:
    """Return each request's ticks that have option marks, with their expiries and base price."""
    days = grid.with_expiries(grid.sessions(requests), holiday_horizon)
    ticks = grid.deduplicate_dst_ticks(grid.with_ticks(days))
    wall_time = to_wall_clock("time", F.col("tz")).alias("wall")
    ticks = ticks.select(
        "request_id", "trade_date", *TICK_KEY, wall_time, "expiries", "num_strikes"
    )
    marked_ticks = option_marks.select(*TICK_KEY).distinct()
    priced_ticks = marked_ticks.join(
        _latest_price_revisions(underlying_marks), list(TICK_KEY), "left"
    )
    # The planner cannot estimate the size of the exploded requests, so prevent a broadcast.
    return join_summary(ticks.hint("merge"), priced_ticks, TICK_KEY)


def _mark_drop_reason() -> Column:
    has_null_measure = F.expr(" OR ".join(f"{name} IS NULL" for name in MARK_MEASURES))
    return (
        F.when(
            positive_or_null("base_volatility").isNull(), "no usable base_volatility"
        )
        .when(finite_or_null("vol_clock").isNull(), "no usable vol_clock")
        .when(
            has_null_measure,
            F.concat(F.lit(VIOLATION_PREFIX), bad_columns(MARK_MEASURES)),
        )
    )


def marks_on_grid(ticks: DataFrame, option_marks: DataFrame) -> DataFrame:
    """Return one row per request and mark on its grid, with a ``drop_reason`` for invalid marks.

    ``ticks`` is the materialized output of ``requested_ticks``. Expiries and strikes are checked
    per mark, so the cost scales with the marks rather than the much larger option grid.
    """
    marks = option_marks.where(F.col("option_kind").isin(*conventions.OPTION_KINDS))
    price_drop_reason = F.when(
        positive_or_null("base_price").isNull(), "no usable base_price"
    )
    return (
        marks.withColumn("mark_fault", _mark_drop_reason())
        .join(broadcast_if_small(ticks), list(TICK_KEY))
        .withColumn("expiry_index", _expiry_index())
        .where((F.col("expiry_index") >= 0) & grid.is_listed_strike())
        .withColumn("drop_reason", F.coalesce(price_drop_reason, "mark_fault"))
        .drop("expiries", "num_strikes", "mark_fault")
    )


def tick_rows(grid_marks: DataFrame, whole_days: bool = False) -> DataFrame:
    """Convert the valid rows of ``marks_on_grid`` to tick rows with lineage columns."""
    constants = {
        "expiry_time": F.lit(conventions.EXPIRY_TIME),
        "expiry_cycle": F.lit(conventions.EXPIRY_CYCLE),
        "contract_type": F.lit(conventions.CONTRACT_TYPE),
    }
    valid_marks = grid_marks.where(F.col("drop_reason").isNull()).withColumns(constants)
    df = with_features(valid_marks, F.col("wall"), whole_days)
    return df.to(
        StructType([*(df.schema[name] for name in LINEAGE_COLUMNS), *TICK_SCHEMA])
    )


def with_last_base_price(
    option_marks: DataFrame, underlying_marks: DataFrame
) -> DataFrame:
    """Add the fund's latest valid price at or before each mark's time, with no staleness limit."""
    valid_prices = underlying_marks.where(is_positive("base_price"))
    prices = last_rows(valid_prices, TICK_KEY, ("mark_id", "base_price"))
    matched = join_summary(option_marks, as_of(option_marks, prices), TICK_KEY, "left")
    return matched.withColumns(
        {
            "base_mark_id": F.col("match.mark_id"),
            "base_time": F.col("match.time"),
            "base_price": F.col("match.base_price"),
            "age_seconds": whole_seconds_between("match.time", "time"),
        }
    ).drop("match")


def coverage(
    requests: DataFrame, option_marks: DataFrame, underlying_marks: DataFrame
) -> DataFrame:
    """Count the ticks with underlying marks, option marks and both, per request and trading day."""
    base_ticks = underlying_marks.select(*TICK_KEY, F.lit(True).alias("is_base"))
    option_ticks = option_marks.select(*TICK_KEY, F.lit(False).alias("is_base"))
    marked_ticks = (
        base_ticks.unionByName(option_ticks)
        .groupBy(*TICK_KEY)
        .agg(
            F.max("is_base").alias("has_base"), (~F.min("is_base")).alias("has_options")
        )
    )
    ticks = grid.deduplicate_dst_ticks(
        grid.with_ticks(grid.sessions(requests), keep_empty_days=True)
    )
    is_complete = F.coalesce(F.col("has_base") & F.col("has_options"), F.lit(False))
    return (
        join_summary(ticks, marked_ticks, TICK_KEY, "left")
        .groupBy("request_id", "trade_date")
        .agg(
            F.count("time").alias("expected_ticks"),
            F.count_if("has_base").alias("base_ticks"),
            F.count_if("has_options").alias("option_ticks"),
            F.count_if(is_complete).alias("complete_ticks"),
            F.min(F.when(~is_complete, F.col("time"))).alias("first_missing"),
        )
    )
