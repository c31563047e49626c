"""Expand load requests into the days, ticks, expiries and options of a complete load.

A single request can expand to millions of rows. Each level is an ``explode`` of the previous one,
and rows are repartitioned across the cluster before they fan out.
"""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook import conventions
from tickbook.functions.calendar import (
    dates_between,
    nominal_holiday,
    trading_days_between,
    weekly_expiries,
)
from tickbook.functions.clock import (
    SECOND,
    from_wall_clock,
    midnight,
    time_of_day,
    to_wall_clock,
)
from tickbook.session import get_parallelism


@dataclass(frozen=True)
class LoadRequest:
    """Parameters for one load run. The date and time ranges are inclusive at both ends."""

    fund: str
    start_date: date
    end_date: date
    open_time: str = conventions.SESSION_OPEN
    close_time: str = conventions.SESSION_CLOSE
    freq_seconds: int = conventions.TICK_SECONDS
    tz: str = conventions.EXCHANGE_ZONE
    num_expiries: int = conventions.NUM_EXPIRIES
    num_strikes: int = conventions.NUM_STRIKES
    request_id: int = 0

    @property
    def load_id(self) -> str:
        """A deterministic ID that is stable across runs of the same request."""
        return "/".join(map(str, asdict(self).values()))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the request as a single-row DataFrame."""
        columns = (F.lit(value).alias(name) for name, value in asdict(self).items())
        request = spark.range(1, numPartitions=1).select(*columns)
        return request.withColumn("request_id", F.col("request_id").cast("long"))


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count, since AQE would coalesce this small input to one task."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def holidays(requests: DataFrame) -> DataFrame:
    """Return the observed federal holidays between the requests' earliest start and latest end."""
    date_range = requests.agg(
        F.min("start_date").alias("first"), F.max("end_date").alias("last")
    )
    days = date_range.select(F.explode(dates_between("first", "last")).alias("holiday"))
    return days.withColumn("nominal_date", nominal_holiday("holiday")).dropna()


def trading_days(requests: DataFrame) -> DataFrame:
    """Explode requests by trading day, adding ``trade_date`` and a zero-based ``day_index``."""
    days = trading_days_between("start_date", "end_date")
    return requests.select("*", F.posexplode(days).alias("day_index", "trade_date"))


def sessions(requests: DataFrame) -> DataFrame:
    """Return the trading days, repartitioned for further expansion."""
    return _repartition_by_keys(trading_days(requests), "request_id", "trade_date")


def with_expiries(days: DataFrame, holiday_horizon: date | None = None) -> DataFrame:
    """Add an array of the ``expiries`` quoted in each session, nearest first.

    By the table's convention, a load only considers holidays up to its end date, so later holiday
    Fridays stay listed. Pass a later ``holiday_horizon`` to exclude them too.
    """
    horizon = F.greatest("end_date", F.lit(holiday_horizon))
    return days.withColumn(
        "expiries", weekly_expiries("trade_date", "num_expiries", horizon)
    )


def expiry_ladder(
    requests: DataFrame, holiday_horizon: date | None = None
) -> DataFrame:
    """Return one row per trading day and ``expiry_date``, with a zero-based ``expiry_index``."""
    ladder = F.posexplode("expiries").alias("expiry_index", "expiry_date")
    return (
        with_expiries(sessions(requests), holiday_horizon)
        .select("*", ladder)
        .drop("expiries")
    )


def with_ticks(days: DataFrame, keep_empty_days: bool = False) -> DataFrame:
    """Explode sessions by tick, adding a zero-based ``tick_index`` and ``time`` as an instant.

    Also adds the session's wall-clock ``opens`` and ``closes`` and its ``step``, in microseconds.
    """
    days = days.withColumns(
        {
            "opens": midnight("trade_date") + time_of_day("open_time"),
            "closes": midnight("trade_date") + time_of_day("close_time"),
            "step": F.col("freq_seconds").cast("long") * SECOND,
        }
    )
    has_ticks = (F.col("step") > 0) & (F.col("opens") <= F.col("closes"))
    wall_times = F.when(has_ticks, F.sequence("opens", "closes", "step"))
    explode_fn = F.posexplode_outer if keep_empty_days else F.posexplode
    ticks = days.select("*", explode_fn(wall_times).alias("tick_index", "wall"))
    return ticks.withColumn("time", from_wall_clock(F.col("wall"), F.col("tz")))


def deduplicate_dst_ticks(ticks: DataFrame) -> DataFrame:
    """Drop ticks in a DST gap that resolve to the same instant as a later tick in the session."""
    dst_shift = to_wall_clock("time", F.col("tz")) - F.col("wall")
    in_session = dst_shift.between(1, F.col("closes") - F.col("wall"))
    is_duplicate = in_session & (F.try_mod(dst_shift, "step") == 0)
    return ticks.where(~F.coalesce(is_duplicate, F.lit(False)))


def _highest_strike() -> Column:
    return F.col("num_strikes").cast("long") * conventions.STRIKE_STEP


def is_listed_strike() -> Column:
    """Check whether ``strike`` is on the strike ladder defined by the request's ``num_strikes``."""
    strike = F.col("strike").cast("double")
    is_aligned = (strike - conventions.FIRST_STRIKE) % conventions.STRIKE_STEP == 0
    return strike.between(conventions.FIRST_STRIKE, _highest_strike()) & is_aligned


def contract_grid(
    requests: DataFrame, holiday_horizon: date | None = None
) -> DataFrame:
    """Expand each request to one row per tick, expiry, strike and option kind."""
    requests_with_strikes = requests.where(
        _highest_strike() >= conventions.FIRST_STRIKE
    )
    ticks = with_ticks(with_expiries(sessions(requests_with_strikes), holiday_horizon))
    first_strike = F.lit(conventions.FIRST_STRIKE)
    step = F.lit(conventions.STRIKE_STEP)
    strikes = F.sequence(first_strike, _highest_strike(), step).cast("array<float>")
    return (
        _repartition_by_keys(ticks, "request_id", "trade_date", "tick_index")
        .withColumn("expiry_date", F.explode("expiries"))
        .withColumn("strike", F.explode(strikes))
        .withColumn("option_kind", F.explode(F.lit(list(conventions.OPTION_KINDS))))
        .drop("expiries")
    )
