"""Data quality checks for issues in stored ticks that the table's constraints do not catch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions import features
from tickbook.functions.calendar import is_holiday, is_weekend, trading_days_between
from tickbook.functions.clock import local_day, utc_day, to_wall_clock
from tickbook.functions.numeric import double, is_finite
from tickbook.operators.joins import join_summary
from tickbook.schema import EXPIRY_MEASURES, OPTION_KEY, TICK_EXPIRY_KEY, TICK_KEY

# The grain at which each column should be constant, from finest to coarsest.
LEVELS = (
    ("strike", (*TICK_EXPIRY_KEY, "strike"), ("strike_moneyness", "basevol_moneyness")),
    (
        "expiry",
        TICK_EXPIRY_KEY,
        tuple(name for name in EXPIRY_MEASURES if name != "base_price"),
    ),
    ("tick", TICK_KEY, ("base_price",)),
)

FEATURE_TOLERANCE = 1e-5


def level_constancy(ticks: DataFrame) -> DataFrame:
    """Count, per fund and column, the groups in which the column has more than one value.

    The ticks are scanned once. Each level is rolled up from the previous one, carrying the min and
    max of columns still to be checked and the counts of those already checked.
    """
    scopes = {name: scope for scope, _, names in LEVELS for name in names}

    def rollup_exprs(name: str) -> list[str]:
        return [
            f"sum(groups_{name}) AS groups_{name}",
            f"sum(broken_{name}) AS broken_{name}",
            f"min(since_{name}) AS since_{name}",
        ]

    def min_max_exprs(name: str) -> list[str]:
        return [f"min(low_{name}) AS low_{name}", f"max(high_{name}) AS high_{name}"]

    def check_exprs(name: str) -> list[str]:
        return [
            f"1L AS groups_{name}",
            f"if(low_{name} = high_{name}, 0L, 1L) AS broken_{name}",
            f"if(low_{name} = high_{name}, NULL, time) AS since_{name}",
        ]

    bound_exprs = (
        f"{name} AS {bound}_{name}" for name in scopes for bound in ("low", "high")
    )
    groups = ticks.selectExpr("*", *bound_exprs)
    checked_cols = set()
    for _, keys, names in LEVELS:
        agg_exprs = (
            rollup_exprs(name) if name in checked_cols else min_max_exprs(name)
            for name in scopes
        )
        groups = groups.groupBy(*keys).agg(
            *(F.expr(expr) for exprs in agg_exprs for expr in exprs)
        )
        groups = groups.selectExpr(
            "*", *(expr for name in names for expr in check_exprs(name))
        )
        checked_cols.update(names)

    summary_structs = ", ".join(
        f"struct('{name}' AS column_name, '{scope}' AS scope, sum(groups_{name}) AS group_count,"
        f" sum(broken_{name}) AS broken_groups, min(since_{name}) AS first_broken_time)"
        for name, scope in scopes.items()
    )
    per_fund = groups.groupBy("fund").agg(F.expr(f"array({summary_structs}) AS lines"))
    return per_fund.select("fund", F.inline("lines"))


def calendar_findings(ticks: DataFrame) -> DataFrame:
    """Return exchange days with rows although the market was closed, and trading days with none.

    Missing days are derived from gaps between a fund's stored days, without a calendar join.
    """
    daily_counts = (
        ticks.groupBy(*TICK_KEY)
        .count()
        .groupBy("fund", local_day().alias("day"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("ticks"))
    )
    next_day = F.lead("day").over(Window.partitionBy("fund").orderBy("day"))
    missing_days = trading_days_between(F.date_add("day", 1), F.date_sub("next_day", 1))
    days_to_check = F.array_prepend(F.coalesce(missing_days, F.array()), F.col("day"))
    has_data = F.col("trade_date") == F.col("day")
    finding = (
        F.when(~has_data, "missing")
        .when(is_weekend("day"), "weekend")
        .when(is_holiday("day"), "holiday")
    )
    return (
        daily_counts.withColumn("next_day", next_day)
        .withColumn("trade_date", F.explode(days_to_check))
        .select(
            "fund",
            "trade_date",
            finding.alias("finding"),
            F.when(has_data, F.col("row_count")).otherwise(0).alias("row_count"),
            F.when(has_data, F.col("ticks")).otherwise(0).alias("ticks"),
        )
        .where(F.col("finding").isNotNull())
    )


def _option_counts(ticks: DataFrame, period_col: str, prefix: str) -> DataFrame:
    options = ticks.select(period_col, *OPTION_KEY).distinct()
    return options.groupBy("fund", period_col).agg(
        F.count("*").alias(f"{prefix}_options"),
        F.count_if(F.col("option_kind") == "call").alias(f"{prefix}_calls"),
    )


def incomplete_chains(ticks: DataFrame) -> DataFrame:
    """Return ticks missing options that the fund has at other times on the same exchange day.

    A tick's options are a subset of that day's options, so comparing counts is sufficient.
    """
    actual = _option_counts(ticks, "time", "present").withColumn(
        "trade_date", local_day()
    )
    expected = _option_counts(
        ticks.withColumn("trade_date", local_day()), "trade_date", "expected"
    )
    missing_options = F.col("expected_options") - F.col("present_options")
    missing_calls = F.col("expected_calls") - F.col("present_calls")
    return (
        join_summary(actual, expected, ("fund", "trade_date"))
        .where(missing_options > 0)
        .select(
            *TICK_KEY,
            "trade_date",
            "present_options",
            "expected_options",
            missing_calls.alias("missing_calls"),
            (missing_options - missing_calls).alias("missing_puts"),
        )
    )


def _count_mismatches(name: str, expected: Column, *input_cols: str) -> Column:
    tolerance = FEATURE_TOLERANCE * F.greatest(F.lit(1.0), F.abs(expected))
    is_match = is_finite(name, *input_cols) & (
        F.abs(double(name) - expected) <= tolerance
    )
    return F.count_if(~F.coalesce(is_match, F.lit(False))).alias(f"bad_{name}")


def feature_findings(ticks: DataFrame) -> DataFrame:
    """Count rows whose derived columns differ from the recomputed values, per fund and UTC day."""
    seconds = features.seconds_to_expiry(
        to_wall_clock("time"), "expiry_date", "expiry_time"
    )
    strike_inputs = ("forward", "strike", "vola_time_to_expiry")
    basevol_inputs = ("strike_moneyness", "base_volatility")
    return ticks.groupBy("fund", utc_day().alias("chunk_day")).agg(
        F.count("*").alias("row_count"),
        _count_mismatches("time_to_expiry", features.calendar_years(seconds)),
        _count_mismatches(
            "strike_moneyness",
            features.strike_moneyness(*strike_inputs),
            *strike_inputs,
        ),
        _count_mismatches(
            "basevol_moneyness",
            features.basevol_moneyness(*basevol_inputs),
            *basevol_inputs,
        ),
    )
