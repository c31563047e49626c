"""Shared DuckDB SQL fragments for the reference queries.

The fragments favour readability over performance and are independent of the session time zone.
Input tables must be registered as views with the same names.
"""

from tickbook.schema import (
    CURVE_KEY,
    EXPIRY_MEASURES,
    OPTION_KEY,
    QUOTE_KEY,
    TICK_COLUMNS,
    TICK_EXPIRY_KEY,
)

COLUMNS = ", ".join(TICK_COLUMNS)
OPTION_KEY_SQL = ", ".join(OPTION_KEY)
QUOTE_KEY_SQL = ", ".join(QUOTE_KEY)
CURVE_KEY_SQL = ", ".join(CURVE_KEY)
TICK_EXPIRY_KEY_SQL = ", ".join(TICK_EXPIRY_KEY)

UTC_DAY = "timezone('UTC', time)::DATE"
BUCKET = "timezone('UTC', timezone('UTC', time)::DATE::TIMESTAMP)"
EXCHANGE_LOCAL_TIME = "timezone('America/Chicago', time)"

IS_VALID = f"""(
    {" AND ".join(f"{name} IS NOT NULL" for name in TICK_COLUMNS)}
    AND option_kind IN ('call', 'put')
)"""
DEDUPLICATED_FEED = "(SELECT DISTINCT ON (row_id) * FROM pricing_feed)"
VALID_FEED = f"(SELECT * FROM {DEDUPLICATED_FEED} WHERE {IS_VALID})"

QUOTES = f"""(
    SELECT * FROM raw_pricing
    QUALIFY row_number() OVER (PARTITION BY {QUOTE_KEY_SQL} ORDER BY {COLUMNS}) = 1
)"""

TICK_PRICES = """(
    SELECT fund, time, max(base_price) AS price FROM raw_pricing
    WHERE isfinite(base_price) AND base_price > 0 GROUP BY ALL
)"""

HOLIDAYS = """(
    SELECT nominal_date + CASE isodow(nominal_date) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END
               AS holiday,
           nominal_date
    FROM (
        SELECT d::DATE AS nominal_date, year(d) AS y, strftime(d, '%m-%d') AS fixed,
               strftime(d, '%b %a ') || ((day(d) + 6) // 7) AS nth
        FROM range(DATE '1970-01-01', DATE '2100-01-01', INTERVAL 1 DAY) days(d)
    )
    WHERE fixed IN ('01-01', '07-04', '11-11', '12-25') OR (fixed = '06-19' AND y >= 2021)
       OR nth IN ('Feb Mon 3', 'Sep Mon 1', 'Oct Mon 2', 'Nov Thu 4')
       OR (nth = 'Jan Mon 3' AND y >= 1986)
       OR (nth LIKE 'May Mon%' AND month(nominal_date + 7) = 6)
)"""


def utc(timestamp: str) -> str:
    """Return a UTC timestamp literal."""
    return f"timezone('UTC', TIMESTAMP '{timestamp}')"


def all_finite(*columns: str) -> str:
    return " AND ".join(f"isfinite({column})" for column in columns)


def all_positive(*columns: str) -> str:
    return " AND ".join(f"isfinite({column}) AND {column} > 0" for column in columns)


def is_trading_day(day: str) -> str:
    return f"(isodow({day}) < 6 AND {day} NOT IN (SELECT holiday FROM {HOLIDAYS}))"


def date_series(start: str, end: str) -> str:
    """Return a SELECT expression that yields one row per date from start to end, inclusive."""
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE"


def ticks_with_feed(condition: str = "true") -> str:
    """Return a subquery that unions the stored ticks with valid feed rows matching a condition."""
    return f"""(
        SELECT {COLUMNS} FROM raw_pricing
        UNION ALL SELECT {COLUMNS} FROM {VALID_FEED} WHERE {condition}
    )"""


def ohlc_aggregates(measure: str) -> str:
    """Return the aggregate expressions for an open-high-low-close (OHLC) bar."""
    return f"""
        min(time) AS open_time, first({measure} ORDER BY time, {measure}) AS open,
        max(time) AS close_time, last({measure} ORDER BY time, {measure}) AS close,
        count(*) AS observations, max({measure}) AS high, min({measure}) AS low"""


def daily_bars(ticks: str) -> str:
    return f"SELECT fund, {BUCKET} AS bucket, {ohlc_aggregates('base_price')} FROM {ticks} GROUP BY ALL"


def opening_rows(ticks: str) -> str:
    return f"""
        SELECT {BUCKET} AS bucket, {COLUMNS} FROM {ticks}
        QUALIFY row_number() OVER (PARTITION BY {BUCKET}, {OPTION_KEY_SQL} ORDER BY {COLUMNS}) = 1"""


def expiry_values(ticks: str) -> str:
    max_aggregates = ", ".join(f"max({name}) AS {name}" for name in EXPIRY_MEASURES)
    return f"SELECT {TICK_EXPIRY_KEY_SQL}, {max_aggregates} FROM {ticks} GROUP BY ALL"


ROW_SPAN = "count(*) AS row_count, min(time) AS first_time, max(time) AS last_time"
PRICE_SUM = "coalesce(sum(price::DOUBLE) FILTER (isfinite(price)), 0) AS price_sum"
