"""DuckDB reference SQL for the read queries with their default arguments."""

from tickbook.queries.common_sql import (
    COLUMNS,
    OPTION_KEY_SQL,
    PRICE_SUM,
    UTC_DAY,
    opening_rows,
    utc,
)
from tickbook.schema import TICK_COLUMNS

FUND_ROWS = f"SELECT {COLUMNS} FROM raw_pricing WHERE fund = 'QVZ1'"
MARKET_TIME = utc("2023-11-16 18:00:00")
SNAPSHOT_RANGE = f"""
    {FUND_ROWS} AND time >= {utc("2023-11-03 20:00:00")} AND time < {utc("2023-11-07")}"""

DAY_DATA = f"{FUND_ROWS} AND {UTC_DAY} = DATE '2023-11-06' ORDER BY time DESC"

OPEN_DATA_DAILY = opening_rows(
    f"({FUND_ROWS} AND time BETWEEN {utc('2023-11-01')} AND {utc('2023-11-07')})"
)

SNAPSHOT_LATEST = f"{SNAPSHOT_RANGE} QUALIFY time = max(time) OVER ()"

SNAPSHOT_EARLIEST = f"{SNAPSHOT_RANGE} QUALIFY time = min(time) OVER ()"

EXACT_SNAPSHOT = f"{FUND_ROWS} AND time = {utc('2023-11-06 14:30:00')}"

ONE_STRIKE_SERIES = f"""
{FUND_ROWS} AND expiry_date = DATE '2023-11-17' AND strike = 3200
  AND year({UTC_DAY}) BETWEEN 1970 AND 2999
ORDER BY time DESC
"""

EXPIRY_HISTORY = f"{FUND_ROWS} AND expiry_date = DATE '2023-11-17' ORDER BY time DESC"

SURFACE_SLICE = f"""
{FUND_ROWS} AND basevol_moneyness::DOUBLE BETWEEN -0.01 AND 0.01
  AND vola_time_to_expiry::DOUBLE BETWEEN 0.02 AND 0.1
ORDER BY time DESC
"""

TIME_RANGE_SCAN = f"""
SELECT {COLUMNS} FROM raw_pricing
WHERE time >= {utc("2023-11-03 17:00:00")} AND time < {utc("2023-11-07 01:00:00")}
ORDER BY time DESC
"""

SNAPSHOT_ALL_FUNDS = f"""
SELECT {COLUMNS} FROM raw_pricing WHERE time >= {utc("1970-01-01")} AND time < {MARKET_TIME}
QUALIFY time = max(time) OVER (PARTITION BY fund)
"""

CHAIN_AS_OF = f"""
SELECT {COLUMNS}, (epoch_us({MARKET_TIME}) - epoch_us(time)) // 1000000 AS age_seconds
FROM raw_pricing WHERE time <= {MARKET_TIME} AND expiry_date >= DATE '2023-11-16'
QUALIFY row_number() OVER (
    PARTITION BY {OPTION_KEY_SQL} ORDER BY {", ".join(f"{name} DESC" for name in TICK_COLUMNS)}) = 1
"""

CLOSING_EXPIRY_VALUES = f"""
SELECT fund, time, expiry_date, expiry_time, timezone('UTC', utc_day::TIMESTAMP) AS bucket,
       max(forward) AS forward, max(base_volatility) AS base_volatility, observations
FROM (
    SELECT *, {UTC_DAY} AS utc_day, count(*) OVER fund_day AS observations,
           max(time) OVER fund_day AS close_time
    FROM raw_pricing WINDOW fund_day AS (PARTITION BY fund, {UTC_DAY})
)
WHERE time = close_time AND expiry_cycle = 'WEEKLY' AND year(utc_day) BETWEEN 1970 AND 2999
GROUP BY ALL
"""

BATCH_SNAPSHOTS = """
WITH chains AS (
    SELECT fund, time, count(*) AS row_count, count(DISTINCT expiry_date) AS expiries,
           max(base_price) AS base_price
    FROM raw_pricing GROUP BY ALL
), found AS (
    SELECT request_id, fund,
           CASE WHEN read_name = 'exact_snapshot' THEN max(time) FILTER (time = start_time)
                WHEN direction = 'asc'
                    THEN min(time) FILTER (time >= start_time AND time < end_time)
                WHEN coalesce(direction, 'desc') = 'desc'
                    THEN max(time) FILTER (time >= start_time AND time < end_time)
           END AS snapshot_time
    FROM read_requests LEFT JOIN chains USING (fund)
    WHERE read_name IN ('snapshot', 'exact_snapshot')
    GROUP BY request_id, fund, read_name, direction
)
SELECT request_id, snapshot_time, coalesce(row_count, 0) AS row_count,
       coalesce(expiries, 0) AS expiries, base_price
FROM found LEFT JOIN chains ON chains.fund = found.fund AND chains.time = snapshot_time
"""

BATCH_STRIKE_SERIES = f"""
SELECT r.request_id, p.*
FROM read_requests r
JOIN raw_pricing p ON p.fund = r.fund AND p.expiry_date = r.expiry_date
                  AND p.strike::DOUBLE = r.strike
WHERE r.read_name = 'one_strike_series'
  AND p.time >= coalesce(r.start_time, {utc("1970-01-01")})
  AND p.time < coalesce(r.end_time, {utc("3000-01-01")})
"""

BATCH_OPEN_DATA = f"""
SELECT request_id, bucket, count(*) AS option_count, min(time) AS first_time,
       max(time) AS last_time, {PRICE_SUM}
FROM read_requests JOIN ({opening_rows("raw_pricing")}) USING (fund)
WHERE read_name = 'open_data_daily'
  AND timezone('UTC', time) BETWEEN start_date::TIMESTAMP AND end_date::TIMESTAMP
GROUP BY ALL
"""

EXPORT_REQUESTED_DAYS = f"""
SELECT asked.*, count(time) AS row_count, max(time) AS newest_time, min(time) AS oldest_time
FROM (
    SELECT fund, start_date AS export_day, count(*) AS requests FROM read_requests
    WHERE read_name = 'day_data' AND start_date IS NOT NULL GROUP BY ALL
) asked
LEFT JOIN raw_pricing p ON p.fund = asked.fund AND {UTC_DAY} = export_day
GROUP BY ALL
"""
