"""DuckDB SQL reference implementations of the calendar queries."""

from tickbook.queries.common_sql import HOLIDAYS, date_series, is_trading_day

SESSIONS = f"""(
    SELECT * FROM (SELECT *, {date_series("start_date", "end_date")} AS trade_date FROM load_requests)
    WHERE {is_trading_day("trade_date")}
)"""

FEDERAL_HOLIDAYS = f"""
SELECT * FROM {HOLIDAYS}
WHERE holiday BETWEEN (SELECT min(start_date) FROM load_requests)
                  AND (SELECT max(end_date) FROM load_requests)
"""

TRADING_DAYS = f"""
SELECT request_id, trade_date, fund,
       (row_number() OVER (PARTITION BY request_id ORDER BY trade_date) - 1)::INT AS day_index
FROM {SESSIONS}
"""

EXPIRY_LADDER = f"""
SELECT request_id, trade_date,
       (row_number() OVER (PARTITION BY request_id, trade_date ORDER BY expiry_date) - 1)::INT
           AS expiry_index,
       fund, expiry_date
FROM (
    SELECT *, {date_series("trade_date + 1", "trade_date + 14 * num_expiries + 21")} AS expiry_date
    FROM {SESSIONS}
)
WHERE isodow(expiry_date) = 5 AND (expiry_date > end_date OR {is_trading_day("expiry_date")})
QUALIFY expiry_index < num_expiries
"""

# DuckDB resolves an ambiguous local time to the later instant, so try the previous day's offset.
TICK_GRID = f"""
WITH offsets AS (
    SELECT *, unnest(generate_series(
               0, (epoch(close_time::TIME) - epoch(open_time::TIME))::BIGINT,
               greatest(freq_seconds, 1))) AS since_open
    FROM {SESSIONS} WHERE freq_seconds >= 1
), clocks AS (
    SELECT *, trade_date + open_time::TIME + to_seconds(since_open) AS wall,
           timezone(tz, wall - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS by_old_offset
    FROM offsets
)
SELECT request_id, trade_date, (since_open // freq_seconds)::INT AS tick_index, fund,
       if(timezone(tz, by_old_offset) = wall, by_old_offset, timezone(tz, wall)) AS time
FROM clocks
"""

CONTRACT_GRID = f"""
WITH listed AS (
    SELECT request_id, strike::FLOAT AS strike, unnest(['call', 'put']) AS option_kind
    FROM (SELECT *, unnest(generate_series(100, 5 * num_strikes, 5)) AS strike FROM load_requests)
)
SELECT request_id, trade_date, tick_index, expiry_date, strike, option_kind, fund, time
FROM ({TICK_GRID}) ticks
JOIN ({EXPIRY_LADDER}) expiries USING (request_id, trade_date, fund)
JOIN listed USING (request_id)
"""
