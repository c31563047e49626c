"""DuckDB reference SQL for the streaming queries' final output, computed over the full input."""

from tickbook.queries.common_sql import (
    COLUMNS,
    VALID_FEED,
    daily_bars,
    expiry_values,
    opening_rows,
    all_positive,
    ticks_with_feed,
)

STREAM_ROLLUP_REFRESH = daily_bars(ticks_with_feed())

STREAM_DAILY_OHLC = daily_bars(ticks_with_feed("sent_at <= time + INTERVAL 336 HOUR"))

STREAM_CLOSED_DAYS = f"""
SELECT * FROM ({daily_bars("raw_pricing")})
WHERE bucket + INTERVAL 24 HOUR + INTERVAL 336 HOUR <= (SELECT max(time) FROM raw_pricing)
"""

STREAM_OPEN_DATA = opening_rows(VALID_FEED)

STREAM_EXPIRY_PRICING = expiry_values(VALID_FEED)

STREAM_LATEST_SNAPSHOT = f"""
SELECT row_id, {COLUMNS} FROM {VALID_FEED} QUALIFY time = max(time) OVER (PARTITION BY fund)
"""

STREAM_TICK_SESSIONS = f"""
WITH ticks AS (
    SELECT fund, time, count(*) AS row_count, max(sent_at) AS sent_at,
           time > lag(time) OVER (PARTITION BY fund ORDER BY time) + INTERVAL 10 MINUTE AS breaks
    FROM {VALID_FEED} GROUP BY fund, time
)
SELECT fund, min(time) AS first_time, max(time) AS last_time, count(*) AS ticks,
       sum(row_count)::BIGINT AS row_count, max(sent_at) AS last_sent_at
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY fund ORDER BY time) AS n FROM ticks)
GROUP BY fund, n
"""

STREAM_JOIN_MARKS = f"""
SELECT o.mark_id, u.mark_id AS base_mark_id, fund, time, expiry_date, option_kind, strike, price,
       base_price
FROM option_marks o JOIN underlying_marks u USING (fund, time)
WHERE {all_positive("base_price")}
"""
