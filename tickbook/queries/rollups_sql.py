"""DuckDB reference SQL for the rollup queries."""

from tickbook.queries.common_sql import (
    BUCKET,
    OPTION_KEY_SQL,
    UTC_DAY,
    VALID_FEED,
    ohlc_aggregates,
    daily_bars,
    expiry_values,
    opening_rows,
    ticks_with_feed,
    utc,
)

MONDAY = "date_trunc('week', timezone('UTC', time))"
BACKFILL_CUT = utc("2023-11-24")
WINDOW_START = utc("2023-11-18")
WINDOW_END = utc("2023-11-30")

DAILY_OHLC = daily_bars("raw_pricing")

DAILY_OPEN_DATA = opening_rows("raw_pricing")

EXPIRY_PRICING = expiry_values("raw_pricing")

WEEKLY_OHLC = f"""
SELECT fund, timezone('UTC', {MONDAY}::TIMESTAMP) AS bucket, {ohlc_aggregates("base_price")},
       count(DISTINCT {UTC_DAY}) AS day_count
FROM raw_pricing GROUP BY ALL
"""

OHLC_REFRESH_FULL = f"SELECT * FROM ({DAILY_OHLC}) WHERE bucket < {BACKFILL_CUT}"

OHLC_REFRESH_WINDOW = daily_bars(
    ticks_with_feed(f"time >= {WINDOW_START} AND time < {WINDOW_END}")
)

OPEN_DATA_REFRESH = (
    f"SELECT * FROM ({opening_rows(ticks_with_feed())}) WHERE bucket < {WINDOW_END}"
)

OHLC_REALTIME = f"""
SELECT *, bucket < {BACKFILL_CUT} AS materialized
FROM ({daily_bars(ticks_with_feed(f"time >= {BACKFILL_CUT}"))})
"""

CHANGED_BUCKETS = f"""
SELECT fund, bucket, new_rows, last_sent_at, coalesce(observations, 0) AS stored_rows,
       CASE WHEN bucket < {WINDOW_START} THEN 'too_old' WHEN bucket >= {WINDOW_END} THEN 'too_new'
            ELSE 'refresh' END AS ohlc_action,
       if(bucket >= {WINDOW_END}, 'too_new', 'refresh') AS open_data_action
FROM (
    SELECT fund, {BUCKET} AS bucket, count(*) AS new_rows, max(sent_at) AS last_sent_at
    FROM {VALID_FEED} GROUP BY ALL
) LEFT JOIN ({DAILY_OHLC}) USING (fund, bucket)
"""

REPAIR_ROLLUP_DRIFT = f"""
SELECT t.*, coalesce(s.observations, 0) AS stored_observations,
       [t.open, t.high, t.low, t.close] IS DISTINCT FROM [s.open, s.high, s.low, s.close]
           AS prices_changed
FROM ({daily_bars(ticks_with_feed())}) t
SEMI JOIN (SELECT fund, {BUCKET} AS bucket FROM {VALID_FEED}) USING (fund, bucket)
LEFT JOIN ({DAILY_OHLC}) s USING (fund, bucket)
WHERE t.bucket < {WINDOW_START}
"""

# Include a feed row if a run at or after its send time refreshed its entire day.
_SEEN_BY_A_RUN = f"""EXISTS (
    FROM generate_series(
        {utc("2023-11-29 06:00:00")}, {utc("2023-12-01 06:00:00")}, INTERVAL 12 HOUR) runs(run)
    WHERE sent_at <= run
      AND {BUCKET} BETWEEN run - INTERVAL 336 HOUR AND run - INTERVAL 48 HOUR
)"""

SCHEDULED_MAINTENANCE = daily_bars(ticks_with_feed(_SEEN_BY_A_RUN))

EXACT_DISTINCT_OPTIONS = f"""
SELECT fund, period, count(*) AS row_count, count(DISTINCT ({OPTION_KEY_SQL})) AS option_count
FROM (SELECT *, unnest(['all', strftime({MONDAY}, '%Y-%m-%d')]) AS period FROM raw_pricing)
GROUP BY ALL
"""
