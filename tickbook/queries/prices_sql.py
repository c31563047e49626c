"""DuckDB reference SQL for the fund price queries."""

from tickbook.queries.common_sql import (
    BUCKET,
    EXCHANGE_LOCAL_TIME,
    TICK_PRICES,
    ohlc_aggregates,
    date_series,
    is_trading_day,
    all_positive,
)

INTRADAY_BARS = f"""
SELECT width_minutes, fund,
       timezone('UTC', time_bucket(to_minutes(width_minutes), timezone('UTC', time))) AS bucket,
       {ohlc_aggregates("base_price")}
FROM (SELECT *, unnest([15, 60, 240]) AS width_minutes FROM raw_pricing)
GROUP BY ALL
"""

GAP_FILLED_PRICES = f"""
WITH prices AS (
    SELECT *, {EXCHANGE_LOCAL_TIME}::DATE AS tick_date FROM {TICK_PRICES}
), days AS (
    SELECT fund, {date_series("min(tick_date)", "max(tick_date)")} AS trade_date
    FROM prices GROUP BY fund
), grid AS (
    SELECT fund, timezone('America/Chicago', unnest(generate_series(
               trade_date + TIME '08:30', trade_date + TIME '15:00', INTERVAL 5 MINUTE))) AS time
    FROM days WHERE {is_trading_day("trade_date")}
)
SELECT g.fund, g.time, p.time AS source_time, p.price AS base_price,
       p.time IS DISTINCT FROM g.time AS filled
FROM grid g ASOF LEFT JOIN prices p ON p.fund = g.fund AND p.time <= g.time
"""

DAILY_RETURNS = f"""
SELECT *, ln(open::DOUBLE / lag(close::DOUBLE) OVER by_day) AS overnight_return,
       ln(close::DOUBLE / lag(close::DOUBLE) OVER by_day) AS close_return,
       avg(close::DOUBLE) OVER (by_day ROWS 4 PRECEDING) AS mean_close_5,
       1 - close::DOUBLE / max(close::DOUBLE) OVER by_day AS drawdown
FROM (
    SELECT fund, {BUCKET} AS bucket, arg_min(price, time) AS open, arg_max(price, time) AS close
    FROM {TICK_PRICES} GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY fund ORDER BY bucket)
"""

REALIZED_VS_IMPLIED = f"""
WITH returns AS (
    SELECT *, {BUCKET} AS bucket,
           ln(price::DOUBLE / lag(price::DOUBLE) OVER (PARTITION BY fund, {BUCKET} ORDER BY time))
               AS r
    FROM {TICK_PRICES}
), days AS (
    SELECT fund, bucket, count(r) AS return_count, sum(r * r) AS squares, min(time) AS opened,
           (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS elapsed
    FROM returns GROUP BY ALL
)
SELECT fund, bucket, return_count, 100 * sqrt(squares * 31536000 / elapsed) AS realized_volatility,
       (SELECT first(base_volatility ORDER BY expiry_date, base_volatility DESC) FROM raw_pricing p
        WHERE p.fund = days.fund AND p.time = opened AND {all_positive("base_volatility")})
           AS implied_volatility
FROM days WHERE return_count > 0
"""

EWMA_VOLATILITY = f"""
WITH returns AS (
    SELECT fund, time, ln(price::DOUBLE / lag(price::DOUBLE) OVER by_time) AS log_return,
           (epoch_us(time) - epoch_us(lag(time) OVER by_time)) / 1e6 AS elapsed
    FROM {TICK_PRICES} WINDOW by_time AS (PARTITION BY fund ORDER BY time)
), histories AS (
    SELECT *, list(log_return * log_return * 31536000 / elapsed)
                  OVER (PARTITION BY fund ORDER BY time) AS xs
    FROM returns WHERE log_return IS NOT NULL
)
SELECT fund, time, log_return,
       100 * sqrt(list_reduce(xs, lambda v, x: 0.94 * v + 0.06 * x)) AS ewma_volatility
FROM histories
"""

FUND_CORRELATIONS = f"""
WITH returns AS (
    SELECT fund, bucket, close_return AS r FROM ({DAILY_RETURNS}) WHERE close_return IS NOT NULL
), pairs AS (
    SELECT a.fund, b.fund AS peer, count(*) AS common_days, corr(a.r, b.r) AS correlation
    FROM returns a JOIN returns b ON a.bucket = b.bucket AND a.fund <> b.fund
    GROUP BY ALL HAVING common_days >= 5 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT fund,
       (row_number() OVER (PARTITION BY fund ORDER BY round(correlation, 9) DESC, peer))::INT
           AS place,
       peer, common_days, correlation
FROM pairs QUALIFY place <= 5
"""
