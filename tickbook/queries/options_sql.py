"""DuckDB reference SQL for the option queries."""

from tickbook.queries.common_sql import (
    BUCKET,
    COLUMNS,
    CURVE_KEY_SQL,
    EXCHANGE_LOCAL_TIME,
    OPTION_KEY_SQL,
    QUOTE_KEY_SQL,
    QUOTES,
    TICK_EXPIRY_KEY_SQL,
    TICK_PRICES,
    ohlc_aggregates,
    all_finite,
    all_positive,
)

OPTION_DAILY_BARS = f"""
SELECT {BUCKET} AS bucket, {OPTION_KEY_SQL}, {ohlc_aggregates("price")} FROM raw_pricing GROUP BY ALL
"""

ATM_TERM_STRUCTURE = f"""
SELECT {TICK_EXPIRY_KEY_SQL}, option_kind, strike, forward, price, volatility, market_width, time_to_expiry
FROM raw_pricing WHERE {all_finite("strike", "forward", "volatility")}
QUALIFY row_number() OVER (
    PARTITION BY {TICK_EXPIRY_KEY_SQL}, option_kind
    ORDER BY abs(strike::DOUBLE - forward::DOUBLE), strike, {COLUMNS}) = 1
"""

VOLATILITY_SURFACE_GRID = f"""
SELECT fund, {BUCKET} AS bucket, floor(200 * basevol_moneyness::DOUBLE)::INT AS moneyness_bin,
       floor(52 * vola_time_to_expiry::DOUBLE)::INT AS tenor_bin, count(*) AS observations,
       avg(volatility) AS mean_volatility, min(volatility) AS min_volatility,
       max(volatility) AS max_volatility, avg(market_width) AS mean_width
FROM raw_pricing
WHERE abs(volatility) < 1e6 AND abs(market_width) < 1e6 AND abs(basevol_moneyness) < 1e6
  AND abs(vola_time_to_expiry) < 1e6
GROUP BY ALL
"""

CONSTANT_MATURITY_VOLATILITY = f"""
WITH points AS (
    SELECT fund, time, time_to_expiry::DOUBLE AS t, max(base_volatility)::DOUBLE AS v,
           v * v * t AS w
    FROM raw_pricing WHERE {all_positive("time_to_expiry", "base_volatility")} GROUP BY fund, time, t
), near AS (
    SELECT DISTINCT ON (fund, time) * FROM points WHERE t <= 30 / 365 ORDER BY t DESC
), far AS (
    SELECT DISTINCT ON (fund, time) * FROM points WHERE t > 30 / 365 ORDER BY t
)
SELECT fund, time, near.t::FLOAT AS near_years, far.t::FLOAT AS far_years,
       coalesce(
           sqrt((near.w + (far.w - near.w) * (30 / 365 - near.t) / (far.t - near.t)) / (30 / 365)),
           near.v, far.v) AS volatility_30d
FROM near FULL JOIN far USING (fund, time)
"""

TOP_VOLATILITY_MOVERS = f"""
WITH moves AS (
    SELECT *, close::DOUBLE - open::DOUBLE AS volatility_change
    FROM (
        SELECT {BUCKET} AS bucket, {OPTION_KEY_SQL}, {ohlc_aggregates("volatility")}
        FROM raw_pricing WHERE isfinite(volatility) GROUP BY ALL
    )
    WHERE open_time < close_time
)
SELECT bucket,
       (row_number() OVER (PARTITION BY bucket ORDER BY abs(volatility_change) DESC, {OPTION_KEY_SQL}))::INT
           AS place,
       {OPTION_KEY_SQL}, open AS open_volatility, close AS close_volatility, volatility_change
FROM moves QUALIFY place <= 20
"""

PUT_CALL_PARITY = f"""
WITH usable AS (
    SELECT * FROM {QUOTES} WHERE {all_finite("strike", "price", "forward", "market_width")}
)
SELECT {TICK_EXPIRY_KEY_SQL}, contract_type, strike, c.price AS call_price, p.price AS put_price,
       c.price::DOUBLE - p.price::DOUBLE - (c.forward::DOUBLE - strike::DOUBLE) AS gap,
       (c.market_width::DOUBLE + p.market_width::DOUBLE) / 2 AS allowance
FROM usable c JOIN usable p USING ({TICK_EXPIRY_KEY_SQL}, contract_type, strike)
WHERE c.option_kind = 'call' AND p.option_kind = 'put' AND abs(gap) > allowance
"""

CURVE_POINTS = f"""(
    SELECT {QUOTE_KEY_SQL}, price, strike::DOUBLE AS k, price::DOUBLE AS p FROM {QUOTES}
    WHERE {all_finite("strike", "price")}
)"""

STRIKE_ARBITRAGE = f"""
SELECT {QUOTE_KEY_SQL}, price, coalesce(if(option_kind = 'call', p > p0, p < p0), false) AS wrong_slope,
       coalesce(p - (p0 * (k2 - k) + p2 * (k - k0)) / (k2 - k0) > 0.004, false) AS not_convex
FROM (
    SELECT *, lag(k) OVER curve AS k0, lag(p) OVER curve AS p0,
           lead(k) OVER curve AS k2, lead(p) OVER curve AS p2
    FROM {CURVE_POINTS} WINDOW curve AS (PARTITION BY {CURVE_KEY_SQL} ORDER BY strike)
)
WHERE wrong_slope OR not_convex
"""

# Isotonic regression: the non-decreasing fit at n is max over i <= n of min over j >= n of
# mean(i..j).
MONOTONE_STRIKE_PRICES = f"""
SELECT {QUOTE_KEY_SQL}, price,
       sign * list_max(list_transform(generate_series(1, n), lambda i:
           list_min(list_transform(generate_series(n, len(ps)), lambda j: list_avg(ps[i:j])))))
           AS fitted_price
FROM (
    SELECT *, row_number() OVER curve AS n,
           list(sign * p)
               OVER (curve ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ps
    FROM (SELECT *, if(option_kind = 'call', -1, 1) AS sign FROM {CURVE_POINTS})
    WINDOW curve AS (PARTITION BY {CURVE_KEY_SQL} ORDER BY strike)
)
"""

GREEK_PNL_EXPLAIN = f"""
WITH usable AS (
    SELECT *, {BUCKET} AS bucket FROM {QUOTES}
    WHERE {all_finite("price", "forward", "volatility", "delta", "gamma", "vega", "theta")}
), moves AS (
    SELECT *, lead(price::DOUBLE) OVER day - price AS dp,
           lead(forward::DOUBLE) OVER day - forward AS df,
           lead(volatility::DOUBLE) OVER day - volatility AS dv,
           (epoch_us(lead(time) OVER day) - epoch_us(time)) / 86400e6 AS dt
    FROM usable WINDOW day AS (PARTITION BY {OPTION_KEY_SQL}, bucket ORDER BY time)
)
SELECT fund, bucket, option_kind, count(*) AS moves, sum(dp) AS actual,
       sum(delta * df) AS delta_pnl, sum(gamma * df * df / 2) AS gamma_pnl,
       sum(vega * dv) AS vega_pnl, sum(theta * dt) AS theta_pnl,
       sum(abs(dp - (delta * df + gamma * df * df / 2 + vega * dv + theta * dt))) AS unexplained
FROM moves WHERE dp IS NOT NULL GROUP BY ALL
"""

EXPIRY_SETTLEMENT = f"""
WITH options AS (
    SELECT {OPTION_KEY_SQL}, first(price ORDER BY time, price) AS first_price
    FROM raw_pricing WHERE {all_finite("strike", "price")} GROUP BY ALL
)
SELECT {OPTION_KEY_SQL}, time AS settle_time, price AS settle_price, first_price,
       greatest(if(option_kind = 'call', 1, -1) * (price::DOUBLE - strike::DOUBLE), 0) AS payoff,
       payoff - first_price::DOUBLE AS profit
FROM options JOIN {TICK_PRICES} USING (fund)
WHERE {EXCHANGE_LOCAL_TIME}::DATE = expiry_date AND {EXCHANGE_LOCAL_TIME}::TIME <= expiry_time::TIME
QUALIFY time = max(time) OVER (PARTITION BY {OPTION_KEY_SQL})
"""

STRADDLE_BACKTEST = f"""
WITH legs AS (
    SELECT *, {EXCHANGE_LOCAL_TIME}::DATE AS trade_date FROM {QUOTES}
    WHERE expiry_cycle = 'WEEKLY' AND contract_type = 'Option' AND {all_positive("base_price")}
      AND {all_finite("strike", "price", "underlying_delta", "market_width")}
), straddles AS (
    SELECT fund, trade_date, time, expiry_date, expiry_time, strike, c.base_price::DOUBLE AS base,
           c.price::DOUBLE + p.price AS price, c.market_width::DOUBLE + p.market_width AS width,
           c.underlying_delta::DOUBLE + p.underlying_delta AS hedge
    FROM legs c JOIN legs p USING (fund, trade_date, time, expiry_date, expiry_time, strike)
    WHERE c.option_kind = 'call' AND p.option_kind = 'put'
), sold AS (
    SELECT fund, trade_date, expiry_date, expiry_time, strike FROM straddles
    QUALIFY row_number() OVER (PARTITION BY fund, trade_date
        ORDER BY time, expiry_date, expiry_time, abs(strike - base), strike) = 1
), held AS (
    SELECT *, lead(base) OVER (PARTITION BY fund, trade_date ORDER BY time) - base AS move
    FROM straddles NATURAL JOIN sold
), trades AS (
    SELECT fund, trade_date, expiry_date, expiry_time, strike,
           min(time) AS entry_time, max(time) AS exit_time,
           arg_min(price, time) - arg_max(price, time) AS option_pnl,
           sum(hedge * move) AS hedge_pnl, (arg_min(width, time) + arg_max(width, time)) / 2 AS cost
    FROM held GROUP BY ALL HAVING count(*) > 1
)
SELECT *, option_pnl + hedge_pnl - cost AS pnl,
       sum(pnl) OVER (PARTITION BY fund ORDER BY trade_date) AS total_pnl
FROM trades
"""
