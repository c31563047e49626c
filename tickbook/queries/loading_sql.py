"""DuckDB reference SQL for the loading queries."""

from tickbook.queries.calendar_sql import EXPIRY_LADDER, SESSIONS, TICK_GRID
from tickbook.queries.common_sql import (
    COLUMNS,
    EXCHANGE_LOCAL_TIME,
    DEDUPLICATED_FEED,
    IS_VALID,
    PRICE_SUM,
    QUOTE_KEY_SQL,
    QUOTES,
    ROW_SPAN,
    UTC_DAY,
    VALID_FEED,
    all_positive,
)
from tickbook.schema import TICK_COLUMNS

REVISED_PRICES = """(
    SELECT fund, time, base_price FROM underlying_marks
    QUALIFY row_number() OVER (PARTITION BY fund, time ORDER BY mark_id DESC) = 1
)"""

INGEST_PRICING = f"""
WITH on_grid AS (
    SELECT r.request_id, m.*, p.base_price, e.expiry_index,
           date_diff('second', timezone(r.tz, m.time), m.expiry_date + TIME '15:30') AS s
    FROM load_requests r
    JOIN (SELECT DISTINCT request_id, trade_date, time FROM ({TICK_GRID})) t USING (request_id)
    JOIN ({EXPIRY_LADDER}) e USING (request_id, trade_date)
    JOIN option_marks m ON m.fund = r.fund AND m.time = t.time AND m.expiry_date = e.expiry_date
    JOIN {REVISED_PRICES} p ON p.fund = m.fund AND p.time = m.time
    WHERE list_contains(generate_series(100, 5 * r.num_strikes, 5)::DOUBLE[], m.strike::DOUBLE)
      AND {all_positive("p.base_price", "m.base_volatility")} AND isfinite(m.vol_clock)
), derived AS (
    SELECT *, '15:30:00' AS expiry_time, 'WEEKLY' AS expiry_cycle, 'Option' AS contract_type,
           base_price * (1 + 0.1::DOUBLE * expiry_index) AS f,
           vol_clock::DOUBLE * (s % 86400) / 21772800 AS v,
           try(ln(f / strike::DOUBLE)) / sqrt(greatest(v, 0.001)) AS m
    FROM on_grid
), stored AS (
    SELECT * REPLACE (base_price::FLOAT AS base_price), f::FLOAT AS forward,
           (s / 31536000)::FLOAT AS time_to_expiry, v::FLOAT AS vola_time_to_expiry,
           m::FLOAT AS strike_moneyness, (m / base_volatility::DOUBLE)::FLOAT AS basevol_moneyness
    FROM derived
)
SELECT request_id, mark_id, {COLUMNS} FROM stored WHERE {IS_VALID}
"""

OPTION_FEATURES = f"""
WITH marks AS (
    SELECT mark_id,
           (dense_rank() OVER (PARTITION BY fund, time ORDER BY expiry_date) - 1)::INT
               AS expiry_index,
           date_diff('microsecond', {EXCHANGE_LOCAL_TIME}, expiry_date + TIME '15:30') / 1e6 AS s,
           if({all_positive("base_price")}, base_price, NULL) AS base,
           if({all_positive("strike")}, strike::DOUBLE, NULL) AS k,
           if({all_positive("base_volatility")}, base_volatility::DOUBLE, NULL) AS atm,
           if(isfinite(vol_clock), vol_clock::DOUBLE, NULL) AS speed
    FROM option_marks LEFT JOIN {REVISED_PRICES} USING (fund, time)
)
SELECT mark_id, expiry_index, base * (1 + 0.1::DOUBLE * expiry_index) AS forward,
       s / 31536000 AS time_to_expiry,
       speed * ((floor(s) % 86400 + 86400) % 86400) / 21772800 AS vola_time_to_expiry,
       ln(forward / k) / sqrt(if(vola_time_to_expiry < 0.001, 0.001, vola_time_to_expiry))
           AS strike_moneyness,
       strike_moneyness / atm AS basevol_moneyness
FROM marks
"""

MARKS_ASOF_BASE_PRICE = f"""
WITH prices AS (
    SELECT * FROM underlying_marks WHERE {all_positive("base_price")}
    QUALIFY row_number() OVER (PARTITION BY fund, time ORDER BY mark_id DESC) = 1
)
SELECT m.mark_id, p.mark_id AS base_mark_id, p.time AS base_time, p.base_price,
       (epoch_us(m.time) - epoch_us(p.time)) // 1000000 AS age_seconds
FROM option_marks m ASOF LEFT JOIN prices p ON p.fund = m.fund AND p.time <= m.time
"""

LOAD_COVERAGE = f"""
WITH ticks AS (
    SELECT DISTINCT request_id, trade_date, time,
           EXISTS (FROM underlying_marks u WHERE u.fund = t.fund AND u.time = t.time) AS has_base,
           EXISTS (FROM option_marks o WHERE o.fund = t.fund AND o.time = t.time) AS has_options
    FROM ({TICK_GRID}) t
)
SELECT request_id, trade_date, count(time) AS expected_ticks,
       count(*) FILTER (has_base) AS base_ticks, count(*) FILTER (has_options) AS option_ticks,
       count(*) FILTER (has_base AND has_options) AS complete_ticks,
       min(time) FILTER (NOT (has_base AND has_options)) AS first_missing
FROM {SESSIONS} LEFT JOIN ticks USING (request_id, trade_date)
GROUP BY ALL
"""

BULK_LOAD_TICKS = f"""
SELECT batch_id, count(*) AS row_count, count(*) FILTER (NOT {IS_VALID}) AS bad_rows,
       if(bad_rows = 0, 'loaded', 'rejected') AS status,
       if(bad_rows = 0, row_count, 0) AS loaded_rows,
       min(time) AS first_time, max(time) AS last_time
FROM {DEDUPLICATED_FEED} GROUP BY batch_id
"""

_FAULTS = ", ".join(
    (
        "if(option_kind IN ('call', 'put'), NULL, 'option_kind')"
        if name == "option_kind"
        else f"if({name} IS NULL, '{name}', NULL)"
    )
    for name in TICK_COLUMNS
)

QUARANTINE_BAD_ROWS = f"""
SELECT row_id, batch_id, sent_at, time, fund, option_kind, concat_ws(',', {_FAULTS}) AS bad_columns
FROM {DEDUPLICATED_FEED} WHERE NOT {IS_VALID}
"""

VALID_FEED_ROWS = f"SELECT {COLUMNS} FROM {VALID_FEED}"

RELOAD_FUND_DAYS = f"""
WITH stored AS (
    SELECT fund, {UTC_DAY} AS chunk_day, {ROW_SPAN}, {PRICE_SUM} FROM raw_pricing GROUP BY ALL
), delivered AS (
    SELECT fund, {UTC_DAY} AS chunk_day, {ROW_SPAN}, {PRICE_SUM} FROM {VALID_FEED} GROUP BY ALL
), days AS (
    SELECT *, 'kept' AS outcome FROM stored ANTI JOIN delivered USING (fund, chunk_day)
    UNION ALL SELECT *, 'added' FROM delivered ANTI JOIN stored USING (fund, chunk_day)
    UNION ALL SELECT *, 'replaced' FROM delivered SEMI JOIN stored USING (fund, chunk_day)
)
SELECT fund, chunk_day, outcome, row_count, first_time, last_time, price_sum FROM days
"""

UPSERT_CORRECTIONS = f"""
WITH winners AS (
    SELECT {COLUMNS} FROM {VALID_FEED}
    QUALIFY row_number() OVER (PARTITION BY {QUOTE_KEY_SQL} ORDER BY sent_at DESC, row_id DESC) = 1
)
SELECT {COLUMNS}, 'kept' AS outcome FROM raw_pricing ANTI JOIN winners USING ({QUOTE_KEY_SQL})
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN raw_pricing USING ({QUOTE_KEY_SQL})
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN raw_pricing USING ({QUOTE_KEY_SQL})
"""

REMOVE_REPEATED_ROWS = f"""
SELECT {COLUMNS}, copies, versions
FROM {QUOTES}
JOIN (
    SELECT {QUOTE_KEY_SQL}, count(*) AS copies, count(DISTINCT ({COLUMNS})) AS versions
    FROM raw_pricing GROUP BY ALL
) USING ({QUOTE_KEY_SQL})
"""

ALL_TICKS = f"SELECT {COLUMNS} FROM raw_pricing"
