"""DuckDB reference SQL for the data quality reports."""

from tickbook.queries.common_sql import (
    EXCHANGE_LOCAL_TIME,
    DEDUPLICATED_FEED,
    OPTION_KEY_SQL,
    TICK_EXPIRY_KEY_SQL,
    UTC_DAY,
    VALID_FEED,
    date_series,
    all_finite,
    is_trading_day,
)
from tickbook.schema import EXPIRY_MEASURES, TICK_COLUMNS


def _constraint_check_sql(column: str, rule: str, is_violation: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, '{rule}' AS rule,
               count(*) FILTER ({is_violation}) AS violations,
               count(DISTINCT batch_id) FILTER ({is_violation}) AS batches, count(*) AS rows_checked
        FROM feed"""


CONSTRAINT_REPORT = f"""
WITH feed AS MATERIALIZED {DEDUPLICATED_FEED}
{" UNION ALL ".join(_constraint_check_sql(name, "not_null", f"{name} IS NULL") for name in TICK_COLUMNS)}
UNION ALL {_constraint_check_sql("option_kind", "call_or_put", "option_kind NOT IN ('call', 'put')")}
"""

FEED_LATENESS = f"""
SELECT fund, days_late, count(*) AS row_count, share_by_then
FROM (
    SELECT fund, (timezone('UTC', sent_at)::DATE - {UTC_DAY})::INT AS days_late,
           cume_dist() OVER (PARTITION BY fund ORDER BY days_late) AS share_by_then
    FROM {VALID_FEED}
)
GROUP BY ALL
"""


def _consistency_check_sql(column: str, scope: str, keys: str) -> str:
    return f"""
        SELECT fund, '{column}' AS column_name, '{scope}' AS scope, count(*) AS group_count,
               count(*) FILTER (n > 1) AS broken_groups,
               min(time) FILTER (n > 1) AS first_broken_time
        FROM (SELECT {keys}, count(DISTINCT {column}) AS n FROM raw_pricing GROUP BY ALL)
        GROUP BY fund"""


LEVEL_CONSTANCY = " UNION ALL ".join(
    [
        _consistency_check_sql("base_price", "tick", "fund, time"),
        *(
            _consistency_check_sql(c, "expiry", TICK_EXPIRY_KEY_SQL)
            for c in EXPIRY_MEASURES
            if c != "base_price"
        ),
        _consistency_check_sql(
            "strike_moneyness", "strike", f"{TICK_EXPIRY_KEY_SQL}, strike"
        ),
        _consistency_check_sql(
            "basevol_moneyness", "strike", f"{TICK_EXPIRY_KEY_SQL}, strike"
        ),
    ]
)

CALENDAR_AUDIT = f"""
WITH stored AS (
    SELECT fund, {EXCHANGE_LOCAL_TIME}::DATE AS trade_date, count(*) AS row_count,
           count(DISTINCT time) AS ticks
    FROM raw_pricing GROUP BY ALL
), days AS (
    SELECT fund, {date_series("min(stored.trade_date)", "max(stored.trade_date)")} AS trade_date
    FROM stored GROUP BY fund
)
SELECT fund, trade_date,
       CASE WHEN stored.ticks IS NULL THEN 'missing' WHEN isodow(trade_date) > 5 THEN 'weekend'
            ELSE 'holiday' END AS finding,
       coalesce(stored.row_count, 0) AS row_count, coalesce(stored.ticks, 0) AS ticks
FROM days LEFT JOIN stored USING (fund, trade_date)
WHERE {is_trading_day("trade_date")} = (stored.ticks IS NULL)
"""

INCOMPLETE_CHAINS = f"""
WITH present AS (
    SELECT DISTINCT time, {EXCHANGE_LOCAL_TIME}::DATE AS trade_date, {OPTION_KEY_SQL}, true AS is_there
    FROM raw_pricing
)
SELECT fund, time, trade_date, count(is_there) AS present_options, count(*) AS expected_options,
       count(*) FILTER (is_there IS NULL AND option_kind = 'call') AS missing_calls,
       count(*) FILTER (is_there IS NULL AND option_kind = 'put') AS missing_puts
FROM (SELECT DISTINCT fund, time, trade_date FROM present)
JOIN (SELECT DISTINCT trade_date, {OPTION_KEY_SQL} FROM present) USING (fund, trade_date)
LEFT JOIN present USING (time, trade_date, {OPTION_KEY_SQL})
GROUP BY ALL HAVING present_options < expected_options
"""


def _mismatch_count_sql(column: str, expected: str, *input_columns: str) -> str:
    is_close = (
        f"abs({column}::DOUBLE - {expected}) <= 0.00001 * greatest(1, abs({expected}))"
    )
    is_valid = f"{all_finite(column, expected, *input_columns)} AND {is_close}"
    return f"count(*) FILTER (({is_valid}) IS NOT TRUE) AS bad_{column}"


STORED_FEATURE_AUDIT = f"""
SELECT fund, {UTC_DAY} AS chunk_day, count(*) AS row_count, {_mismatch_count_sql("time_to_expiry", "t")},
       {_mismatch_count_sql("strike_moneyness", "m", "forward", "strike", "vola_time_to_expiry")},
       {_mismatch_count_sql("basevol_moneyness", "b", "strike_moneyness", "base_volatility")}
FROM (
    SELECT *,
           date_diff('microsecond', {EXCHANGE_LOCAL_TIME}, expiry_date + expiry_time::TIME)
               / 1e6 / 31536000 AS t,
           try(ln(forward::DOUBLE / strike::DOUBLE))
               / sqrt(greatest(vola_time_to_expiry::DOUBLE, 0.001)) AS m,
           strike_moneyness::DOUBLE / base_volatility::DOUBLE AS b
    FROM raw_pricing
)
GROUP BY ALL
"""
