"""DuckDB reference SQL for the storage queries."""

from tickbook.queries.common_sql import (
    OPTION_KEY_SQL,
    PRICE_SUM,
    ROW_SPAN,
    UTC_DAY,
    VALID_FEED,
    daily_bars,
    utc,
)

_AMOUNTS = ", ".join(
    f"(sign(total_bytes) * ((abs(total_bytes)::HUGEINT + {1024**power // 2}) // {1024**power}))"
    for power in range(6)
)
_UNIT = f"coalesce(list_position([abs(n) < 10240 FOR n IN [{_AMOUNTS}]], true), 6)"
SIZE = f"[{_AMOUNTS}][{_UNIT}] || ' ' || ['bytes', 'kB', 'MB', 'GB', 'TB', 'PB'][{_UNIT}] AS size"

TICK_TABLE_SIZE = f"""
SELECT *, {SIZE}
FROM (
    SELECT count(*) AS files, coalesce(sum(file_bytes), 0)::BIGINT AS total_bytes
    FROM storage_files WHERE table_name = 'raw_pricing'
)
"""

ROLLUP_SIZES = f"""
SELECT *, {SIZE}
FROM (
    SELECT view_name, count(*) AS files, sum(file_bytes)::BIGINT AS total_bytes
    FROM rollup_views JOIN storage_files USING (table_name) GROUP BY ALL
)
"""

COMPRESSION_STATS = """
SELECT chunk_day, fund_slot, count(*) AS files, count(bytes_before) AS compacted_files,
       if(compacted_files > 0, 'Compressed', 'Uncompressed') AS compression_status,
       sum(file_bytes)::BIGINT AS total_bytes, sum(bytes_before)::BIGINT AS before_bytes,
       (sum(file_bytes) FILTER (bytes_before IS NOT NULL))::BIGINT AS after_bytes,
       before_bytes / nullif(after_bytes, 0) AS ratio
FROM storage_files WHERE table_name = 'raw_pricing' GROUP BY chunk_day, fund_slot
"""

UPKEEP_BACKLOG = """
SELECT table_name, chunk_day, fund_slot, finding, count(*) AS files,
       sum(file_bytes)::BIGINT AS total_bytes
FROM (
    SELECT *, if(count(bytes_before) OVER (PARTITION BY chunk_day, fund_slot) = 0,
                 'not_compacted', 'late_files') AS finding
    FROM storage_files WHERE table_name = 'raw_pricing' AND chunk_day <= DATE '2023-11-17'
    QUALIFY bytes_before IS NULL
    UNION ALL
    SELECT *, 'orphaned' FROM storage_files ANTI JOIN rollup_views USING (table_name)
    WHERE table_name <> 'raw_pricing'
)
GROUP BY ALL
"""

COMPACT_TICK_TABLE = f"""
SELECT {UTC_DAY} AS chunk_day, fund, expiry_date, {UTC_DAY} <= DATE '2023-11-17' AS compacted,
       {ROW_SPAN}, {PRICE_SUM}
FROM raw_pricing GROUP BY ALL
"""

COMPACT_OHLC_ROLLUP = f"""
SELECT *, bucket <= {utc("2023-11-17")} AS compacted FROM ({daily_bars("raw_pricing")})
"""

# Slots, file counts and sizes depend on the physical layout, so these two queries omit them.
ROWS_PER_FUND_DAY = f"""
SELECT {UTC_DAY} AS chunk_day, fund, {ROW_SPAN} FROM raw_pricing GROUP BY ALL
"""

ROWS_PER_TABLE_DAY = f"""
SELECT unnest(['raw_pricing', 'daily_ohlc', 'daily_open_data']) AS table_name, chunk_day,
       unnest(counts) AS row_count
FROM (
    SELECT {UTC_DAY} AS chunk_day,
           [count(*), count(DISTINCT fund), count(DISTINCT ({OPTION_KEY_SQL}))] AS counts
    FROM raw_pricing GROUP BY ALL
)
"""

ADOPTED_DAYS = f"""
SELECT {UTC_DAY} AS chunk_day, count(*) FILTER (adopted) AS history_rows, count(*) AS row_count,
       count(DISTINCT fund) AS funds, {PRICE_SUM}, chunk_day <= DATE '2023-11-23' AS compacted
FROM (
    SELECT time, fund, price, true AS adopted FROM raw_pricing
    UNION ALL SELECT time, fund, price, false FROM {VALID_FEED}
)
GROUP BY chunk_day
"""
