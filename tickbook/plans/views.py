"""SQL views over a store's tables that always reflect the latest commits from any job.

The views are defined in SQL over the table folders, which Spark resolves again for every query.
Each view joins its data to the commit log and references the log first. The log is therefore listed
first, so every write it mentions already exists when the data files are listed.
"""

from pyspark.sql import SparkSession

from tickbook.functions.clock import DAY
from tickbook.plans.refresh import WATERMARK_KEY
from tickbook.schema import EXPIRY_MEASURES, MEASURES, OPTION_KEY, TICK_EXPIRY_KEY
from tickbook.sources import files
from tickbook.sources.layout import FUND_SLOT_SQL
from tickbook.sources.table import ChunkTable
from tickbook.sources.writing import create_empty_df, write_parquet
from tickbook.store import TickStore
from tickbook.tables import DAILY_OHLC, DAILY_OPEN_DATA, TICKS

EXPIRY_VIEW = "expiry_pricing"
CHUNK_ARRAY_TYPE = "array<struct<day: date, slot: int>>"
LOG_ENTRY_SCHEMA = f"""version int, write_id string, chunks {CHUNK_ARRAY_TYPE}, replaces {CHUNK_ARRAY_TYPE},
    spared array<int>, progress struct<{WATERMARK_KEY}: date>"""
# Derive the bucket from chunk_day so that bucket filters prune partitions.
BUCKET = f"timestamp_micros(unix_date(chunk_day) * {DAY}L)"

EXPIRY_VALUES_SQL = f"""
SELECT {", ".join(TICK_EXPIRY_KEY)},
       {", ".join(f"max({name}) AS {name}" for name in EXPIRY_MEASURES)}
FROM {TICKS.name}
GROUP BY ALL
"""

TAIL_ROLLUP_SQL = {
    DAILY_OHLC.name: f"""
        SELECT fund, {BUCKET} AS bucket,
               min(time) AS open_time, min(struct(time, base_price)).base_price AS open,
               max(time) AS close_time, max(struct(time, base_price)).base_price AS close,
               count(*) AS observations, max(base_price) AS high, min(base_price) AS low
        FROM tail GROUP BY fund, chunk_day""",
    DAILY_OPEN_DATA.name: f"""
        SELECT {BUCKET} AS bucket, {", ".join(OPTION_KEY)}, opening.* FROM (
            SELECT chunk_day, {", ".join(OPTION_KEY)},
                   min(struct(time, {", ".join(MEASURES)})) AS opening
            FROM tail GROUP BY ALL)""",
}


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a temporary view from a SQL query."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def _write_schema_file(table: ChunkTable) -> None:
    """Write an empty Parquet file so that Spark can infer the schema of an empty table."""
    slot_suffix = "/fund_slot=0" if table.layout.by_fund else ""
    folder = f"{table.folder('columns')}/chunk_day=1970-01-01{slot_suffix}"
    if not files.exists(table.spark, folder):
        write_parquet(create_empty_df(table.spark, table.layout.schema), folder)


def _committed_rows_cte(table: ChunkTable) -> str:
    """Build a WITH clause for the table's commit log (``record``) and its ``committed`` rows."""
    columns = ", ".join(table.layout.schema.names)
    by_fund = table.layout.by_fund
    slot_expr = "fund_slot" if by_fund else "0 AS fund_slot"
    # Restating the slot expression lets Spark infer a partition filter from a filter on fund.
    slot_filter = f"WHERE fund_slot = {FUND_SLOT_SQL}" if by_fund else ""
    micros = f"unix_micros({table.layout.time_column})"
    day_expr = f"date_from_unix_date(int(({micros} - pmod({micros}, {DAY})) div {DAY}))"
    sources = [
        f"SELECT {columns}, write_id, chunk_day, {slot_expr} FROM parquet.`{table.path}/data` {slot_filter}",
        *(
            f"SELECT {columns}, '{commit.write_id}', {day_expr}, {FUND_SLOT_SQL}"
            f" FROM parquet.`{commit.history.replace('`', '``')}`"
            for commit in table.log().live
            if commit.history
        ),
    ]
    return f"""
    WITH record AS (
        SELECT entry.* FROM (
            SELECT from_json(value, '{LOG_ENTRY_SCHEMA}') AS entry FROM text.`{table.path}/commits`)
    ), live AS (
        SELECT write_id, day, coalesce(slot, 0) AS slot
        FROM (SELECT version, write_id, inline(chunks) FROM record WHERE write_id > '') written
        ANTI JOIN (SELECT version, spared, posexplode(replaces) AS (n, chunk) FROM record) replaced
          ON chunk = struct(day, slot) AND replaced.version > written.version
         AND written.version > coalesce(get(spared, n), 0)
    ), committed AS (
        SELECT * FROM ({" UNION ALL ".join(sources)}) stored
        SEMI JOIN live ON stored.write_id = live.write_id AND chunk_day = day AND fund_slot = slot
    )"""


def register_store_views(store: TickStore, day_filter: str = "true") -> None:
    """Register ``raw_pricing``, ``daily_ohlc``, ``daily_open_data`` and ``expiry_pricing``.

    ``raw_pricing`` has an extra ``chunk_day`` column. Filters on ``chunk_day``, ``bucket`` and
    ``fund`` prune partitions, and ``day_filter`` applies such a predicate to all four views. Each
    rollup view unions its materialized days with later days aggregated from ticks at query time.
    The views only need to be registered again if history files are adopted afterwards.
    """
    ticks = store.ticks
    _write_schema_file(ticks)
    columns = ", ".join(ticks.layout.schema.names)
    ticks_query = f"SELECT {columns}, chunk_day FROM committed WHERE {day_filter}"
    register_view(
        store.spark, TICKS.name, f"{_committed_rows_cte(ticks)} {ticks_query}"
    )
    register_view(store.spark, EXPIRY_VIEW, EXPIRY_VALUES_SQL)

    latest_watermark = f"max_by(progress.{WATERMARK_KEY}, version) FILTER (WHERE progress.{WATERMARK_KEY} IS NOT NULL)"
    watermark = f"(SELECT coalesce({latest_watermark}, DATE '0001-01-01') FROM record)"
    for rollup in (DAILY_OHLC, DAILY_OPEN_DATA):
        table, names = store.table(rollup.layout), rollup.layout.schema.names
        _write_schema_file(table)
        projection = ", ".join(
            f"{BUCKET} AS bucket" if name == "bucket" else name for name in names
        )
        query = f"""{_committed_rows_cte(table)},
            tail AS (SELECT * FROM {TICKS.name} WHERE chunk_day >= {watermark})
            SELECT {projection} FROM committed WHERE chunk_day < {watermark} AND {day_filter}
            UNION ALL SELECT {", ".join(names)} FROM ({TAIL_ROLLUP_SQL[rollup.name]})"""
        register_view(store.spark, rollup.name, query)
