"""Streaming join of option marks with fund prices.

Either side can arrive first, with unbounded delay. A stream-stream join would keep every mark in
state indefinitely and could not split a skewed tick key across tasks. Instead, marks are stored in
tables partitioned by day, and each micro-batch runs a batch join against only its own time ranges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickbook.functions.numeric import is_positive
from tickbook.plans.parallel import run_concurrently
from tickbook.schema import TICK_KEY
from tickbook.sources.layout import TableLayout
from tickbook.sources.scans import scan_near
from tickbook.store import TickStore
from tickbook.streaming.batches import MicroBatch, for_each_batch
from tickbook.tables import MATCHED_MARKS

OPTION_COLUMNS = ("mark_id", *TICK_KEY, "expiry_date", "option_kind", "strike", "price")
PRICE_COLUMNS = ("base_mark_id", *TICK_KEY, "base_price")


def _build_state_layout(name: str, columns: tuple[str, ...]) -> TableLayout:
    schema = StructType([MATCHED_MARKS.schema[column] for column in columns])
    return TableLayout(name, schema, time_column="time", sort_by=("time", "fund"))


def _match_batch(batch: MicroBatch) -> None:
    seen_options = batch.own.table(_build_state_layout("seen_options", OPTION_COLUMNS))
    seen_prices = batch.own.table(_build_state_layout("seen_prices", PRICE_COLUMNS))
    options = batch.rows.dropna(subset="mark_id").select(*OPTION_COLUMNS)
    prices = batch.rows.dropna(subset="base_mark_id").select(*PRICE_COLUMNS)

    # Each match is emitted by the batch containing whichever side arrives last.
    all_prices = prices.unionByName(scan_near(seen_prices, options))
    matches = options.join(all_prices, list(TICK_KEY)).unionByName(
        scan_near(seen_options, prices).join(prices, list(TICK_KEY))
    )
    batch.append(batch.store.table(MATCHED_MARKS), matches)
    run_concurrently(
        batch.store.spark,
        lambda: batch.append(seen_options, options),
        lambda: batch.append(seen_prices, prices),
    )


def match_marks(
    store: TickStore,
    option_marks: DataFrame,
    underlying_marks: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Join option marks to valid fund prices on the tick key and append to ``matched_marks``."""
    prices = underlying_marks.where(is_positive("base_price")).select(
        F.col("mark_id").alias("base_mark_id"), *TICK_KEY, "base_price"
    )
    combined_df = option_marks.select(*OPTION_COLUMNS).unionByName(
        prices, allowMissingColumns=True
    )
    return for_each_batch(store, MATCHED_MARKS.name, combined_df, _match_batch, every)
