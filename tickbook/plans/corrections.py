"""Corrections to stored ticks: fund-day reloads, quote upserts and deduplication.

Each job rewrites only the affected chunks and replaces them in a single commit.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.clock import utc_day
from tickbook.operators import joins
from tickbook.operators.joins import join_sparse, prefilter
from tickbook.operators.picks import collapse_repeats, last_rows
from tickbook.schema import MEASURES, QUOTE_KEY, TICK_SCHEMA
from tickbook.sources.layout import DAYS_PER_COMMIT, between, batch_chunks_by_day
from tickbook.sources.scratch import materialize
from tickbook.sources.table import ChunkTable
from tickbook.sources.writing import conform_to_schema

FUND_DAY_KEY = ("fund", "chunk_day")


def _replace_matching(
    table: ChunkTable, updates: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Upsert ``updates``, replacing all stored rows with matching keys.

    Set ``unique`` if ``updates`` has no duplicate keys. Matches are found in one pass over the
    stored keys. Chunks without matches keep their files and are only appended to. Returns the
    incoming keys with a ``was_stored`` flag for those that already existed.
    """
    keys = list(keys)
    incoming = materialize(conform_to_schema(updates, TICK_SCHEMA), "delivered")
    base_log = table.log()
    affected_chunks = table.layout.chunks_of(incoming)
    new_df = incoming.withColumn("chunk_day", utc_day())
    new_keys = new_df.select(*keys)
    if not unique:
        new_keys = materialize(new_keys.distinct(), "delivered-keys")

    can_broadcast = joins.fits_broadcast(new_keys)
    matched_df = join_sparse(
        table.partitioned(base_log.holding(affected_chunks)),
        new_keys,
        keys,
        "left_semi",
        can_broadcast,
    )
    key_locations = matched_df.select(*dict.fromkeys((*keys, "chunk_day", "fund_slot")))
    matched_keys = materialize(key_locations.distinct(), "matched-keys")
    dirty_chunks = set(
        map(tuple, matched_keys.select("chunk_day", "fund_slot").distinct().collect())
    )

    old_keys = matched_keys.select(*keys)
    old_df = table.read(base_log.holding(dirty_chunks)).withColumn(
        "chunk_day", utc_day()
    )
    unmatched_df = join_sparse(
        old_df,
        old_keys,
        keys,
        "left_anti",
        can_broadcast or joins.fits_broadcast(old_keys),
    )
    table.commit(base_log, table.stage(unmatched_df.unionByName(new_df)), dirty_chunks)

    stored_keys = old_keys.withColumn("was_stored", F.lit(True))
    flagged_keys = new_keys.withColumn("was_stored", F.lit(False)).unionByName(
        stored_keys
    )
    return flagged_keys.groupBy(*keys).agg(F.max("was_stored").alias("was_stored"))


def reload_fund_days(table: ChunkTable, updates: DataFrame) -> DataFrame:
    """Overwrite each fund day present in ``updates``, so that reloads are idempotent.

    Returns each incoming ``fund`` and ``chunk_day`` with the outcome ``replaced`` or ``added``.
    """
    outcome = (
        F.when(F.col("was_stored"), "replaced").otherwise("added").alias("outcome")
    )
    return _replace_matching(table, updates, FUND_DAY_KEY).select(
        *FUND_DAY_KEY, outcome
    )


def upsert_quotes(table: ChunkTable, feed_rows: DataFrame) -> DataFrame:
    """Upsert the latest version of each quote, replacing all stored rows of that quote.

    Versions are ordered by ``sent_at``, then ``row_id``. Returns each incoming quote with the
    outcome ``updated`` or ``inserted``.
    """
    latest = last_rows(feed_rows, QUOTE_KEY, ("sent_at", "row_id", *MEASURES))
    outcome = (
        F.when(F.col("was_stored"), "updated").otherwise("inserted").alias("outcome")
    )
    return _replace_matching(table, latest, QUOTE_KEY, unique=True).select(
        *QUOTE_KEY, outcome
    )


def _count_rows_per_quote(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per quote with its counts, and the subset that may have had duplicates.

    Only a hash of the key columns is shuffled for every row. Full rows are shuffled only when
    their hash occurs more than once.
    """
    hashed = ticks.withColumn("quote", F.xxhash64(*QUOTE_KEY))
    dup_hashes = materialize(
        hashed.groupBy("quote").count().where("count > 1"), "repeated-quotes"
    )
    collapsed = collapse_repeats(prefilter(hashed, dup_hashes, ["quote"]))
    collapsed = materialize(collapsed, "collapsed-quotes")
    unique_quotes = prefilter(hashed, dup_hashes, ["quote"], "left_anti").drop("quote")
    default_counts = dict.fromkeys(("copies", "versions"), F.expr("1L"))
    return unique_quotes.withColumns(default_counts).unionByName(collapsed), collapsed


def remove_repeats(
    table: ChunkTable,
    start: date | None = None,
    end: date | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Deduplicate quotes on the days in ``[start, end)``, keeping the smallest row in table order.

    Chunks without duplicates are not rewritten. Returns all retained rows with the number of
    ``copies`` and ``versions`` each had before deduplication.
    """
    results = [collapse_repeats(table.read({}))]
    for chunks in batch_chunks_by_day(
        between(table.log().chunks, start, end), days_per_commit
    ):
        base_log = table.log()
        deduped, collapsed = _count_rows_per_quote(table.read(base_log.holding(chunks)))
        if dirty_chunks := table.layout.chunks_of(collapsed.where(F.col("copies") > 1)):
            table.commit(
                base_log,
                table.stage(table.layout.within(deduped, dirty_chunks)),
                dirty_chunks,
            )
        results.append(deduped)
    return reduce(DataFrame.unionByName, results)
