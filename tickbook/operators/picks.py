"""Select one row per group with deterministic tie-breaking.

Rows are selected with ``min`` or ``max`` of a struct. Unlike ``min_by``, this is independent of
input order. Unlike a window, it aggregates before the shuffle, so groups can be of any size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions.numeric import ColumnOrName
from tickbook.operators.joins import prefilter
from tickbook.schema import MEASURES, QUOTE_KEY, TICK_COLUMNS, TICK_KEY


def _select_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    selected = df.groupBy(*keys).agg(agg_fn(F.struct(*order_by)).alias("picked"))
    return selected.select(*keys, "picked.*")


def first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the keys and ``order_by`` columns of each group's first row. NaN sorts last."""
    return _select_row_per_group(df, keys, order_by, F.min)


def last_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the keys and ``order_by`` columns of each group's last row. NaN sorts last."""
    return _select_row_per_group(df, keys, order_by, F.max)


def filter_boundary_ticks(
    ticks: DataFrame, keys: Sequence[ColumnOrName], agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Prefilter to the ticks at which some group has its first (``F.min``) or last (``F.max``) row.

    Selecting full rows requires a sort, and nearly all options start and end on a handful of
    ticks. A single pass over the keys finds those ticks.
    """
    return prefilter(
        ticks, ticks.groupBy(*keys).agg(agg_fn("time").alias("time")), TICK_KEY
    )


def ordering_measures(*measures: str) -> tuple[str, ...]:
    """Return the sort columns needed to get ``measures`` from the smallest row in table order.

    Later columns only break ties between rows that match on all of these, so they are not read.
    """
    return MEASURES[: max(MEASURES.index(name) for name in measures) + 1]


def deduplicate_quotes(ticks: DataFrame, *measures: str) -> DataFrame:
    """Keep the smallest row in table order per option and tick, with the given measures."""
    order_by = ordering_measures(*measures)
    if len(order_by) == 1:
        return ticks.groupBy(*QUOTE_KEY).agg(F.min(*order_by).alias(*order_by))
    return first_rows(ticks, QUOTE_KEY, order_by).select(*QUOTE_KEY, *measures)


def collapse_repeats(ticks: DataFrame) -> DataFrame:
    """Deduplicate to one full row per option and tick, with total and distinct row counts."""
    # Grouping normalizes -0.0 to 0.0, so track negative zeros in a bitmask and restore them after.
    measure_bits = list(enumerate(MEASURES))
    sign_mask = " | ".join(
        f"if({name} = 0 AND pow({name}, -1) < 0, {1 << n}, 0)"
        for n, name in measure_bits
    )
    signed_cols = (
        F.expr(f"if(getbit(signs, {n}) = 1, -{name}, {name}) AS {name}")
        for n, name in measure_bits
    )
    distinct_rows = ticks.groupBy(*TICK_COLUMNS).agg(
        F.count("*").alias("copies"), F.min(F.expr(sign_mask)).alias("signs")
    )
    deduplicated = distinct_rows.groupBy(*QUOTE_KEY).agg(
        F.min(F.struct(*MEASURES, "signs")).alias("kept"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
    )
    return deduplicated.select("*", "kept.*").select(
        *QUOTE_KEY, *signed_cols, "copies", "versions"
    )
