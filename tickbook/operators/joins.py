"""Helpers for joining a large, possibly skewed DataFrame to a smaller one of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

MAX_BROADCAST_BYTES = 64 * 1024**2
WORD_BYTES = 8
# The bitmap has at most two million rows of two longs, which fits within MAX_BROADCAST_BYTES.
FILTER_BITS = 1 << 27


def _is_broadcast_enabled(df: DataFrame) -> bool:
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a summary so that adaptive execution can split a skewed key of ``df`` across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A summary just
    grouped by the join keys would skip that shuffle, so it is rebalanced; it is the small side.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate size as one word per value, including nested ones, plus string and binary bytes."""
    content_bytes = F.lit(0)
    if isinstance(kind, StringType | BinaryType):
        content_bytes = F.octet_length(value) + WORD_BYTES
    elif isinstance(kind, StructType):
        content_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        item_sizes = F.transform(
            value, lambda item: _estimate_size_bytes(item, kind.elementType)
        )
        content_bytes = F.aggregate(
            item_sizes, F.lit(2 * WORD_BYTES), lambda acc, size: acc + size
        )
    return F.coalesce(content_bytes, F.lit(0)) + WORD_BYTES


def fits_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether a materialized DataFrame's estimated in-memory size is within ``limit``.

    Returns False if broadcasts are disabled. Spark's own estimate uses file size, which is
    misleading because keys can compress a hundredfold.
    """
    if not _is_broadcast_enabled(df):
        return False
    row_bytes = _estimate_size_bytes(F.struct("*"), df.schema)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast if ``df`` fits, else a sort-merge join, which can spill and handle skew."""
    return df.hint("broadcast" if fits_broadcast(df, limit) else "merge")


def prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose keys may be in ``lookup_df``, or with ``left_anti``, definitely are not.

    Like a Bloom filter, this hashes the keys into a fixed-size bitmap, so the broadcast is bounded
    and ``df`` is not shuffled. The false positive rate grows with the number of keys, reaching 1%
    at 1.3 million. This is only an optimization; downstream correctness must not depend on it.
    """
    bit_index = F.xxhash64(*keys).bitwiseAND(FILTER_BITS - 1)
    word_index = F.shiftright(bit_index, 6)
    offset = bit_index.bitwiseAND(63).cast("int")
    bitmap = lookup_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.expr("1L"), offset)).alias(
            "filter_bits"
        )
    )
    is_set = (word_index == F.col("filter_word")) & (
        F.getbit("filter_bits", offset) == 1
    )
    return df.join(
        F.broadcast(bitmap) if _is_broadcast_enabled(df) else bitmap, is_set, how
    )


def join_sparse(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    can_broadcast: bool | None = None,
) -> DataFrame:
    """Run a ``left``, ``left_semi`` or ``left_anti`` join where few rows of ``df`` have a match.

    If the materialized ``lookup_df`` is too large to broadcast, only rows that may match are
    shuffled and the rest bypass the join. The join keys must have the same types on both sides.
    Pass ``can_broadcast`` if the result of ``fits_broadcast(lookup_df)`` is already known.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df) if can_broadcast is None else can_broadcast:
        return df.join(lookup_df.hint("broadcast"), keys, how)
    if not _is_broadcast_enabled(df):
        return df.join(lookup_df.hint("merge"), keys, how)
    joined = prefilter(df, lookup_df, keys).join(lookup_df.hint("merge"), keys, how)
    if how == "left_semi":
        return joined
    return joined.unionByName(
        prefilter(df, lookup_df, keys, "left_anti"), allowMissingColumns=True
    )
