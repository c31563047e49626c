"""Split a corpus into equal-sized shards by Hilbert curve clustering on its metadata.

Neighbours on the curve are close in every dimension, so each shard spans a narrow range of all of
them, and Parquet statistics let a filter on any dimension skip most files. Uses only DataFrame
functions, and no step sorts or numbers all rows in a single task.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.llm.columns import long_array, unpack_struct
from tickbook.llm.hilbert import hilbert_index
from tickbook.sources.scratch import materialize
from tickbook.sources.writing import file_position, write_parquet

CELL_BITS = 8
MAX_CELL_BITS = 12
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROWS_PER_PARTITION = 1 << 33


def _sort_into_partitions(
    df: DataFrame, sort_cols: Sequence[str | Column]
) -> DataFrame:
    """Range-partition, sort and materialize the rows.

    Adds ``run`` (the partition id) and ``place`` (the row index within that partition).
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    index = F.monotonically_increasing_id() % ROWS_PER_PARTITION
    return materialize(
        sorted_df.withColumns({"run": F.spark_partition_id(), "place": index}), "runs"
    )


def _partition_offsets(sorted_df: DataFrame, weight: Column) -> tuple[Column, int]:
    """Return the cumulative weight of each row's preceding partitions, and the total weight.

    Collects one value per partition to the driver.
    """
    weights = dict(sorted_df.groupBy("run").agg(F.sum(weight)).collect())
    ordered_weights = (
        weights.get(part_id, 0) for part_id in range(max(weights, default=0) + 1)
    )
    offsets = list(accumulate(ordered_weights, initial=0))
    return long_array(offsets)[F.col("run")], offsets[-1]


def quantise(df: DataFrame, dimension: str, bits: int = CELL_BITS) -> Column:
    """Map each value of a column to one of ``2**bits`` quantile buckets by its midrank.

    Ranks are exact, so buckets preserve order for any type, regardless of skew. Nulls map to 0.
    """
    if not 1 <= bits <= MAX_CELL_BITS:
        raise ValueError(f"a dimension has 1 to {MAX_CELL_BITS} bits")
    histogram_df = (
        df.groupBy(F.col(dimension).alias("value")).count().where("value IS NOT NULL")
    )
    sorted_df = _sort_into_partitions(histogram_df, ["value"])
    offset, total = _partition_offsets(sorted_df, F.col("count"))
    running_count = offset + F.sum("count").over(
        Window.partitionBy("run").orderBy("place")
    )
    bucket = F.call_function(
        "div", (2 * running_count - F.col("count")) * 2**bits, F.lit(2 * total)
    )
    bounds_df = (
        sorted_df.withColumn("cell", bucket)
        .groupBy("cell")
        .agg(F.min("value").alias("floor"))
    )
    bounds = sorted(bounds_df.collect(), key=lambda row: row.cell)
    if not bounds:
        return F.lit(0)
    bucket_ids = long_array([0, *(row.cell for row in bounds)])
    splits = F.array(
        *(F.lit(row.floor).cast(sorted_df.schema["value"].dataType) for row in bounds)
    )

    def bisect(index: Column, stride: Column) -> Column:
        meets_bound = F.get(splits, index + stride - 1) <= F.col(dimension)
        return F.when(meets_bound, index + stride).otherwise(index)

    strides = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return bucket_ids[F.aggregate(strides, F.lit(0), bisect)]


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shard_count: int,
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = CELL_BITS,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the zero-based row index within the shard).

    Rows are ordered by curve index, then by ``tie_breakers``, and split into shards whose row
    counts differ by at most one. This also spreads skewed buckets across tasks and shards.

    Nulls sort first. Duplicate rows get distinct slots. With fewer rows than shards, some shards
    are empty. The added columns overwrite existing columns of the same name; all other columns
    are carried through a single shuffle.
    """
    if shard_count < 1:
        raise ValueError("there must be at least one shard")
    curve_index = hilbert_index(
        [quantise(df, dimension, bits) for dimension in dimensions], bits
    )
    indexed_df = df.select(
        F.struct("*").alias("row"),
        curve_index.alias("curve_index"),
        F.struct(*tie_breakers, file_position(df).alias("position in file")).alias(
            "ties"
        ),
    )
    sorted_df = _sort_into_partitions(indexed_df, ["curve_index", "ties"])
    offset, total = _partition_offsets(sorted_df, F.lit(1))
    rank = offset + F.col("place")
    shard = F.call_function("div", rank * shard_count, F.lit(max(total, 1)))
    shard_start = F.call_function(
        "div", shard * total + shard_count - 1, F.lit(shard_count)
    )
    output_struct = (
        F.col("row")
        .withField("curve_index", F.col("curve_index"))
        .withField("shard", shard.cast("int"))
        .withField("slot", rank - shard_start)
    )
    return unpack_struct(sorted_df, output_struct)


def write_shards(
    sharded_df: DataFrame, path: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write ``assign_shards`` output to a new directory, partitioned by shard and sorted by slot.

    Returns each shard's ``n_rows`` and the ``min_`` and ``max_`` of every dimension.
    """
    written_df = write_parquet(
        sharded_df.sortWithinPartitions("shard", "slot"), path, "shard"
    )
    min_max_cols = [
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in dimensions
        for agg_func in (F.min, F.max)
    ]
    return written_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *min_max_cols)
