"""Helpers for running Python UDFs over a text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_SIZE

BatchFunction = Callable[..., Sequence]


def bounded_slices(values: pa.Array, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of a string or list array, each with at most ``limit`` bytes or items.

    A value that exceeds the limit gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, start_offset + limit, "right"))
        )
        yield slice(start, stop)
        start = stop


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit on the session, unless one is already configured.

    The JVM and Python each hold several copies of a batch outside Spark-managed memory.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def apply_batch_udf(
    df: DataFrame,
    init_task: Callable[[], BatchFunction],
    schema_ddl: str,
    *inputs: Column,
) -> Column:
    """Compute a struct column from ``inputs`` with an Arrow UDF. Other columns stay in the JVM.

    ``init_task`` runs once per task and returns the batch function, which takes a bounded slice
    of each input and returns one sequence of values per field of ``schema_ddl``.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = init_task()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in bounded_slices(columns[0]):
                results = batch_fn(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(r, f.type)
                    for r, f in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    input_struct = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    return F.arrow_udf(process_batches, schema)(input_struct)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Memoize ``factory`` so that tasks on the same Python worker share its result."""
    # Each worker keeps its own copy of a broadcast variable for as long as its tasks use it.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def list_array(lengths: Sequence[int], values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given lengths."""
    offsets = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
