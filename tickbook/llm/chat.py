"""Format conversations as training text, with a loss mask and a list of attachments."""

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbook.functions.numeric import double
from tickbook.llm.batches import SLICE_SIZE, limit_arrow_batch_size
from tickbook.llm.chat_parts import (
    TurnFormatter,
    TokenCosts,
    parse_turns,
    parse_part,
    unescape,
)
from tickbook.llm.columns import prepare_join_side

SEGMENT_CHARS = 1 << 20
ROWS_PER_BATCH = 1024
# Approximate character overhead of a turn's delimiters or an attachment placeholder.
MARKER_CHARS = 16
DEFAULT_TOKEN_COSTS = TokenCosts()

PART_TYPE = """struct<
    kind: string, text: string, uri: string,
    width: int, height: int, seconds: double, pages: int>"""
SEGMENT_SCHEMA = """
    block bigint, piece int, n_turns bigint, text string,
    loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<
        struct<kind: string, uri: string, n_tokens: bigint, start: bigint, end: bigint>>,
    attachment_tokens bigint"""
DIGEST_SCHEMA = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, attachment_tokens bigint"""


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text message."""
    return F.array(
        F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"))
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for record in records:
        buffer.append(record)
        buffered_chars += len(record.get("text", ""))
        if buffered_chars >= SLICE_SIZE or len(buffer) >= ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _map_partitions(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[dict]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Map each partition's rows, in order, to records of ``conv_id`` plus ``schema_ddl`` fields."""
    limit_arrow_batch_size(rows.sparkSession)
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(schema_ddl)])
    arrow_schema = to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: _to_record_batches(
            partition_fn(_iter_records(batches)), arrow_schema
        ),
        schema,
    )


def _find_long_conversations(turns: DataFrame, segment_chars: int) -> DataFrame:
    """Find conversations over ``segment_chars`` and estimate the turn range width per segment."""
    part_sizes = F.transform(
        "parts", lambda part: F.coalesce(F.length(part["text"]), F.lit(0))
    )
    overhead = F.lit(MARKER_CHARS)
    size = F.coalesce(
        F.aggregate(part_sizes, overhead, lambda acc, x: acc + x + overhead), overhead
    )
    stats_df = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(size).alias("size"),
        (double(F.max("turn")) - F.min("turn") + 1).alias("span"),
    )
    width = F.col("span") * segment_chars / F.col("size")
    return stats_df.where(F.col("size") > segment_chars).select(
        "long_id", width.alias("width")
    )


def _build_segments(
    turns: DataFrame, costs: TokenCosts, segment_chars: float
) -> DataFrame:
    def format_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, block), block_rows in groupby(
            rows, itemgetter("conv_id", "block")
        ):
            for piece, formatter in enumerate(
                _flatten_turns(block_rows, costs, segment_chars)
            ):
                yield {
                    "conv_id": conv_id,
                    "block": block,
                    "piece": piece,
                    "n_turns": formatter.n_turns,
                    "text": formatter.text,
                    "loss_spans": formatter.loss_spans,
                    "attachments": formatter.attachments,
                    "attachment_tokens": sum(
                        item["n_tokens"] for item in formatter.attachments
                    ),
                }

    sorted_df = (
        turns.select("conv_id", "turn", "role", "parts", "block")
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "parts")
    )
    return _map_partitions(sorted_df, format_partition, SEGMENT_SCHEMA)


def format_conversations(
    turns: DataFrame,
    costs: TokenCosts = DEFAULT_TOKEN_COSTS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_TYPE``).

    Each output row is a segment with its ``text``, the ``loss_spans`` covering assistant text, and
    the ``attachments`` in placeholder order. Most conversations fit in one segment, flagged as
    ``whole``. Those over ``segment_chars`` are split at turn boundaries: first into one ``block``
    per range of turn numbers, to distribute the work across tasks, then into a new ``piece``
    whenever that size is reached within a block.

    Turns are sorted by number (nulls last), then by role and parts. Rows are not deduplicated.
    A null role, text or parts array is treated as empty, null parts are skipped, and rows with a
    null ``conv_id`` form a single conversation. Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "parts")
    long_convs = prepare_join_side(
        _find_long_conversations(turns, segment_chars), "long-conversations"
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_turns = turns.join(long_convs, join_condition, "left_anti").withColumn(
        "block", F.expr("0L")
    )
    long_turns = turns.join(long_convs, join_condition).withColumn(
        "block", F.floor(F.col("turn") / F.col("width"))
    )
    unsplit_df = _build_segments(short_turns, costs, inf).withColumn(
        "whole", F.lit(True)
    )
    return unsplit_df.union(
        _build_segments(long_turns, costs, segment_chars).withColumn(
            "whole", F.lit(False)
        )
    )


def _flatten_turns(
    rows: Iterable[dict], costs: TokenCosts, segment_chars: int
) -> Iterator[TurnFormatter]:
    formatter = TurnFormatter(costs)
    for row in rows:
        if formatter.n_turns and formatter.length >= segment_chars:
            yield formatter
            formatter = TurnFormatter(costs)
        formatter.add_turn(
            row["role"] or "", [parse_part(part) for part in row["parts"] or () if part]
        )
    yield formatter


def _compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        turns_hash, loss_hash = sha256(), sha256()
        totals = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "attachment_tokens"), 0
        )
        for segment in segments:
            for role, text in parse_turns(segment["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                totals["n_turns"] += 1
            for span in segment["loss_spans"]:
                loss_text = unescape(segment["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                totals["loss_chars"] += len(loss_text)
            totals["formatted_chars"] += len(segment["text"])
            totals["attachment_tokens"] += segment["attachment_tokens"]
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **totals, **digests}


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted segments and hash each conversation's turns and loss-span text.

    Comparing the digests with the source's verifies that nothing was lost, injected or incorrectly
    masked. Unsplit conversations need no shuffle. SHA-256 is sequential, so the segments of a split
    conversation are shuffled to one partition and streamed in order.
    """
    split_df = segments.where("NOT whole").repartition("conv_id")
    sorted_df = split_df.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("block"), "piece"
    )
    required_columns = ("conv_id", "text", "loss_spans", "attachment_tokens")
    unsplit_digests, split_digests = (
        _map_partitions(df.select(*required_columns), _compute_digests, DIGEST_SCHEMA)
        for df in (segments.where("whole"), sorted_df)
    )
    return unsplit_digests.union(split_digests)
