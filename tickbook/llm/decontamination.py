"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity, so whole documents are never
compared. Items are partitioned by size: partition ``p`` holds those with ``2**p`` to
``2**(p + 1) - 1`` distinct shingles. For each partition, documents are split into blocks of
``2**p`` shingles, and every block gets a MinHash signature.

Consider an item with ``q`` shingles, a fraction ``t`` of which occur anywhere in the document.
For one hash function, its minimum shingle is in the document with probability ``t``, and is then
also the minimum of its ``w``-shingle block with probability at least ``q / (q + w - 1)``. This is
independent of document length and determines the number of bands each partition needs.

Items that share a phrase, such as an instruction, create hot buckets, and every document with that
phrase would be paired with all of them. These items are indexed by single shingles instead (prefix
filtering): a leak missing at most ``m`` of an item's shingles must contain one of the ``m + 1``
rarest, so there are no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.llm.batches import apply_batch_udf, list_array
from tickbook.llm.columns import (
    document_key,
    prepare_join_side,
    with_document_key,
    valid_utf8_text,
    with_struct_fields,
)
from tickbook.llm.shingles import hash_all, iter_shingles
from tickbook.operators.joins import join_summary
from tickbook.sources.scratch import materialize

ITEMS_PER_BUCKET = 16
ITEMS_PER_CHECK = 256
WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS_PER_KEY = 256
MAX_FILTER_BITS = 1 << 28
FILTER_SHIFTS = (0, 12, 24)
NON_ASCII_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
ASCII_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Shingle size, containment threshold and the false negative rate at that threshold."""

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.min_containment <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingles need words, and both shares must lie between 0 and 1"
            )

    def multipliers(self, partition: int) -> np.ndarray:
        """Return one odd multiplier per band of a partition; each defines a hash permutation."""
        block_size = 1 << partition
        band_miss_rate = 1 - self.min_containment * block_size / (2 * block_size - 1)
        num_bands = (
            ceil(log(self.miss_rate) / log(band_miss_rate)) if band_miss_rate else 1
        )
        return hash_all(b"%d" % band for band in range(num_bands)) | np.uint64(1)

    def hashes(self, words: list[bytes]) -> np.ndarray:
        """Return one hash per shingle, computed by combining its word hashes."""
        word_hashes = hash_all(words)
        shingle_size = min(self.shingle_words, len(words))
        combined = word_hashes[: len(word_hashes) - shingle_size + 1]
        for i in range(1, shingle_size):
            combined = (
                combined * WORD_HASH_MULTIPLIER + word_hashes[i : i + len(combined)]
            )
        return combined


DEFAULT_SEARCH_CONFIG = LeakSearchConfig()


@dataclass(frozen=True)
class ItemIndex:
    """Materialized benchmark items, their buckets, and the key types needed to probe them."""

    search: LeakSearchConfig
    items: DataFrame
    buckets: DataFrame
    partitions: list[int]
    has_single_shingles: bool


def _tokenize_words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the lowercase alphanumeric tokens of each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_PUNCTUATION, " "
    )
    for text in normalized.cast(pa.large_binary()).to_pylist():
        yield text.translate(ASCII_PUNCTUATION_TO_SPACE).split()


def _compute_item_signatures(
    benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Compute the size partition and MinHash bucket keys of each distinct item that has words."""

    def compute_signatures(texts: pa.Array) -> tuple[list[int], list[np.ndarray]]:
        partitions, signatures = [], []
        for words in _tokenize_words(texts):
            hashes = np.unique(config.hashes(words))
            partitions.append(len(hashes).bit_length() - 1)
            multipliers = config.multipliers(partitions[-1]) if len(hashes) else []
            min_hashes = [(hashes * multiplier).min() for multiplier in multipliers]
            signatures.append(
                np.array(min_hashes, np.uint64).view(np.int64) ^ partitions[-1]
            )
        return partitions, signatures

    items = benchmark.groupBy(valid_utf8_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    signature_col = apply_batch_udf(
        items,
        lambda: compute_signatures,
        "partition int, buckets array<bigint>",
        F.col("text"),
    )
    return (
        with_struct_fields(items, signature_col)
        .where("partition >= 0")
        .withColumn("item", F.xxhash64("text"))
    )


def _rarest_shingles(items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return each item's ``m + 1`` rarest shingles as bucket keys, where a leak may lack ``m``."""

    def compute_distinct_hashes(texts: pa.Array) -> tuple[list[np.ndarray]]:
        return (
            [
                np.unique(config.hashes(words)).view(np.int64)
                for words in _tokenize_words(texts)
            ],
        )

    hashes_col = apply_batch_udf(
        items, lambda: compute_distinct_hashes, "hashes array<bigint>", F.col("text")
    )
    shingles = with_struct_fields(items, hashes_col).select(
        "item", F.size("hashes").alias("size"), F.explode("hashes").alias("bucket")
    )
    shingle_counts = join_summary(
        shingles, shingles.groupBy("bucket").count(), ["bucket"]
    )
    rarity_rank = (
        F.row_number().over(Window.partitionBy("item").orderBy("count", "bucket")) - 1
    )
    ranked = shingle_counts.withColumn(
        "share_left", (F.col("size") - rarity_rank) / F.col("size")
    )
    return ranked.where(F.col("share_left") >= config.min_containment).select(
        "item", "bucket"
    )


def index_items(
    benchmark: DataFrame, config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG
) -> ItemIndex:
    """Index items by MinHash signature, falling back to rare shingles for those in hot buckets."""
    items = materialize(
        _compute_item_signatures(benchmark, config), "benchmark-signatures"
    )
    partitions = [
        partition for (partition,) in items.select("partition").distinct().collect()
    ]
    buckets = items.select("item", F.explode("buckets").alias("bucket"))
    hot_buckets = (
        buckets.groupBy("bucket").count().where(F.col("count") > ITEMS_PER_BUCKET)
    )
    has_hot_buckets = not hot_buckets.isEmpty()
    if has_hot_buckets:
        hot_items = (
            join_summary(buckets, hot_buckets, ["bucket"], "left_semi")
            .select("item")
            .distinct()
        )
        hot_items = prepare_join_side(hot_items, "crowded-items")
        shingle_buckets = _rarest_shingles(
            items.join(hot_items, "item", "left_semi"), config
        )
        buckets = buckets.join(hot_items, "item", "left_anti").unionByName(
            shingle_buckets
        )
    return ItemIndex(
        config,
        items,
        prepare_join_side(buckets, "item-buckets"),
        partitions,
        has_hot_buckets,
    )


def _build_bloom_filter(buckets: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB to drop most non-matching keys before the join."""
    num_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_KEY << buckets.count().bit_length())
    slots = F.array(
        *(F.shiftright("bucket", s).bitwiseAND(num_bits - 1) for s in FILTER_SHIFTS)
    )
    words = (
        buckets.select(F.explode(slots).alias("slot"))
        .groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, "<i8")
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom_filter.view(np.uint8)


def _probe_bloom_filter(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    indices = np.arange(len(keys))
    for shift in FILTER_SHIFTS:
        slots = (keys >> shift) & (8 * len(bloom_filter) - 1)
        hits = np.flatnonzero(
            (bloom_filter[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
        )
        keys, indices = keys[hits], indices[hits]
    return indices


def _block_offsets(sizes: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's document index and first shingle offset, given the document sizes."""
    block_counts = -(-sizes // block_size)
    ends = np.cumsum(sizes)
    doc_indices = np.repeat(np.arange(len(sizes)), block_counts)
    ordinals = (
        np.arange(len(doc_indices))
        - (np.cumsum(block_counts) - block_counts)[doc_indices]
    )
    return doc_indices, (ends - sizes)[doc_indices] + ordinals * block_size


def _document_keys(
    doc_hashes: list[np.ndarray],
    partitions: Sequence[int],
    include_shingles: bool,
    config: LeakSearchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield document indices and bucket keys from shingle hashes, per band and partition.

    Blocks are nested, so each partition derives its MinHashes from those of the next smaller one.
    """
    hashes = np.concatenate(doc_hashes)
    sizes = np.array([len(doc) for doc in doc_hashes])
    if include_shingles:
        yield np.repeat(np.arange(len(doc_hashes)), sizes), hashes.view(np.int64)
    levels, prev_starts = [], np.arange(len(hashes))
    for partition in sorted(partitions):
        doc_indices, starts = _block_offsets(sizes, 1 << partition)
        num_bands = len(config.multipliers(partition))
        levels.append(
            (partition, num_bands, doc_indices, np.searchsorted(prev_starts, starts))
        )
        prev_starts = starts
    for band, multiplier in enumerate(config.multipliers(max(partitions, default=0))):
        min_hashes = hashes * multiplier
        for partition, num_bands, doc_indices, offsets in levels:
            min_hashes = np.minimum.reduceat(min_hashes, offsets)
            if band < num_bands:
                yield doc_indices, min_hashes.view(np.int64) ^ partition


def find_candidate_documents(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Return the documents whose ``buckets`` may match an item, including their ``text``."""
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index.buckets)
    )
    config = index.search
    partitions = index.partitions
    include_shingles = index.has_single_shingles

    def probe_buckets(texts: pa.Array) -> tuple[pa.ListArray]:
        doc_hashes = [config.hashes(words) for words in _tokenize_words(texts)]
        hits = [np.empty((0, 2), np.int64)]
        for doc_indices, keys in _document_keys(
            doc_hashes, partitions, include_shingles, config
        ):
            hit_indices = _probe_bloom_filter(keys, bloom_filter.value)
            hits.append(np.column_stack((doc_indices[hit_indices], keys[hit_indices])))
        doc_indices, keys = np.unique(np.concatenate(hits), axis=0).T
        return (list_array(np.bincount(doc_indices, minlength=len(doc_hashes)), keys),)

    buckets_col = apply_batch_udf(
        docs, lambda: probe_buckets, "buckets array<bigint>", F.col("text")
    )
    texts = docs.select(document_key(), valid_utf8_text().alias("text"))
    return (
        with_struct_fields(texts, buckets_col)
        .where(F.size("buckets") > 0)
        .dropDuplicates(["key"])
    )


def candidate_pairs(candidate_docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Return the distinct pairs of document ``key`` and ``item`` that share a bucket."""
    doc_buckets = candidate_docs.select("key", F.explode("buckets").alias("bucket"))
    return doc_buckets.join(index.buckets, "bucket").select("key", "item").distinct()


def _verify_candidates(
    candidate_docs: DataFrame, pairs: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Filter candidate pairs by exact containment, comparing shingles by words, not hashes."""

    def count_shingles(
        texts: pa.Array, item_lists: pa.Array
    ) -> tuple[list[list[int]], list[list[int]]]:
        item_sizes, shared_counts = [], []
        for words, item_texts in zip(_tokenize_words(texts), item_lists, strict=True):
            items = [
                set(iter_shingles(tokens, config.shingle_words))
                for tokens in _tokenize_words(item_texts.values)
            ]
            matched = (
                set()
                .union(*items)
                .intersection(iter_shingles(words, config.shingle_words))
            )
            item_sizes.append([len(item) for item in items])
            shared_counts.append([len(item & matched) for item in items])
        return item_sizes, shared_counts

    row_number = F.row_number().over(Window.partitionBy("key").orderBy("item"))
    item_batches = (
        pairs.withColumn("check", F.ceil(row_number / ITEMS_PER_CHECK))
        .groupBy("key", "check")
        .agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    )
    joined = candidate_docs.select("key", "text").join(
        item_batches.hint("merge"), "key"
    )
    schema = "item_shingles array<bigint>, shared_shingles array<bigint>"
    counts_col = apply_batch_udf(
        joined, lambda: count_shingles, schema, F.col("text"), F.col("items.text")
    )
    exploded_items = F.inline(F.arrays_zip("items", "item_shingles", "shared_shingles"))
    pair_counts = with_struct_fields(joined, counts_col).select("key", exploded_items)
    return (
        pair_counts.select("key", "items.item_id", "item_shingles", "shared_shingles")
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .where(F.col("containment") >= config.min_containment)
    )


def _detect_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Detect leaks in a single scan of the corpus, shuffling only candidate documents."""
    index = index_items(benchmark, config)
    candidate_docs = materialize(find_candidate_documents(docs, index), "suspects")
    item_texts = prepare_join_side(
        index.items.select("item", "item_id", "text"), "item-texts"
    )
    return _verify_candidates(
        candidate_docs,
        candidate_pairs(candidate_docs, index).join(item_texts, "item"),
        config,
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item it contains.

    The columns are ``doc_id``, ``item_id``, ``item_shingles`` (distinct), ``shared_shingles`` and
    their exact ratio, ``containment``. Matching ignores case, punctuation and whitespace.

    Null texts and texts without words match nothing. An item shorter than a shingle matches only a
    document of exactly those words. Items with identical text are reported under their smallest
    id, and duplicate document rows are reported once. Ids may be null. Other columns are ignored.
    """
    leaks = _detect_leaks(docs, benchmark, config)
    return leaks.select(
        "key.doc_id", "item_id", "item_shingles", "shared_shingles", "containment"
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a benchmark item, preserving all columns."""
    leaked_keys = prepare_join_side(
        _detect_leaks(docs, benchmark, config).select("key").distinct(),
        "leaked-documents",
    )
    return (
        with_document_key(docs)
        .join(leaked_keys, "key", "left_anti")
        .select("document.*")
    )
