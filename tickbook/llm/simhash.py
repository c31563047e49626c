"""Near-duplicate detection using SimHash fingerprints grouped by Hamming distance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.batches import apply_batch_udf
from tickbook.llm.columns import (
    document_key,
    prepare_join_side,
    with_document_key,
    text_or_empty,
)
from tickbook.llm.components import component_roots
from tickbook.llm.neighbours import find_spanning_edges
from tickbook.llm.shingles import hash_all, iter_shingles
from tickbook.llm.vantage import BITS
from tickbook.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of the text's shingle hashes as a signed 64-bit integer."""
    hashes = hash_all(iter_shingles(text.lower().split(), shingle_words))
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``key`` and ``fingerprint`` for every row. Words are split on ASCII whitespace."""

    def hash_batch(texts: pa.Array) -> tuple[list[int]]:
        return ([compute_simhash(text, shingle_words) for text in texts.to_pylist()],)

    result = apply_batch_udf(
        docs, lambda: hash_batch, "fingerprint bigint", text_or_empty().cast("binary")
    )
    return docs.select(document_key(), result["fingerprint"].alias("fingerprint"))


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int | None = None,
) -> DataFrame:
    """Add ``leader`` and ``group_size`` to materialized fingerprints.

    The leader is the group's smallest key, with null ids sorted last. Fingerprints are
    deduplicated before the neighbour search and connected components steps.
    """
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        ),
        "fingerprint-classes",
    )
    roots_df = component_roots(
        find_spanning_edges(distinct_df, max_distance, shard_size)
    )
    components_df = roots_df.union(roots_df.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    members_df = materialize(
        distinct_df.join(
            prepare_join_side(components_df, "linked-classes"), "fingerprint", "left"
        )
        .where(F.col("root").isNotNull() | (F.col("copies") > 1))
        .withColumn("root", F.coalesce("root", "fingerprint")),
        "grouped-classes",
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("first")["key"].alias("leader"), F.sum("copies").alias("group_size")
    )
    lookup_df = members_df.join(prepare_join_side(groups_df, "groups"), "root")
    lookup_df = prepare_join_side(
        lookup_df.select("fingerprint", "leader", "group_size"), "group-leaders"
    )
    return fingerprints_df.join(lookup_df, "fingerprint", "left").withColumns(
        {
            "leader": F.coalesce("leader", "key"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints_df = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    return group_fingerprints(fingerprints_df, max_distance)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for every row.

    Fingerprints that differ in at most ``max_distance`` bits are connected. The component id is
    the smallest ``doc_id`` in the connected component, and the group size is its row count. Null,
    empty and blank texts have fingerprint zero and are grouped normally. Duplicate rows are
    preserved; rows with the same id but different text are separate documents. The component id
    is null only if every id in the group is null. Other columns are ignored.
    """
    return _group_documents(docs, shingle_words, max_distance).select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the smallest id, then text hash. Remaining ties are broken arbitrarily.
    """
    grouped_df = _group_documents(docs, shingle_words, max_distance).where(
        F.col("group_size") > 1
    )
    counts_df = grouped_df.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    duplicates_df = prepare_join_side(
        counts_df.where(~F.col("leads") | (F.col("count") > 1)), "surplus-copies"
    )
    deduped_df = with_document_key(docs).join(duplicates_df, "key", "left_anti")
    duplicate_leaders_df = duplicates_df.where("leads")
    if not duplicate_leaders_df.isEmpty():
        leader_rows_df = with_document_key(docs).join(
            duplicate_leaders_df, "key", "left_semi"
        )
        deduped_df = deduped_df.union(leader_rows_df.dropDuplicates(["key"]))
    return deduped_df.select("document.*")
