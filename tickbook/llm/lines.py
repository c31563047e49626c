"""Line-level deduplication of boilerplate, such as menus, notices and signatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    document_key,
    prepare_join_side,
    with_document_key,
    let,
    unpack_struct,
)
from tickbook.sources.scratch import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Two 64-bit hashes, because one would collide among the trillion lines of a large corpus.
LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the document key, position and hash of each normalized line that is long enough."""
    lines = docs.select(document_key(), _split_lines(F.col("text")).alias("lines"))
    lines = lines.select("key", F.posexplode("lines").alias("position", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    lines = lines.where(F.length("line") >= min_chars).withColumn(
        "line", ascii_lower(F.col("line"))
    )
    return lines.select(
        "key",
        "position",
        F.xxhash64("line").alias("hash_high"),
        F.xxhash64(F.lit(1), "line").alias("hash_low"),
    )


def find_shared_lines(
    hashes: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return hashes found in enough distinct documents, with the ``doc_id`` that keeps the line."""
    doc_hashes = hashes.select(*LINE_HASH_COLUMNS, "key.doc_id").distinct()
    doc_counts = doc_hashes.groupBy(*LINE_HASH_COLUMNS).agg(
        F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )
    return doc_counts.where(F.col("n_documents") >= min_documents)


def _rebuild_document(document: Column, drop_positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
        )
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    text = document["text"]
    cleaned_text = F.when(drop_positions.isNull(), text).otherwise(
        let(_split_lines(text), join_remaining)
    )
    return (
        document.withField("text", cleaned_text)
        .withField("n_lines", F.size(_split_lines(text)).cast("long"))
        .withField(
            "n_dropped", F.coalesce(F.array_size(drop_positions), F.lit(0)).cast("long")
        )
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    ``min_chars`` code points found under at least ``min_documents`` distinct ``doc_id`` values is
    kept only under the largest id. Only hashes are counted and joined; texts are shuffled at most
    once.

    All rows are returned, including duplicates. A null or empty text counts as one empty line and
    is left unchanged. Rows with the same id count as one document; a null id sorts lowest. Other
    columns pass through, but the two added columns overwrite existing columns of the same name.
    """
    hashes = materialize(line_hashes(docs, min_chars), "line-hashes")
    shared_lines = prepare_join_side(
        find_shared_lines(hashes, min_documents), "shared-lines"
    )
    duplicates = hashes.join(shared_lines, LINE_HASH_COLUMNS).where(
        ~F.col("key.doc_id").eqNullSafe(F.col("keeper"))
    )
    drop_positions = duplicates.groupBy("key").agg(
        F.collect_set("position").alias("dropped")
    )
    joined = with_document_key(docs).join(
        prepare_join_side(drop_positions, "dropped-lines"), "key", "left"
    )
    return unpack_struct(joined, _rebuild_document(F.col("document"), F.col("dropped")))
