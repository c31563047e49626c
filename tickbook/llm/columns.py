"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.operators.joins import broadcast_if_small
from tickbook.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
MAX_BROADCAST_BYTES = 16 * 1024**2


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def long_array(values: Iterable[int]) -> Column:
    """Create an ``array<bigint>`` literal."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<bigint>"
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, however many downstream filters and projections use it.
    """
    fields = F.inline(F.array(struct_col))
    new_columns = {name.lower() for name in df.select(fields).columns}
    passthrough = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in new_columns
    ]
    return df.select(*(f"`{name}`" for name in passthrough), fields)


def document_key() -> Column:
    """Build a composite join key from ``doc_id`` and a hash of ``text``.

    The hash distinguishes documents with null or duplicate ids. Null fields compare equal in joins.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each row as ``key`` and a ``document`` struct, avoiding column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("document"))


def unpack_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Select only the struct's fields, as top-level columns."""
    return df.select(struct_col.alias("record")).select("record.*")


def prepare_join_side(df: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it fits ``MAX_BROADCAST_BYTES``.

    Otherwise both sides are read directly from a shuffle, so AQE can split skewed partitions.
    """
    return broadcast_if_small(materialize(df, label), MAX_BROADCAST_BYTES)
