"""Encode documents as BPE token ids and decode token ids back to text.

All three operators work row by row, without a shuffle. They preserve every row, including
duplicates, and overwrite existing columns with the same names as their outputs. The tokenizer file
is only needed on the machine that submits the job.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.batches import (
    BatchFunction,
    apply_batch_udf,
    list_array,
    cache_per_worker,
)
from tickbook.llm.columns import valid_utf8_text, with_struct_fields
from tickbook.llm.transducers import StreamingDecoder, StreamingEncoder
from tickbook.llm.vocabulary import Vocabulary, broadcast_vocabulary

TOKEN_IDS_SCHEMA = "token_ids array<int>"
DECODED_SCHEMA = "decoded string"


def _encode_batch(encoder: StreamingEncoder, texts: pa.Array) -> pa.ListArray:
    encoded = [encoder.encode(text) for text in texts.to_pylist()]
    return list_array(
        [len(ids) for ids in encoded], np.frombuffer(b"".join(encoded), np.int32)
    )


def _decode_batch(decoder: StreamingDecoder, token_ids: pa.ListArray) -> list[str]:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    offsets = token_ids.offsets.to_numpy()
    return [
        decoder.decode(ids) for ids in np.split(flat_ids, offsets[1:-1] - offsets[0])
    ]


def _apply_tokenizer(
    df: DataFrame,
    tokenizer_path: str,
    make_batch_fn: Callable[[Vocabulary], BatchFunction],
    schema_ddl: str,
    input_col: Column,
) -> DataFrame:
    vocab = broadcast_vocabulary(df.sparkSession, tokenizer_path)
    init_task = cache_per_worker(
        df.sparkSession, lambda: make_batch_fn(Vocabulary(**vocab.value))
    )
    return with_struct_fields(df, apply_batch_udf(df, init_task, schema_ddl, input_col))


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``token_ids`` column encoding the full ``text``, without adding BOS or EOS tokens.

    Special token strings in the text map to their token ids. Null or empty text produces an empty
    array, and invalid UTF-8 is read as replacement characters.
    """

    def make_batch_fn(vocabulary: Vocabulary) -> BatchFunction:
        encoder = StreamingEncoder(vocabulary)
        return lambda texts: (_encode_batch(encoder, texts),)

    return _apply_tokenizer(
        docs, tokenizer_path, make_batch_fn, TOKEN_IDS_SCHEMA, valid_utf8_text()
    )


def decode(df: DataFrame, tokenizer_path: str, readable: bool = False) -> DataFrame:
    """Add a ``decoded`` column by decoding ``token_ids`` with ``StreamingDecoder``.

    A null or empty array decodes to an empty string, and null ids are skipped.
    """

    def make_batch_fn(vocabulary: Vocabulary) -> BatchFunction:
        decoder = StreamingDecoder(vocabulary, readable)
        return lambda token_ids: (_decode_batch(decoder, token_ids),)

    return _apply_tokenizer(
        df,
        tokenizer_path,
        make_batch_fn,
        DECODED_SCHEMA,
        F.coalesce("token_ids", F.array()),
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass to show each text as a model receives it."""

    def make_batch_fn(vocabulary: Vocabulary) -> BatchFunction:
        encoder = StreamingEncoder(vocabulary)
        decoder = StreamingDecoder(vocabulary, readable)

        def round_trip(texts: pa.Array) -> tuple[pa.ListArray, list[str]]:
            token_ids = _encode_batch(encoder, texts)
            return token_ids, _decode_batch(decoder, token_ids)

        return round_trip

    return _apply_tokenizer(
        docs,
        tokenizer_path,
        make_batch_fn,
        f"{TOKEN_IDS_SCHEMA}, {DECODED_SCHEMA}",
        valid_utf8_text(),
    )
