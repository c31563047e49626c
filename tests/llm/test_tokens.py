"""Tests of token counting, encoding and decoding against the ``tokenizers`` library."""

import json
import random
import sys
from collections import Counter
from dataclasses import replace
from functools import cache
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    read_sample_rows,
)
from tickbook.llm import bpe, queries
from tickbook.llm.merging import TOMBSTONE, BpeMerger, sufficient_lookahead
from tickbook.llm.token_counts import TokenCounter, count_tokens
from tickbook.llm.transducers import LONG_PIECE, StreamingDecoder, StreamingEncoder
from tickbook.llm.vocabulary import load_vocabulary, tokenizer_path

BYTE_LEVEL = queries.COUNTING_TOKENIZER
WORD_LEVEL = queries.ENCODING_TOKENIZER
parametrize_tokenizers = pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])

FRAGMENTS = [
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", "</w>"),
    *("'", "'l", "'ll", "'S", "re", "The", "42", "!"),
    *(" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0"),
    *(
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING CEDILLA}",
        "\N{GREEK CAPITAL LETTER SIGMA}",
    ),
    *(
        "\N{HANGUL CHOSEONG KIYEOK}",
        "\N{HANGUL JUNGSEONG A}",
        "\N{HANGUL JONGSEONG KIYEOK}",
    ),
    *("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "\U0001f600", "\U00020000"),
    *("a" * 300, "ab" * 200, " " * 300, "=" * 300, "'" * 300, "7" * 300, "\xe9" * 300),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=12).map(
    "".join
)


@cache
def tools(name: str) -> SimpleNamespace:
    vocabulary = load_vocabulary(tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return SimpleNamespace(
        vocabulary=vocabulary,
        counter=TokenCounter(vocabulary),
        encoder=StreamingEncoder(vocabulary),
        decoder=StreamingDecoder(vocabulary),
        ids=lambda text: reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids,
        text=lambda ids: reference_tokenizer.decode(ids, skip_special_tokens=False),
    )


@parametrize_tokenizers
@settings(database=None, deadline=None, max_examples=400)
@given(TEXTS, st.sampled_from([1, 2, 7, 100, 1000]))
def test_counts_and_ids_match_reference_for_any_chunk_size(name, text, step):
    toolkit = tools(name)
    expected = tools(name).ids(text)
    chunks = [
        toolkit.encoder.feed(text[start : start + step])
        for start in range(0, len(text), step)
    ]
    chunks.append(toolkit.encoder.feed("", final=True))
    assert [token for ids in chunks for token in ids] == expected
    assert toolkit.counter.count(text) == len(expected)


@parametrize_tokenizers
def test_unicode_classification_and_normalization_match_reference(name):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 61),
    ]
    for start in range(0, len(code_points), 64):
        text = " ".join(
            f"a{chr(code_point)}'s" for code_point in code_points[start : start + 64]
        )
        assert tools(name).encoder.encode(text).tolist() == tools(name).ids(text)


@parametrize_tokenizers
@pytest.mark.parametrize("alphabet", ["etaoinshr", "-=_.", " \n", "01"])
def test_very_long_word_is_encoded_in_constant_memory(name, alphabet):
    encoder, ids = tools(name).encoder, []
    text = "".join(random.Random(0).choices(alphabet, k=40_000))
    for start in range(0, len(text), 200):
        ids += encoder.feed(text[start : start + 200])
        assert encoder.held <= encoder.lookahead + 2 * LONG_PIECE
    assert [*ids, *encoder.feed("", final=True)] == tools(name).ids(text)
    assert tools(name).counter.count(text) == len(tools(name).ids(text))


@pytest.mark.parametrize("seed", range(5))
def test_finalized_tokens_are_prefix_stable_under_random_merges(seed):
    rng = random.Random(seed)
    for _ in range(200):
        token_strings, merges = list("abc"), []
        for _ in range(rng.randrange(1, 12)):
            left, right = rng.choices(range(len(token_strings)), k=2)
            if (
                merged := token_strings[left] + token_strings[right]
            ) not in token_strings:
                merges.append((left, right, len(token_strings)))
                token_strings.append(merged)
        byte_id_fields = {"byte_ids": [0, 1, 2], "last_byte_ids": [0, 1, 2]}
        vocabulary = replace(
            tools(BYTE_LEVEL).vocabulary,
            spellings=token_strings,
            merges=merges,
            **byte_id_fields,
        )
        merger = BpeMerger(vocabulary)
        data = bytes(rng.choices(range(3), k=50))
        merger.merge(full_symbols := merger.symbols(data))
        for prefix_length in range(1, len(data)):
            stable_prefix = merger.settled(data[:prefix_length])
            assert stable_prefix == full_symbols[: len(stable_prefix)]


def test_lookahead_covers_merge_chain_where_last_byte_affects_first_token():
    letters = "abcdefgh"
    pairs = [(n, n + 1) for n in reversed(range(len(letters) - 1))]
    vocabulary = replace(
        tools(BYTE_LEVEL).vocabulary,
        spellings=[
            *letters,
            *(letters[left] + letters[right] for left, right in pairs),
        ],
        merges=[
            (*pair, merged_id) for merged_id, pair in enumerate(pairs, len(letters))
        ],
    )
    full_symbols = list(range(8))
    prefix_symbols = list(range(7))
    for symbols in (full_symbols, prefix_symbols):
        BpeMerger(vocabulary).merge(symbols)
    assert (full_symbols[1] == TOMBSTONE, prefix_symbols[1] == TOMBSTONE) == (
        True,
        False,
    )
    assert sufficient_lookahead(vocabulary) == 8


@parametrize_tokenizers
@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 511) | st.integers(0, 50_300), max_size=20))
def test_incremental_decoding_matches_reference_for_arbitrary_ids(name, ids):
    decoder = tools(name).decoder
    chunks = [decoder.feed(np.array([token])) for token in ids]
    assert "".join([*chunks, decoder.feed(np.array([], int), final=True)]) == tools(
        name
    ).text(ids)


@parametrize_tokenizers
def test_operators_handle_edge_case_rows(name):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "twice<|endoftext|>")] * 2]
    rows.append((50, "Long text. " * 150_000))
    docs_df = make_documents_df(rows, (*CONFLICTING_COLUMNS, "n_tokens", "token_ids"))
    path = tokenizer_path(name)
    round_trip_rows = bpe.decode(
        bpe.encode(count_tokens(docs_df, path), path), path
    ).collect()
    assert len(round_trip_rows) == len(rows)
    for row in round_trip_rows:
        ids = tools(name).ids(row.text)
        assert (row.n_tokens, row.token_ids, row.decoded) == (
            len(ids),
            ids,
            tools(name).text(ids),
        )
    assert (
        bpe.encode_and_decode(count_tokens(docs_df, path), path).collect()
        == round_trip_rows
    )
    assert (
        bpe.encode_and_decode(count_tokens(make_documents_df([]), path), path).collect()
        == []
    )


def test_readable_decoding_handles_null_and_invalid_ids(spark):
    ids = tools(WORD_LEVEL).ids("Caf\xe9  OLE")
    tokens_df = spark.createDataFrame(
        [(None,), ([],), ([None, *ids, -1],)], "token_ids array<int>"
    )
    decoded_df = bpe.decode(
        tokens_df.coalesce(1), tokenizer_path(WORD_LEVEL), readable=True
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "caf\xe9 ole "]


@pytest.mark.parametrize(
    "change", [{"normalizer": {"type": "NFKC"}}, {"decoder": {"type": "Fuse"}}]
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    spec = json.loads(Path(tokenizer_path(BYTE_LEVEL)).read_text()) | change
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        load_vocabulary(tokenizer_path("changed.json", str(tmp_path)))


def test_queries_match_reference_tokenizer(spark, sample_dir):
    expected_counts = Counter()
    expected_digests = Counter()
    for row in read_sample_rows(sample_dir):
        count = len(tools(BYTE_LEVEL).ids(row["text"]))
        ids = tools(WORD_LEVEL).ids(row["text"])
        expected_counts[
            row["doc_id"], len(row["text"].encode()), count, count > 512
        ] += 1
        texts = (" ".join(map(str, ids)), tools(WORD_LEVEL).text(ids))
        expected_digests[
            row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts)
        ] += 1
    assert (
        to_multiset(queries.document_token_counts(spark, sample_dir), "*")
        == expected_counts
    )
    assert (
        to_multiset(queries.bpe_round_trip(spark, sample_dir), "*") == expected_digests
    )
