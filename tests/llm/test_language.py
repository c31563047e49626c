"""Test code lengths against a reference PPM coder, and predictions against held-out labels."""

import math
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tickbook.llm import language, queries
from tickbook.llm.ppm import START_PADDING, ContextTree, iter_byte_ngrams

TEXTS = st.lists(st.sampled_from(b"abc \n\xc3\xff\x00"), min_size=1, max_size=60).map(
    bytes
)
TRAINING_DOCS = [
    (1, "the quick brown fox jumps over the lazy dog and the other things there", "en"),
    (2, "der schnelle braune Fuchs springt gleich durch die schlichte Scheune", "de"),
    (3, None, "fr"),
    (4, "123", "es"),
    (5, "unlabelled words", None),
]


def reference_code_length(training_text: bytes, text: bytes, order: int) -> float:
    context_counts = defaultdict(Counter)
    for pos, byte in enumerate(training_text, len(START_PADDING)):
        for depth in range(order + 1):
            context_counts[(START_PADDING + training_text)[pos - depth : pos]][
                byte
            ] += 1
    bits = 0.0
    for pos, byte in enumerate(text, len(START_PADDING)):
        excluded = set()
        for depth in reversed(range(order + 1)):
            if counts := context_counts.get((START_PADDING + text)[pos - depth : pos]):
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                bits += math.log2(total / counts.get(byte, len(counts)))
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def build_context_tree(training_text: bytes, order: int) -> ContextTree:
    return ContextTree(
        *np.unique(next(iter_byte_ngrams(training_text, order)), return_counts=True),
        order,
    )


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS, TEXTS, st.integers(0, 6))
def test_code_lengths_match_reference_and_probabilities_sum_to_one(
    training_text, text, order
):
    tree = build_context_tree(training_text, order)
    ngrams = next(iter_byte_ngrams(text, order))
    assert tree.code_lengths(ngrams).sum() == pytest.approx(
        reference_code_length(training_text, text, order)
    )
    continuations = (ngrams[-1] >> 8 << 8) + np.arange(256)
    assert np.exp2(-tree.code_lengths(continuations)).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def model():
    return language.train(make_documents_df(TRAINING_DOCS * 2))


def test_trains_only_on_distinct_labelled_texts_with_letters(model):
    assert {lang: counts.sum() for lang, (_, counts) in model.counts.items()} == {
        "en": len(TRAINING_DOCS[0][1]),
        "de": len(TRAINING_DOCS[1][1]),
    }


def test_classifies_edge_case_rows_and_long_texts_without_truncation(model):
    long_text = "the other dog " * 30_000 + "die schnelle Scheune " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !?"),
        *[(None, "the other fox")] * 2,
        (5, long_text),
    ]
    predictions_df = language.identify_language(
        make_documents_df(rows, (*CONFLICTING_COLUMNS, "score")), model
    )
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "en"),
        (None, "en"),
        (5, "de"),
    ]
    assert to_multiset(predictions_df, "doc_id", "lang_pred") == Counter(expected)
    assert all(
        (row.score == 0) == (row.lang_pred == "und") for row in predictions_df.collect()
    )
    bits = reference_code_length(
        TRAINING_DOCS[0][1].encode(), b"the other fox", language.ORDER
    )
    assert predictions_df.where(
        "doc_id IS NULL"
    ).first().bits_per_byte == pytest.approx(bits / 13)


def test_breaks_language_ties_alphabetically():
    tied_model = language.train(make_documents_df([(1, "same", "b"), (2, "same", "a")]))
    predictions_df = language.identify_language(
        make_documents_df([(1, "x")]), tied_model
    )
    assert to_multiset(predictions_df, "lang_pred", "score") == {("a", 0.5): 1}


def test_filter_drops_undetermined_languages_and_unknown_scripts(model):
    cyrillic_text = "".join(map(chr, range(0x430, 0x450)))
    docs_df = make_documents_df(
        [(1, "the other fox"), (2, "die Scheune"), (3, None), (4, cyrillic_text)],
        ["score"],
    )
    filtered_df = language.filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id", "score") == {
        (1, "score"): 1,
        (2, "score"): 1,
    }
    assert to_multiset(
        language.filter_by_language(docs_df, model, ["de"]), "doc_id"
    ) == {(2,): 1}


def test_model_without_labels_predicts_undetermined():
    empty_model = language.train(make_documents_df([]))
    assert (
        language.identify_language(make_documents_df([(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert language.filter_by_language(make_documents_df([]), empty_model).count() == 0


def test_training_sample_is_bounded_and_independent_of_partitioning():
    docs_df = make_documents_df(
        [
            *((n, random_text(n, 20), "en") for n in range(500)),
            *[(0, "kurz", "de")] * 5000,
        ]
    )
    model_a, model_b = (
        language.train(docs_df.repartition(n), training_bytes=2000) for n in (1, 5)
    )
    assert 1000 < model_a.counts["en"][1].sum() < 2200
    assert model_a.counts["de"][1].sum() == 4
    assert set(model_a.counts["en"][0]) == set(model_b.counts["en"][0])


@pytest.mark.parametrize(
    ("limit", "word"), [("MAX_MODEL_GRAMS", "large"), ("MAX_LANGUAGES", "over")]
)
def test_rejects_model_too_large_to_broadcast(limit, word):
    with patch.object(language, limit, 1), pytest.raises(ValueError, match=word):
        language.train(make_documents_df(TRAINING_DOCS))


def test_query_predicts_held_out_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
