"""Test that containment search matches a brute-force comparison of all item-document pairs."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    random_text,
    read_sample_rows,
    arrow_to_df,
)
from tickbook.llm import queries
from tickbook.llm.decontamination import (
    ITEMS_PER_BUCKET,
    LeakSearchConfig,
    candidate_pairs,
    drop_leaks,
    find_leaks,
    find_candidate_documents,
    index_items,
)

LEAK_COLUMNS = ("doc_id", "item_id", "item_shingles", "shared_shingles")


def make_benchmark_df(items):
    rows = [
        {"item_id": item_id, "text": text, "item": "clash"} for item_id, text in items
    ]
    schema = pa.schema({"item_id": "int64", "text": "string", "item": "string"})
    return arrow_to_df(pa.Table.from_pylist(rows, schema))


def brute_force_leaks(docs, items, threshold: float = 0.8) -> Counter:
    def get_shingles(text: str | None) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4)) if words}

    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := get_shingles(text))
    ]
    return Counter(
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in set(docs)
        )
        for item_id, item_shingles in shingled_items
        if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    )


ITEMS = [
    (length, random_text(("item", length), length))
    for length in (5, 6, 9, 14, 24, 54, 104, 700)
]


def make_contaminated_documents() -> list[tuple]:
    texts = []
    for length, item in ITEMS:
        words, filler = item.split(), random_text(("filler", length), 3000)
        min_words = 4 + -(-(length - 4) * 4 // 5)
        shingles = [" ".join(words[start : start + 5]) for start in range(length - 4)]
        texts += [
            f"{filler} {item} {filler}",
            f"{filler} " + ",\n".join(words).upper(),
            f"{' '.join(words[:min_words])} {filler}",
            f"{' '.join(words[: min_words - 1])} {filler}",
            " ".join(f"{shingle} {random_text(shingle, 40)}" for shingle in shingles),
        ]
    return list(
        enumerate(
            [*texts, f"{random_text('long', 200_000)} {ITEMS[3][1]}", *EDGE_CASE_TEXTS]
        )
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_finds_full_partial_and_scattered_leaks_across_item_sizes(threshold):
    docs = make_contaminated_documents()
    leaks_df = find_leaks(
        make_documents_df(docs),
        make_benchmark_df(ITEMS),
        LeakSearchConfig(min_containment=threshold),
    )
    expected = brute_force_leaks(docs, ITEMS, threshold)
    assert len(expected) > 3 * len(ITEMS)
    assert to_multiset(leaks_df, *LEAK_COLUMNS) == expected


def test_finds_entire_benchmark_in_single_document():
    items = [(n, random_text(n, 12)) for n in range(600)]
    docs = [(1, " ".join(text for _, text in items))]
    assert to_multiset(
        find_leaks(make_documents_df(docs), make_benchmark_df(items)), *LEAK_COLUMNS
    ) == brute_force_leaks(docs, items)


INSTRUCTION = random_text("instruction", 30)


def test_common_phrase_does_not_inflate_candidate_pairs():
    items = [
        (n, f"{INSTRUCTION} {random_text(('question', n), 14)}") for n in range(400)
    ]
    docs = [(n, f"{random_text(n, 50)} {INSTRUCTION}") for n in range(300)]
    index = index_items(make_benchmark_df(items))
    pairs_df = candidate_pairs(
        find_candidate_documents(make_documents_df([*docs, (-1, items[7][1])]), index),
        index,
    )
    assert to_multiset(pairs_df, "key.doc_id") == Counter([(-1,)])


def test_finds_items_in_skewed_buckets_at_threshold(either_join):
    item_numbers = range(1, 5 * ITEMS_PER_BUCKET)
    skewed_items = [
        (-n, f"{INSTRUCTION} {random_text(('question', n), 1 + n % 30)}")
        for n in item_numbers
    ]
    texts = [INSTRUCTION, *(text for _, text in ITEMS)]
    for _, item in skewed_items:
        words = item.split()
        min_words = 4 + -(-(len(words) - 4) * 4 // 5)
        texts += map(
            " ".join, (words[:min_words], words[: min_words - 1], words[-min_words:])
        )
    docs = list(enumerate(texts))
    items = skewed_items + ITEMS
    assert to_multiset(
        find_leaks(make_documents_df(docs), make_benchmark_df(items)), *LEAK_COLUMNS
    ) == brute_force_leaks(docs, items)


def test_handles_edge_case_documents_and_items(either_join):
    item = ITEMS[3][1]
    items_df = make_benchmark_df(
        [(7, item), (3, item), (None, "Two words"), (8, None), (9, ""), (10, "?!")]
    )
    contaminated_rows = [(1, item), (1, item), (None, f"so {item}"), (2, "two, WORDS")]
    clean_rows = [
        (1, "same id, other text"),
        (None, None),
        *[(3, "two words stay")] * 2,
        (4, "?!"),
    ]
    docs_df = make_documents_df(contaminated_rows + clean_rows)
    leaks = to_multiset(find_leaks(docs_df, items_df), "doc_id", "item_id")
    assert leaks == Counter([(1, 3), (None, 3), (2, None)])
    clean_df = drop_leaks(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df, "doc_id", "text") == Counter(clean_rows)


def test_handles_empty_documents_or_benchmark():
    assert find_leaks(make_documents_df([]), make_benchmark_df(ITEMS)).count() == 0
    assert (
        find_leaks(make_documents_df([(1, None)]), make_benchmark_df(ITEMS)).count()
        == 0
    )
    assert (
        drop_leaks(make_documents_df([(1, "kept")]), make_benchmark_df([])).count() == 1
    )


def test_query_matches_brute_force(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    expected = brute_force_leaks(docs, items)
    assert expected
    assert (
        to_multiset(queries.benchmark_leaks(spark, sample_dir), *LEAK_COLUMNS)
        == expected
    )
