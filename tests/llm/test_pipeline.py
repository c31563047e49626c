"""Tests that each pipeline stage applies its filtering and leaves clean documents unchanged."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tickbook.llm import queries
from tickbook.sources.scratch import materialize

ITEM = random_text("item", 30)
FOOTER = random_text("footer", 12)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_its_target_defect(spark, folder):
    clean_texts = {n: random_text(n, 2000) for n in range(6)}
    texts = {n: f"{text}\n{FOOTER}" for n, text in clean_texts.items()}
    texts |= {
        -1: None,
        -2: "1 2 3",
        10: f"{clean_texts[0]} w1",
        11: f"{random_text(11, 500)} {ITEM}",
    }
    docs_df = make_documents_df(
        ((n, text, "en") for n, text in texts.items()),
        (*CONFLICTING_COLUMNS, "n_lines"),
    )
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        rows_by_stage[name] = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.dtypes == input_dtypes or name == "bpe_encoding"

    assert [
        sorted(set(rows) - set(clean_texts)) for rows in rows_by_stage.values()
    ] == [
        [10, 11],
        [10, 11],
        [11],
        [],
        [],
    ]
    final_rows = rows_by_stage["decontamination"]
    assert {n: row.text for n, row in final_rows.items()} == clean_texts | {5: texts[5]}
    assert all(
        (row.n_chars, row.n_lines) == (len(row.text), "n_lines")
        for row in final_rows.values()
    )
    assert all(
        row.n_tokens == len(row.token_ids) > 2000
        for row in rows_by_stage["bpe_encoding"].values()
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, None, 4, 5]),
        ("line_dedup", [1, 2, 3, 3, None, 4, 5]),
        ("simhash_near_dedup", [1, 3, None, 4, 5]),
        ("decontamination", [1, 2, 3, 3, None, 4]),
        ("bpe_encoding", [1, 2, 3, 3, None, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, kept):
    rows = [
        (1, None, "en"),
        (2, "", "en"),
        *[(3, random_text(3, 100), "en")] * 2,
        (None, random_text("unnamed", 100), "en"),
        (4, random_text(4, 100), None),
        (5, f"{random_text(5, 250_000)} {ITEM}", "en"),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents_df(rows), folder
    )
    assert to_multiset(result_df, "doc_id") == Counter(zip(kept))


def test_job_writes_empty_corpus_and_rejects_existing_output(spark, folder):
    make_documents_df([]).write.parquet(f"{folder}/documents.parquet")
    args = ["--data", folder, "--output", f"{folder}/tokens"]
    corpus_pipeline.main(args)
    assert spark.read.parquet(f"{folder}/tokens").select("token_ids").count() == 0
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)


def test_pipeline_removes_duplicates_and_leaks_but_retains_most_documents(
    spark, sample_dir
):
    digests_by_id = dict(
        corpus_pipeline.run(spark, sample_dir).select("doc_id", "ids_sha256").collect()
    )
    leaked_ids = {
        row.doc_id for row in queries.benchmark_leaks(spark, sample_dir).collect()
    }
    assert (
        len(set(digests_by_id.values()))
        == len(digests_by_id)
        > 0.85 * len(read_sample_rows(sample_dir))
    )
    assert leaked_ids.isdisjoint(digests_by_id)
