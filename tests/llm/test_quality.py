"""Tests for document quality metrics, filtering policies and rule ablations."""

import random
import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    random_text,
    run_sql,
    read_sample_rows,
)
from tickbook.llm import quality, queries, queries_sql


def make_sentences(seed: int, count: int = 6) -> list[str]:
    rng = random.Random(seed)
    words = ("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(9 * count))
    return [
        " ".join(next(words) for _ in range(9)).capitalize() + "." for _ in range(count)
    ]


CLEAN_TEXT = "\n".join(make_sentences(0))
# Synthetic low-quality texts, keyed by their expected rejection reasons.
LOW_QUALITY_TEXTS = {
    "too_few_words": make_sentences(1)[0],
    "repeated_passages": " ".join([CLEAN_TEXT] * 2).replace("\n", " "),
    "symbol_heavy": CLEAN_TEXT.replace(" ", "% "),
    "repeated_lines": CLEAN_TEXT.replace("\n", "\nRead more.\n"),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": CLEAN_TEXT.replace(" ", "1234567 "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "abcdefghijklmnop "),
    "symbol_heavy,shouting": CLEAN_TEXT.upper().replace(" ", "$ "),
    "": CLEAN_TEXT.replace(".", ""),
}


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    docs_df = make_documents_df(enumerate([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT]))
    return quality.write_quality_metrics(
        docs_df, str(tmp_path_factory.mktemp("quality") / "ledger")
    )


def test_edge_case_metrics_match_reference_sql():
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (7, 8, 9)),
        *(random_text(seed, 60, vocabulary=2) for seed in range(30)),
        "a\n a\na\n \n \nA\na\r\n#*$%&|<>",
        random_text("long", 100_000) + " " + random_text("long", 500),
    ]
    docs_df = make_documents_df(enumerate(texts))
    expected = run_sql(
        queries_sql.BASE_QUALITY_MEASUREMENTS, documents=docs_df.toArrow()
    )
    base_failed = quality.fails_any(quality.BASE_POLICY.mask())
    metrics_df = quality.build_quality_metrics(docs_df).withColumn(
        "base_failed", base_failed
    )
    assert_same_rows(metrics_df.select(*expected.column_names), expected)


def test_each_rule_detects_its_target_defect(ledger):
    verdicts = quality.apply_policy(ledger).orderBy("doc_id").collect()
    assert [row.reasons for row in verdicts] == [*LOW_QUALITY_TEXTS, ""]
    assert [row.kept for row in verdicts] == [not row.reasons for row in verdicts]


def test_policies_filter_differently_without_text_column(ledger):
    policies = (quality.BASE_POLICY, quality.STANDARD_POLICY, quality.STRICT_POLICY)
    assert [
        quality.apply_policy(ledger, p).where("kept").count() for p in policies
    ] == [8, 2, 1]
    assert "text" not in ledger.columns


def test_ablations_match_applying_modified_policies(ledger):
    rows = ledger.collect()
    policy_rules = set(quality.STANDARD_POLICY.rule_names)

    def get_retained_word_counts(rule_names: set[str]) -> list[int]:
        mask = quality.Policy(0, tuple(rule_names)).mask()
        return [row.n_words for row in rows if not row.failure_bits & mask]

    ablations = quality.compute_rule_ablations(ledger).collect()
    assert len(ablations) == len(quality.RULES)
    for ablation in ablations:
        with_rule = get_retained_word_counts(policy_rules | {ablation.rule})
        without_rule = get_retained_word_counts(policy_rules - {ablation.rule})
        assert ablation.in_policy == (ablation.rule in policy_rules)
        assert ablation.n_failed == len(rows) - len(
            get_retained_word_counts({ablation.rule})
        )
        assert ablation[3:] == (
            len(with_rule),
            len(without_rule),
            sum(without_rule) - sum(with_rule),
        )


def test_handles_null_ids_duplicate_rows_and_empty_input():
    rows = [(None, CLEAN_TEXT), (1, None), (1, None)]
    assert (
        quality.build_quality_metrics(
            make_documents_df(rows, ["n_words", "failure_bits"])
        ).count()
        == 3
    )
    assert (
        quality.compute_rule_ablations(
            quality.build_quality_metrics(make_documents_df([]))
        ).count()
        == 0
    )


def test_rejects_duplicate_rule_bits():
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_quality_metrics(
            make_documents_df([]), [*quality.RULES, quality.Rule(0, "again", "false")]
        )


def test_verdict_filter_computes_metrics_once_without_python_udf_or_shuffle(
    spark, sample_dir
):
    metrics_df = quality.build_quality_metrics(
        queries.read_table(spark, sample_dir, "documents")
    )
    plan = get_executed_plan(quality.apply_policy(metrics_df).where("kept"))
    assert plan.count("regexp_extract_all(coalesce(text") <= 5
    assert not re.search("Python|Arrow|Exchange", plan)


def test_quality_verdicts_match_reference_sql_and_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    docs_table = queries.read_table(spark, sample_dir, "documents").toArrow()
    expected = run_sql(queries_sql.BASE_QUALITY_MEASUREMENTS, documents=docs_table)
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)

    kept_by_id = dict(
        verdicts_df.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        label
        for label in read_sample_rows(sample_dir, "labels")
        if label["doc_id"] in kept_by_id
    ]
    high_quality_kept, low_quality_kept = (
        [kept_by_id[x["doc_id"]] for x in labels if x["quality"] == q] for q in (1, 0)
    )
    assert sum(high_quality_kept) > 0.99 * len(high_quality_kept)
    assert sum(low_quality_kept) < 0.1 * len(low_quality_kept)
