"""Test that each shared line is kept only in the highest-id document that contains it."""

from collections import Counter, defaultdict

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    random_text,
    run_sql,
)
from tickbook.llm import queries, queries_sql
from tickbook.llm.lines import drop_shared_lines

NOTICE = "All rights to this made-up notice are reserved"


def brute_force_line_dedup(rows: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < 5
            or doc_id == max(doc_ids - {None})
        )

    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        result[
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return result


def test_edge_case_rows_match_brute_force(either_join):
    accented = "\N{LATIN SMALL LETTER E WITH ACUTE}" * 40
    rows = [
        (1, f"{NOTICE}\nown\n{NOTICE}"),
        (2, f"\t {NOTICE.upper()} \r\n\n"),
        (2, f"another text\nunder the same id\n{NOTICE}"),
        *[(3, NOTICE)] * 2,
        (None, f"{NOTICE}\nnameless"),
        (9, f"{NOTICE}\n{NOTICE}"),
        *((n, "x" * 39 + "\n" + "y" * 40) for n in range(10, 15)),
        *((n, "z" * 40) for n in (20, 21, 22, 23, 23)),
        *((n, accented.upper() if n == 30 else accented) for n in range(30, 35)),
        *((n, f"{accented} {'AB' if n % 2 else 'ab'}") for n in range(40, 45)),
        (5, "\n".join([NOTICE, random_text(0, 12)] * 20_000)),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    cleaned_df = drop_shared_lines(make_documents_df(rows))
    expected = brute_force_line_dedup(rows)
    assert to_multiset(cleaned_df, "doc_id", "text", "n_lines", "n_dropped") == expected
    assert expected[1, "own", 3, 2] == expected[9, f"{NOTICE}\n{NOTICE}", 2, 0] == 1


def test_preserves_extra_columns_and_overwrites_existing_output_columns():
    docs_df = make_documents_df([(1, "a\nb")], (*CONFLICTING_COLUMNS, "n_lines"))
    cleaned_df = drop_shared_lines(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    assert cleaned_df.first().asDict() == docs_df.first().asDict() | {
        "n_lines": 2,
        "n_dropped": 0,
    }


def test_empty_input_returns_no_rows():
    assert drop_shared_lines(make_documents_df([])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    docs_table = queries.read_table(spark, sample_dir, "documents").toArrow()
    expected = run_sql(queries_sql.LINE_DEDUP, documents=docs_table)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(queries.line_dedup(spark, sample_dir), expected)
