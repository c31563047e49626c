"""Builders for small test corpora. All texts, addresses and chat turns are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "row",
    "run",
    "dropped",
    "count",
    "position",
    "item",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One TWO three",
    "\N{LATIN CAPITAL LETTER E WITH ACUTE}TE \N{GREEK CAPITAL LETTER SIGMA} \U0001f600 x\x00y",
    "no\N{NO-BREAK SPACE}break\x85next\N{LINE SEPARATOR}line\x1cfield",
    "12345 !!! 678",
    "x" * 70_000,
]


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def arrow_to_df(table: pa.Table) -> DataFrame:
    return SparkSession.active().createDataFrame(table)


def make_documents_df(
    rows: Iterable[tuple], extra_columns: Iterable[str] = CONFLICTING_COLUMNS
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows]
    table = pa.Table.from_pylist(
        [{**row, "n_chars": row["text"] and len(row["text"]) or 0} for row in records],
        DOCUMENTS_SCHEMA,
    )
    for name in extra_columns:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return arrow_to_df(table)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over named tables."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
