"""Convert raw documents to token ids in five stages, materializing the output of each stage.

Every stage processes texts of any length without truncation and returns empty output for empty
input. All but the last preserve the input columns, whatever their names, and allow nulls in any
of them.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook import start_session
from tickbook.llm import bpe, decontamination, language, lines, simhash
from tickbook.llm.columns import unpack_struct
from tickbook.llm.queries import ENCODING_TOKENIZER, encoding_digests, read_table
from tickbook.llm.vocabulary import tokenizer_path
from tickbook.sources.files import exists
from tickbook.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and keep confidently classified rows.

    Null texts, texts without letters and ties between languages are dropped. If there are no
    labels, all rows are dropped. Rows with a null label are classified like any other, and
    duplicate rows are kept or dropped together.
    """
    return language.filter_by_language(docs, language.train(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each text and update ``n_chars``.

    Every row is kept, even if all its lines are removed. Null and empty texts are unchanged.
    Rows with the same id, including a null id, count as one document.
    """
    passthrough = F.struct("*").withField("text", F.lit("")).alias("others")
    cleaned_df = lines.drop_shared_lines(docs.select("doc_id", "text", passthrough))
    document = F.col("others").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return unpack_struct(cleaned_df, document)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of SimHash near duplicates.

    The document with the smallest id (nulls last) is kept, with ties broken by text hash.
    Duplicate rows collapse to a single row, as do all null, empty and blank texts.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Each row is evaluated on its own text, regardless of its id.
    """
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Returns one row per input row, including duplicates. A null or empty text has no tokens.
    """
    texts_df = docs.select("doc_id", "text")
    encoded_df = bpe.encode_and_decode(texts_df, tokenizer_path(ENCODING_TOKENIZER))
    return encoded_df.select("doc_id", *encoding_digests(), "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``, storing each in ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a job and write the result to Parquet so it outlives scratch tables."""
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = start_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
