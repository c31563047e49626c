"""Corpus queries, each taking a SparkSession and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm import (
    bpe,
    decontamination,
    language,
    lines,
    quality,
    sharding,
    simhash,
    token_counts,
    urls,
)
from tickbook.llm.columns import text_or_empty
from tickbook.llm.vocabulary import tokenizer_path
from tickbook.sources.inputs import input_path
from tickbook.sources.scratch import materialize, new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 512
SHARD_COUNT = 40
RECORD_OVERHEAD_BYTES = 16
FOLDS, HELD_OUT_FOLD = 4, 2
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents; return line counts and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and standard policy results."""
    docs = read_table(spark, data_dir, "documents")
    metrics_df = quality.write_quality_metrics(
        docs, new_scratch_path(spark, "quality-ledger")
    )
    return quality.apply_policy(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.fails_any(quality.BASE_POLICY.mask()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
        "reasons",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal row count, clustered by source, language and size."""
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    sharded_df = sharding.assign_shards(
        materialize(metadata_df, "document-metadata"),
        dimensions=("source", "lang", "size"),
        shard_count=SHARD_COUNT,
        tie_breakers=("size", "text_crc32", "doc_id"),
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its containment score."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))


def _is_held_out() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(~_is_held_out()))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and token counts per document, flagging any over the 512-token context limit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts_df = urls.apply_url_rules(pages, urls.create_rule_table(spark, URL_RULES))
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def encoding_digests() -> list[Column]:
    """Return columns for the token count and the digests of ``token_ids`` and ``decoded``."""
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    round_trip_df = bpe.encode_and_decode(docs, tokenizer_path(ENCODING_TOKENIZER))
    return round_trip_df.select("doc_id", *encoding_digests())
