"""URL filtering with allow and block rules on host suffixes and path prefixes.

Matching is an equi-join, so lists of millions of rules cost about as much per URL as short ones.
Each URL is expanded into candidate host-suffix/path-prefix expressions. Candidates are prefiltered
on the first four bytes of their SHA-256, and only the matches are joined on the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickbook.llm.columns import (
    ascii_lower,
    prepare_join_side,
    long_array,
    unpack_struct,
)

RULE_ACTIONS = ("allow", "block")
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
PREFIX_BYTES = 4


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    records = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_records = records.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_records))


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH, group)


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256)).alias("digest")


def _digest_prefix(digest_col: str) -> Column:
    return (
        F.conv(F.hex(F.substring(digest_col, 1, PREFIX_BYTES)), 16, 10)
        .cast("long")
        .alias("short")
    )


def _compile_rules(rules_df: DataFrame) -> DataFrame:
    """Drop invalid rules, then deduplicate and hash the rest. On conflict, block overrides allow."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_df = rules_df.where(
        F.col("verdict").isin(*RULE_ACTIONS)
        & F.col("host").rlike(r"\A[^/]+\z")
        & ((path == "") | path.startswith("/"))
    )
    deduped_df = valid_df.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("verdict").alias("verdict")
    )
    rule = F.concat("host", "path")
    return deduped_df.select("*", rule.alias("rule"), _digest(rule))


def _collect_rule_lengths(rules_df: DataFrame) -> Row:
    """Collect the distinct host depths and path lengths. The longest rule bounds their number."""
    length = F.length("path")
    return rules_df.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("depths"),
        F.collect_set(length).alias("lengths"),
        F.collect_set(F.when(~F.col("path").endswith("/"), length)).alias(
            "open_lengths"
        ),
    ).first()


def _hash_url_expressions(urls_df: DataFrame, rule_lengths: Row) -> DataFrame:
    """Hash each host suffix and path prefix pair, using only the rules' depths and lengths."""
    path = F.col("path")

    def is_candidate_length(length: Column) -> Column:
        ends_with_slash = F.substr(path, length, F.lit(1)) == "/"
        allows_any_ending = F.array_contains(
            long_array(rule_lengths.open_lengths), length
        )
        return (length <= F.length(path)) & (ends_with_slash | allows_any_ending)

    suffixes = F.array(
        *(F.substring_index("host", ".", -depth) for depth in rule_lengths.depths)
    )
    lengths = F.filter(
        long_array(rule_lengths.lengths).cast("array<int>"), is_candidate_length
    )
    return (
        urls_df.withColumn("length", F.explode(lengths))
        .withColumn(
            "suffix", F.explode(F.array_distinct(suffixes.cast("array<string>")))
        )
        .select("host", "path", _digest(F.concat("suffix", F.left(path, "length"))))
    )


def apply_url_rules(
    pages: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and the ``verdict`` to rows with a ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. A rule (``verdict``, ``host``, ``path``) matches its host and
    all subdomains when its path is a prefix of the URL path. The longest rule takes precedence,
    then block over allow, then the lexicographically last rule. If no rule matches, the rule is
    null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. All rows are
    preserved, including duplicates, and the added columns overwrite existing columns of the same
    name. A null rule path is treated as empty; rules without a host or a valid verdict are ignored.
    """
    if default not in RULE_ACTIONS:
        raise ValueError(
            f"the default verdict must be one of {', '.join(RULE_ACTIONS)}"
        )
    compiled_df = prepare_join_side(_compile_rules(rules_df), "url-rules")
    prefixes_df = prepare_join_side(
        compiled_df.select(_digest_prefix("digest")).distinct(), "url-rule-prefixes"
    )
    urls_df = pages.select(
        F.struct("*").alias("page"),
        ascii_lower(_url_part(1)).alias("host"),
        _url_part(2).alias("path"),
    )
    matches_df = (
        _hash_url_expressions(urls_df.drop("page"), _collect_rule_lengths(compiled_df))
        .select("*", _digest_prefix("digest"))
        .join(prefixes_df, "short", "left_semi")
        .join(compiled_df.select("digest", "rule", "verdict"), "digest")
    )
    precedence = F.struct(F.length("rule"), "verdict", "rule")
    best_match_df = matches_df.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    output_struct = (
        F.col("page")
        .withField("host", F.col("host"))
        .withField("path", F.col("path"))
        .withField("rule", F.col("winner.rule"))
        .withField("verdict", F.coalesce("winner.verdict", F.lit(default)))
    )
    joined_df = urls_df.join(
        prepare_join_side(best_match_df, "url-verdicts"), ["host", "path"], "left"
    )
    return unpack_struct(joined_df, output_struct)
