"""Document quality metrics and rules: compute metrics once, then apply policies as bitmasks.

Uses only Spark SQL functions. Building the metrics table requires no shuffle, and changing a
policy or running a rule ablation never rescans the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.columns import let, text_or_empty, with_struct_fields
from tickbook.sources.writing import write_parquet

WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics that flags failing documents. Never reuse a rule's bit."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        """The rule's bitmask in ``failure_bits``."""
        return 1 << self.bit


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbol_heavy", "n_symbols >= 5 AND 10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "shouting", "2 * n_capitals > n_letters"),
    Rule(5, "few_letters", "2 * n_letters < word_chars"),
    Rule(6, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(7, "unfinished_lines", "2 * n_finished_lines < n_lines"),
    Rule(8, "too_many_words", "n_words > 100000"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents."""

    version: int
    rule_names: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        """Return the policy's combined bitmask. Raises ``KeyError`` for an unknown rule name."""
        masks = {rule.name: rule.mask for rule in rules}
        return sum(masks[name] for name in set(self.rule_names))


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rule_names,
        "symbol_heavy",
        "repeated_lines",
        "shouting",
        "few_letters",
        "odd_word_length",
    ),
)
STRICT_POLICY = Policy(
    3, (*STANDARD_POLICY.rule_names, "unfinished_lines", "too_many_words")
)


def _count_covered_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, counting overlaps once.

    Sorting makes duplicate windows adjacent, so only neighbours need to be compared.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            before = F.get(sorted_windows, index - 1)
            after = F.get(sorted_windows, index + 1)
            return (before["window"] == item["window"]) | (
                after["window"] == item["window"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def sum_coverage(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    indexed = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    return let(let(F.sort_array(indexed), find_duplicate_starts), sum_coverage)


def _window_hashes(words: Column) -> Column:
    """Hash every sliding window by combining pairs of progressively longer n-grams."""
    hashes, span = words, 1
    while span < WINDOW_WORDS:
        step = min(span, WINDOW_WORDS - span)

        def hash_pairs(ngrams: Column, step: int = step) -> Column:
            count = F.size(ngrams) - step
            slices = F.slice(ngrams, 1, count), F.slice(ngrams, step + 1, count)
            return F.zip_with(*slices, lambda left, right: F.xxhash64(left, right))

        hashes = let(hashes, hash_pairs)
        span = span + step
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows.

    A hash prefilter rules out most documents; only the rest need an exact window comparison.
    """
    may_repeat = let(
        _window_hashes(words), lambda arr: F.size(F.array_distinct(arr)) < F.size(arr)
    )
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )
    too_short = F.size(words) <= WINDOW_WORDS
    return (
        F.when(too_short, 0)
        .when(may_repeat, _count_covered_words(windows))
        .otherwise(0)
    )


def quality_metrics(text: Column) -> Column:
    """Return a struct of all metrics used by the rules. Blank lines are ignored."""

    def compute_metrics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        other_chars = parts["rare"]
        word_chars = F.length(F.concat_ws("", words))
        last_chars = F.transform(
            lines, lambda line: F.regexp_substr(F.reverse(line), F.lit(r"\S"))
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": F.regexp_count(other_chars, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_finished_lines": F.size(
                F.filter(last_chars, lambda char: char.isin(*'.!?"'))
            ),
            "n_letters": word_chars - F.regexp_count(other_chars, F.lit(r"\P{L}")),
            "n_capitals": F.regexp_count(other_chars, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    text_parts = F.struct(
        F.regexp_extract_all(text, F.lit(r"\S+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Strip a-z and whitespace so the character class counts scan a much shorter string.
        F.regexp_replace(text, r"[a-z\s]+", "").alias("rare"),
    )
    return let(text_parts, compute_metrics)


def build_quality_metrics(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failure_bits`` for every row.

    Null text is treated as empty: all metrics are zero and it fails ``too_few_words``. Duplicate
    rows and rows with null ids are preserved. Other columns are ignored.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    metrics_df = with_struct_fields(
        docs.select("doc_id", "text"), quality_metrics(text_or_empty())
    ).drop("text")
    failure_masks = (
        F.when(F.expr(rule.fails_if), rule.mask).otherwise(0) for rule in rules
    )
    return metrics_df.withColumn(
        "failure_bits",
        reduce(lambda acc, mask: acc.bitwiseOR(mask), failure_masks, F.expr("0L")),
    )


def write_quality_metrics(
    docs: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write the quality metrics to a new Parquet directory and read them back."""
    return write_parquet(build_quality_metrics(docs, rules), path)


def fails_any(mask: int | Column) -> Column:
    """Return whether ``failure_bits`` has any bit of ``mask`` set."""
    return F.col("failure_bits").bitwiseAND(mask) != 0


def apply_policy(
    metrics_df: DataFrame,
    policy: Policy = STANDARD_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``reasons`` (the policy rules that the row failed)."""
    active_rules = [rule for rule in rules if rule.name in policy.rule_names]
    return metrics_df.withColumns(
        {
            "kept": ~fails_any(policy.mask(rules)),
            "policy_version": F.lit(policy.version),
            "reasons": F.concat_ws(
                ",", *(F.when(fails_any(r.mask), r.name) for r in active_rules)
            ),
        }
    )


def compute_rule_ablations(
    metrics_df: DataFrame,
    policy: Policy = STANDARD_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each rule's failure count and the policy's retention with and without that rule.

    Metrics are pre-aggregated by ``failure_bits``. Empty input returns no rows.
    """
    counts_df = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_structs = F.array(
        *(
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.mask).alias("mask"))
            for r in rules
        )
    )
    rule_mask = F.col("mask")
    policy_mask = F.lit(policy.mask(rules))
    passes_with_rule = ~fails_any(policy_mask.bitwiseOR(rule_mask))
    passes_without_rule = ~fails_any(policy_mask.bitwiseAND(F.bitwise_not(rule_mask)))

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        counts_df.select("*", F.inline(rule_structs))
        .groupBy("rule", (policy_mask.bitwiseAND(rule_mask) != 0).alias("in_policy"))
        .agg(
            sum_if("documents", fails_any(rule_mask)).alias("n_failed"),
            sum_if("documents", passes_with_rule).alias("n_kept_with"),
            sum_if("documents", passes_without_rule).alias("n_kept_without"),
            sum_if("words", passes_without_rule & ~passes_with_rule).alias(
                "words_at_stake"
            ),
        )
    )
