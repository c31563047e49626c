"""Load a byte-level BPE tokenizer file into lookup tables that can be broadcast to executors."""

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Regex, pre_tokenizers

MAX_TOKENS = 1 << 19
# The pattern used by the ``tokenizers`` ByteLevel pre-tokenizer when ``use_regex`` is enabled.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The split pattern (which drops whitespace) and normalizer used by word-level vocabularies.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
MAX_BMP_CODE_POINT = 0xFFFF


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables and settings for encoding and decoding.

    ``merges`` lists (left, right, merged) ids by rank. ``byte_ids`` maps each byte to its initial
    token id. ``last_byte_ids`` does the same for the last byte of a pre-token, which may have an
    end-of-word suffix. ``split`` is a pattern for Python's ``re``; ``basic_split`` is a faster
    variant for text within the Basic Multilingual Plane (BMP).
    """

    spellings: list[str]
    merges: list[tuple[int, int, int]]
    byte_ids: list[int]
    last_byte_ids: list[int]
    word_end: str
    special_ids: dict[str, int]
    split: str
    basic_split: str
    folds_case: bool
    decodes_bytes: bool


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


@cache
def _class_ranges(name: str) -> list[tuple[int, int]]:
    """Return the code point ranges of a character class.

    Uses the ``tokenizers`` regex engine, since other engines may use other Unicode versions.
    """
    all_chars = "".join(
        chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF
    )
    runs = pre_tokenizers.Split(
        Regex(f"{name}+"), "removed", invert=True
    ).pre_tokenize_str(all_chars)
    return [(ord(run[0]), ord(run[-1])) for run, _ in runs]


def _expand_character_classes(pattern: str, max_code_point: int) -> str:
    """Replace named character classes with explicit ranges, up to ``max_code_point``."""

    def expand_class(match: re.Match) -> str:
        spans = (span for span in _class_ranges(match[0]) if span[0] <= max_code_point)
        return "".join(
            f"\\U{low:08x}-\\U{min(high, max_code_point):08x}" for low, high in spans
        )

    def ensure_brackets(match: re.Match) -> str:
        return match[0] if match[0].startswith("[") else f"[{match[0]}]"

    named_class = r"\\p\{\w+\}|\\s"
    pattern = re.sub(
        rf"\[.*?\]|{named_class}", ensure_brackets, pattern.replace(r"\S", r"[^\s]")
    )
    return re.sub(named_class, expand_class, pattern)


def _split_pattern(spec: dict) -> str:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    match spec["normalizer"], pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case None, [
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        ]:
            return BYTE_LEVEL_SPLIT
        case normalizer, [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern == WORD_SPLIT and normalizer in (None, WORD_NORMALIZER):
            return WORD_SPLIT
    raise ValueError(
        "the tokenizer normalises or splits text in a way that is not supported"
    )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, rejecting any that cannot be reproduced exactly."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    decoder = spec["decoder"]
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in added_tokens
            for option in UNSUPPORTED_TOKEN_OPTIONS
        )
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    ids = model["vocab"] | special_ids
    if len(ids) > MAX_TOKENS or sorted(ids.values()) != list(range(len(ids))):
        raise ValueError(
            f"token ids must count from 0, without gaps, to at most {MAX_TOKENS}"
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    pattern = _split_pattern(spec)
    word_suffix = model.get("end_of_word_suffix") or ""
    return Vocabulary(
        spellings=sorted(ids, key=ids.get),
        merges=[(ids[left], ids[right], ids[left + right]) for left, right in pairs],
        byte_ids=[ids[character] for character in byte_alphabet()],
        last_byte_ids=[ids[character + word_suffix] for character in byte_alphabet()],
        word_end=word_suffix,
        special_ids=special_ids,
        split=_expand_character_classes(pattern, sys.maxunicode),
        basic_split=_expand_character_classes(pattern, MAX_BMP_CODE_POINT),
        folds_case=spec["normalizer"] is not None,
        decodes_bytes=decoder is not None,
    )


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary's fields to the executors. ``MAX_TOKENS`` bounds their size."""
    return spark.sparkContext.broadcast(vars(load_vocabulary(path)))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)
