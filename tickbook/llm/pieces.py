"""Pre-tokenization: split text into pieces whose boundaries BPE merges cannot cross."""

import re
import unicodedata
from collections.abc import Callable

from tokenizers import normalizers

from tickbook.llm.vocabulary import Vocabulary

CACHE_ENTRIES = 300_000
MAX_CACHED_CHARS = 32
ASTRAL = re.compile("[\U00010000-\U0010ffff]")
# Latin letters, dashes and quotes never compose, and lowercase the same in all Unicode versions.
NON_LATIN = re.compile("[^\x00-\u024f\u2010-\u2027]")
TRAILING_JAMO = range(0x1160, 0x1200)


class PieceCache[T](dict[str, T]):
    """Memoizes a function's results for short pieces.

    Frequent pieces tend to appear early, so a full cache evicts the newest quarter of its entries.
    """

    def __init__(self, compute: Callable[[str], T]) -> None:
        self.compute = compute

    def __missing__(self, piece: str) -> T:
        value = self.compute(piece)
        if len(piece) <= MAX_CACHED_CHARS:
            if len(self) >= CACHE_ENTRIES:
                for _ in range(CACHE_ENTRIES // 4):
                    self.popitem()
            self[piece] = value
        return value


def combines_with_previous(character: str) -> bool:
    """Return whether normalization may compose or reorder the character with the previous one."""
    return (
        unicodedata.category(character).startswith("M")
        or ord(character) in TRAILING_JAMO
    )


class PreTokenizer:
    """Applies a vocabulary's special tokens, normalization and split pattern."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.longest_special = max(map(len, special_tokens), default=0)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._split = re.compile(vocabulary.split)
        self._basic_split = re.compile(vocabulary.basic_split)
        self._folds_case = vocabulary.folds_case
        self._folding = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )

    def sections(self, text: str) -> list[str]:
        """Split into alternating plain text and special tokens, with plain text first and last."""
        return self._specials.split(text)

    def normalized(self, text: str) -> str:
        """Apply NFC normalization and lowercasing if the vocabulary requires them."""
        if not self._folds_case:
            return text
        if text.isascii() or not NON_LATIN.search(text):
            return text.lower()
        return self._folding.normalize_str(text)

    def pieces(self, text: str) -> list[str]:
        """Split normalized text that contains no special tokens into pieces."""
        is_bmp_only = text.isascii() or not ASTRAL.search(text)
        return (self._basic_split if is_bmp_only else self._split).findall(text)
