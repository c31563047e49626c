"""Prediction by partial matching (PPM) with static counts, using escape method C and exclusions.

A byte is encoded in the longest context in which it was observed. Each longer known context first
emits an escape, weighted by its number of distinct bytes, and those bytes are excluded from the
next shorter context. Below the empty context, all unseen bytes are equally likely. The
probabilities of the 256 bytes therefore sum to one after any context.

An n-gram is a context plus the next byte, packed into one integer with the last byte in the least
significant position.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_ORDER = 6
NGRAM_BATCH_SIZE = 1 << 20
# Each text is encoded as if preceded by empty lines.
START_PADDING = b"\n" * 7


def _last_bytes(values: np.ndarray, num_bytes: int) -> np.ndarray:
    return values & ((1 << 8 * num_bytes) - 1)


def iter_byte_ngrams(text: bytes, order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram ending at each byte of a text, in chunks of bounded size."""
    windows = np.ndarray(len(text), ">i8", START_PADDING + text, strides=1)
    for start in range(0, len(text), NGRAM_BATCH_SIZE):
        yield _last_bytes(windows[start : start + NGRAM_BATCH_SIZE], order + 1)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts)


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return indices, table[indices] == keys


@dataclass(frozen=True)
class ContextLevel:
    """Context tree nodes at one depth. A node's parent is its context without the oldest byte."""

    grams: np.ndarray
    gram_counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded_from_parent: np.ndarray


class ContextTree:
    """The contexts of up to ``order`` bytes observed in one language's training texts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        """Build the tree from the highest-order n-gram counts, which must not be empty."""
        self.levels: list[ContextLevel] = []
        for depth in range(order + 1):
            suffixes, suffix_counts = _sum_by_key(
                _last_bytes(ngrams, depth + 1), counts
            )
            contexts, nodes, escapes = np.unique(
                suffixes >> 8, return_inverse=True, return_counts=True
            )
            parent_counts = np.zeros(len(suffixes))
            if self.levels:
                parent = self.levels[-1]
                parent_counts = parent.gram_counts[
                    _lookup(parent.grams, _last_bytes(suffixes, depth))[0]
                ]
            totals = np.bincount(nodes, suffix_counts)
            excluded = np.bincount(nodes, parent_counts)
            self.levels.append(
                ContextLevel(
                    suffixes, suffix_counts, contexts, totals, escapes, excluded
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], depth + 1)
            nodes, has_context = _lookup(level.contexts, suffixes >> 8)
            ngram_indices, has_ngram = _lookup(level.grams, suffixes)
            weight = np.where(
                has_ngram, level.gram_counts[ngram_indices], level.escapes[nodes]
            )
            total_weight = level.totals[nodes] - excluded + level.escapes[nodes]
            bits[pending[has_context]] += np.log2(
                total_weight[has_context] / weight[has_context]
            )
            excluded = np.where(has_context, level.excluded_from_parent[nodes], 0)[
                ~has_ngram
            ]
            pending = pending[~has_ngram]
        bits[pending] += np.log2(max(1, 256 - len(self.levels[0].grams)))
        return bits
