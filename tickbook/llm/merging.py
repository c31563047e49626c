"""Byte-pair merging with a heap of adjacent pairs over a linked list of symbols."""

from heapq import heapify, heappop, heappush
from itertools import pairwise

from tickbook.llm.vocabulary import Vocabulary

TOMBSTONE = -1


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """Return how many bytes must follow a token before further input can no longer change it.

    Unread bytes can consume the last token as the left side of a merge. That can affect the
    preceding token, but only through a later merge whose right side starts with the consumed
    token. The effect propagates left in increasing rank order, so the longest such chain, in
    bytes, bounds the lookahead. One extra byte covers the last byte, which may still become an
    end-of-word symbol.
    """
    spellings = vocabulary.spellings
    rank_by_token = {
        merged: rank for rank, (_, _, merged) in enumerate(vocabulary.merges)
    }
    chain_lengths: dict[str, int] = {}
    for rank, (left, right, _) in enumerate(vocabulary.merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
            raise ValueError("a merge uses a token that a later merge makes")
        left_text, right_text = spellings[left], spellings[right]
        max_chain = max(
            chain_lengths.get(right_text[:end], 0)
            for end in range(1, len(right_text) + 1)
        )
        chain_lengths[left_text] = max(
            chain_lengths.get(left_text, 0), max_chain + len(left_text)
        )
    return max(chain_lengths.values(), default=0) + 1


class BpeMerger:
    """Applies BPE merges to one piece at a time, in O(n log n) for n bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.lookahead = sufficient_lookahead(vocabulary)
        self._merges = vocabulary.merges
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        self._byte_ids = vocabulary.byte_ids
        self._last_byte_ids = vocabulary.last_byte_ids

    def symbols(self, data: bytes, complete: bool = True) -> list[int]:
        """Map each byte to a symbol, using an end-of-word symbol for the last if ``complete``."""
        symbols = [self._byte_ids[byte] for byte in data]
        if complete:
            symbols[-1] = self._last_byte_ids[data[-1]]
        return symbols

    def merge(self, symbols: list[int]) -> int:
        """Apply merges in place, lowest rank first and then leftmost, and return the merge count.

        A merged token is stored at its first byte's position; its other positions hold
        ``TOMBSTONE``. Stale heap entries are skipped when popped.
        """
        get_rank = self._ranks.get
        merges = self._merges
        end = len(symbols)
        ranks = map(get_rank, pairwise(symbols))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        prev_links = list(range(-1, end))
        next_links = list(range(1, end + 1))
        num_merges = 0
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or right_pos == end or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, TOMBSTONE
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            num_merges += 1
            if (
                prev_pos >= 0
                and (rank := get_rank((symbols[prev_pos], merged))) is not None
            ):
                heappush(heap, (rank, prev_pos))
            if (
                next_pos < end
                and (rank := get_rank((merged, symbols[next_pos]))) is not None
            ):
                heappush(heap, (rank, pos))
        return num_merges

    def settled(self, prefix: bytes) -> list[int]:
        """Merge a prefix of a longer piece and return the symbols later bytes cannot change."""
        symbols = self.symbols(prefix, complete=False)
        self.merge(symbols)
        stable_end = max(0, len(prefix) - self.lookahead)
        while symbols[stable_end] == TOMBSTONE:
            stable_end -= 1
        return symbols[:stable_end]
