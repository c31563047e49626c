"""Exact token counting without materializing lists of token ids."""

from pyspark.sql import DataFrame

from tickbook.llm.batches import BatchFunction, apply_batch_udf, cache_per_worker
from tickbook.llm.columns import valid_utf8_text, with_struct_fields
from tickbook.llm.merging import TOMBSTONE, BpeMerger
from tickbook.llm.pieces import PieceCache, PreTokenizer
from tickbook.llm.vocabulary import Vocabulary, broadcast_vocabulary

# Longer pieces are merged one window at a time to bound the heap size.
WINDOW_BYTES = 1 << 14


class TokenCounter:
    """Counts BPE tokens as each piece's byte length minus its number of merges."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._splitter = PreTokenizer(vocabulary)
        self._merger = BpeMerger(vocabulary)
        self._counts = PieceCache(self._count_piece)

    def _count_piece(self, piece: str) -> int:
        data, start, total = piece.encode(), 0, 0
        window_size = WINDOW_BYTES + 2 * self._merger.lookahead
        while len(data) - start > window_size:
            stable_symbols = self._merger.settled(data[start : start + window_size])
            total += len(stable_symbols) - stable_symbols.count(TOMBSTONE)
            start += len(stable_symbols)
        symbols = self._merger.symbols(data[start:])
        return total + len(symbols) - self._merger.merge(symbols)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``. Each special token counts as one."""
        sections = self._splitter.sections(text)
        total = len(sections) // 2
        for plain_text in sections[::2]:
            pieces = self._splitter.pieces(self._splitter.normalized(plain_text))
            total += sum(map(self._counts.__getitem__, pieces))
        return total


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` without adding special tokens.

    Null or empty text has zero tokens, and invalid UTF-8 counts as replacement characters. All rows
    are preserved, including duplicates, and an existing ``n_tokens`` column is overwritten. No
    shuffle is required, and only the driver needs access to the tokenizer file.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def init_worker() -> BatchFunction:
        counter = TokenCounter(Vocabulary(**vocab_broadcast.value))
        return lambda texts: (list(map(counter.count, texts.to_pylist())),)

    cached_init = cache_per_worker(docs.sparkSession, init_worker)
    return with_struct_fields(
        docs, apply_batch_udf(docs, cached_init, "n_tokens bigint", valid_utf8_text())
    )
