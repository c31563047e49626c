"""Streaming BPE encoding and decoding, implemented as state machines with bounded buffers."""

import codecs
from array import array

import numpy as np
import pyarrow as pa

from tickbook.llm.merging import TOMBSTONE, BpeMerger
from tickbook.llm.pieces import PieceCache, PreTokenizer, combines_with_previous
from tickbook.llm.vocabulary import Vocabulary, byte_alphabet

CHUNK_CHARS = 1 << 14
# Maximum lookahead the split patterns need to determine a piece boundary, e.g. for "'ll".
SPLIT_LOOKAHEAD = 3
LONG_PIECE = 256


class StreamingEncoder:
    """Encodes text chunks into token ids, emitting each id as soon as it can no longer change.

    The output is independent of chunk boundaries. Between chunks the encoder buffers a possible
    special token prefix, one character with its combining marks, and one or two pending pieces.
    For a long piece, only the bytes within the lookahead are buffered.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._splitter = PreTokenizer(vocabulary)
        self._merger = BpeMerger(vocabulary)
        self.lookahead = self._merger.lookahead
        self._special_ids = vocabulary.special_ids
        self._packed_ids = PieceCache(lambda piece: self._closed(piece.encode()))
        self._unscanned = self._unnormalized = self._unsplit = ""
        self._open_piece = b""
        self._ready = array("i")

    @property
    def held(self) -> int:
        """The total number of buffered characters and bytes."""
        buffers = (self._unscanned, self._unnormalized, self._unsplit, self._open_piece)
        return sum(map(len, buffers))

    def feed(self, chunk: str, final: bool = False) -> array:
        """Consume a chunk and return the newly stable ids. ``final`` marks the end of the text."""
        *sections, tail = self._splitter.sections(self._unscanned + chunk)
        for plain_text, special_token in zip(
            sections[::2], sections[1::2], strict=True
        ):
            self._normalize(plain_text, final=True)
            self._ready.append(self._special_ids[special_token])
        boundary = (
            len(tail) if final else max(0, len(tail) - self._splitter.longest_special)
        )
        self._unscanned = tail[boundary:]
        self._normalize(tail[:boundary], final)
        ids, self._ready = self._ready, array("i")
        return ids

    def encode(self, text: str) -> array:
        """Encode a complete text in chunks."""
        ids = array("i")
        for start in range(0, len(text), CHUNK_CHARS):
            stop = start + CHUNK_CHARS
            ids += self.feed(text[start:stop], final=stop >= len(text))
        return ids

    def _normalize(self, text: str, final: bool) -> None:
        text = self._unnormalized + text
        boundary = len(text) if final else max(0, len(text) - 1)
        while 0 < boundary < len(text) and combines_with_previous(text[boundary]):
            boundary -= 1
        self._unnormalized = text[boundary:]
        self._split(self._splitter.normalized(text[:boundary]), final)

    def _split(self, text: str, final: bool) -> None:
        text = self._unsplit + text
        pieces = self._splitter.pieces(text)
        boundary = len(text)
        pending_piece = ""
        while pieces and not final:
            start = text.rindex(pieces[-1], 0, boundary)
            if start + len(pieces[-1]) + SPLIT_LOOKAHEAD <= len(text):
                break
            boundary, pending_piece = start, pieces.pop()
        if pieces and self._open_piece:
            self._ready.frombytes(
                self._closed(self._open_piece + pieces.pop(0).encode())
            )
            self._open_piece = b""
        self._ready.frombytes(b"".join(map(self._packed_ids.__getitem__, pieces)))
        if len(pending_piece) > LONG_PIECE:
            # The trailing characters are split again and start a piece of the same character class.
            self._advance(pending_piece[:-SPLIT_LOOKAHEAD].encode())
            boundary += len(pending_piece) - SPLIT_LOOKAHEAD
        self._unsplit = text[boundary:]

    def _advance(self, new_bytes: bytes) -> None:
        """Extend the current piece and emit the tokens that are stable given the lookahead."""
        data = self._open_piece + new_bytes
        stable_symbols = self._merger.settled(data)
        self._ready.extend(symbol for symbol in stable_symbols if symbol != TOMBSTONE)
        self._open_piece = data[len(stable_symbols) :]

    def _closed(self, data: bytes) -> bytes:
        """Encode the final bytes of a piece and return the packed token ids."""
        symbols = self._merger.symbols(data)
        self._merger.merge(symbols)
        return array(
            "i", [symbol for symbol in symbols if symbol != TOMBSTONE]
        ).tobytes()


class StreamingDecoder:
    """Decodes chunks of token ids into text, buffering any incomplete UTF-8 sequence.

    Following the tokenizer format, a file that specifies no decoder yields raw token strings
    separated by spaces. ``readable`` yields the decoded text instead, with a space for each
    end-of-word suffix. Invalid UTF-8 is replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False) -> None:
        self._spelled = not (readable or vocabulary.decodes_bytes)
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }

        def token_to_bytes(token: str) -> bytes:
            if self._spelled:
                return f" {token}".encode()
            if token in vocabulary.special_ids:
                return token.encode()
            stem = token.removesuffix(vocabulary.word_end) if readable else token
            return stem.translate(char_to_byte).encode("latin-1") + (
                b"" if stem == token else b" "
            )

        self._tokens = pa.array(
            map(token_to_bytes, vocabulary.spellings), pa.large_binary()
        )
        self._unfinished = b""
        self._started = False

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Consume ids and return the completed characters. ``final`` marks the end of the text."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._tokens))]
        data = (
            self._tokens.take(valid_ids).buffers()[2].to_pybytes()
            if len(valid_ids)
            else b""
        )
        if self._spelled and not self._started:
            data = data[1:]
        data = self._unfinished + data
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        self._started = not final and (self._started or len(valid_ids) > 0)
        return text

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of token ids in chunks."""
        starts = range(0, len(ids), CHUNK_CHARS)
        return "".join(
            self.feed(ids[s : s + CHUNK_CHARS], s == starts[-1]) for s in starts
        )
