"""Word shingles and their hashes."""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import xxhash

HASH_SEED = 42


def iter_shingles(words: list[bytes], length: int) -> Iterator[bytes]:
    """Iterate over the space-joined shingles of ``length`` consecutive words.

    Shorter input yields a single shingle, and empty input yields none.
    """
    shifted = (islice(words, offset, None) for offset in range(min(length, len(words))))
    return map(b" ".join, zip(*shifted, strict=False))


def hash_all(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value, bit-compatible with Spark's ``xxhash64``."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64
    )
