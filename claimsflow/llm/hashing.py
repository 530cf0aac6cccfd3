"""64-bit word hashes and Rabin-Karp rolling hashes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_BASE = 0x9E3779B97F4A7C13
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def hash_words(words: Sequence[bytes] | Sequence[str]) -> np.ndarray:
    """Return an unsigned 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_documents(ranks: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Return a signed hash per document, salted by rank to spread out exact duplicates."""
    return (ranks.view(np.uint64) * _BASE).view(np.int64) ^ digests


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the Rabin-Karp hash of each sliding window of ``width`` unsigned values, modulo 2**64.

    A window's hash is the polynomial ``v[0] * B**width + ... + v[-1] * B``. The computation is
    vectorised over all windows as a difference of two prefix sums.
    """
    size = len(values)
    if size < width:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * _powers(_INVERSE_BASE, size), out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:-width]) * _powers(_BASE, size + 1)[
        width:
    ]


def hash_rows(windows: np.ndarray) -> np.ndarray:
    """Return the Rabin-Karp hash of each row, consistent with ``rolling_hashes``."""
    hashes = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        hashes = (hashes + column) * _BASE
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
