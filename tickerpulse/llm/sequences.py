"""Vectorised hashing of symbol sequences: words, k-grams and windows.

Documents of one batch are laid end to end in one numpy array, so the cost per symbol is
a few array operations whatever the number and length of the documents. A sequence
``s[0..n)`` has the polynomial hash ``sum(s[i] * B**i) mod 2**64``; with prefix sums any
stretch is hashed in constant time, and multiplying by a power of the inverse of ``B``
makes equal stretches hash alike wherever they stand. Symbols are first mapped to random
64-bit values. The hashes are the same in every process and on every machine.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: Space and the control characters from tab to carriage return.
WHITE_SPACE = (9, 10, 11, 12, 13, 32)
BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that every bit of the result depends on every bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial hash, one longer than ``values``."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def stretch_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each stretch ``starts[i]:ends[i]`` of the sequence behind ``prefix``."""
    return mix((prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts])


def window_hashes(prefix: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` symbols from each position on; needs ``length`` symbols at least."""
    n = len(prefix) - length
    return mix((prefix[length:] - prefix[:n]) * powers(INVERSE, len(prefix))[:n])


def join_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line feed, and where each text starts.

    The starts have one more entry, the length of the whole. Null is an empty text.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    starts = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    data = np.frombuffer(b"\n".join(parts) + b"\n" if parts else b"", dtype=np.uint8)
    return data, starts


def words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, split at space and ``\\t \\n \\v \\f \\r`` only.

    Returns a 64-bit hash per word, the bounds of each text's words (one more than texts),
    the byte where each word starts and ends, and the bytes.
    """
    data, starts = join_texts(texts)
    table = np.zeros(256, dtype=bool)
    table[list(WHITE_SPACE)] = True
    white = np.ones(len(data) + 1, dtype=bool)
    white[1:] = table[data]
    edges = np.flatnonzero(white[1:] != white[:-1])
    begin, end = edges[0::2], edges[1::2]
    hashes = stretch_hashes(prefix_hashes(BYTE_VALUES[data]), begin, end)
    return hashes, np.searchsorted(begin, starts), begin, end, data


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position on."""
    out, span = values, 1
    while span < width:
        step = min(span, width - span)
        out = np.minimum(out[:-step], out[step:])
        span += step
    return out


def chunks(texts: list[str | None], limit: int = 500_000):
    """Ranges ``(first, last)`` of texts of about ``limit`` characters in all, or one longer text."""
    first = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > first and size + n > limit:
            yield first, i
            first, size = i, 0
        size += n
    if texts:
        yield first, len(texts)
