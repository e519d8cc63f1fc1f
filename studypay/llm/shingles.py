"""Sets of five-word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bytes that separate words.
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.Generator(np.random.PCG64(5))
#: A random number for each byte; A-Z share those of a-z.
BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
BYTE[65:91] = BYTE[97:123]
_P = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, ``2**bits`` of each."""
    out = []
    for base in (_P, pow(_P, -1, 2**64)):
        p = np.ones(1, np.uint64)
        for i in range(bits):
            p = np.concatenate([p, p * np.uint64(pow(base, 1 << i, 2**64))])
        out.append(p)
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last ends); null is empty."""
    held = texts.fill_null("").cast(pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
    starts = np.frombuffer(held.buffers()[1], np.int64)[held.offset : held.offset + len(held) + 1]
    data = np.frombuffer(held.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and where each text's words start in that list."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = ~BLANK[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    before = np.concatenate([[False], inside[:-1]])
    begin = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate([inside[1:], [False]])
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    power, inverse = powers(max(16, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE[data] * power[: len(data)], out=total[1:])
    words = (total[end] - total[begin]) * inverse[begin]
    return mix(words + (end - begin).astype(np.uint64)), np.searchsorted(begin, starts)


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words has its whole sequence as one shingle, and
    one without words has none.
    """
    words, starts = word_hashes(*text_bytes(texts))
    n = len(words)
    rolled = np.zeros(max(0, n - WORDS + 1), np.uint64)
    for i in range(WORDS):
        rolled = rolled * _STEP + words[i : i + len(rolled)]
    rolled = mix(rolled)
    for first, last in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if last - first >= WORDS:
            yield np.unique(rolled[first : last - WORDS + 1])
        elif last > first:
            short = np.uint64(last - first)
            for w in words[first:last]:
                short = np.uint64((int(short) * int(_STEP) + int(w)) % 2**64)
            yield mix(np.array([short]))
        else:
            yield np.zeros(0, np.uint64)
