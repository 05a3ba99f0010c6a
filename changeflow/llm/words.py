"""Words of whole text columns as numpy arrays: where they are and what they hash to.

A text's UTF-8 bytes are used as they lie in the Arrow column.  The hash of a span comes
from running sums of ``code[byte] * base**position``, so the hashes of all words, lines
or word beginnings of a slice take a few passes over its bytes.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
FIRST, SECOND, THIRD = (np.uint64(x) for x in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))


def byte_set(members) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: White space that separates words: tab to carriage return, and space.
SPACES = byte_set([*range(9, 14), 32])
NEWLINE = byte_set([10])
#: Everything but ASCII letters, digits and the bytes of other characters.
NOT_ALPHANUMERIC = byte_set(b for b in range(128) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_CODES = EXACT_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(BASE), run(BASE_INVERSE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
    """Starts and ends of the runs of non-separators, which never cross texts, and for each
    text the number of runs before it."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class Hashes:
    """Hashes of byte spans; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = EXACT_CODES):
        size = 1 << max(12, int(len(data)).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + lengths)


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of marks between successive offsets."""
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return np.diff(sums[offsets])


def triples(words: np.ndarray) -> np.ndarray:
    """Hash of every three successive words."""
    return mix(words[:-2] * FIRST + words[1:-1] * SECOND + words[2:] * THIRD) if len(words) > 2 else words[:0]


def grams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` successive words; of all of them if they are fewer."""
    width = min(width, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * np.uint64(pow(BASE, i + 1, 1 << 64))
    return mix(total)
