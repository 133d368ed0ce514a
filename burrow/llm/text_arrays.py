"""Whole batches of text as flat numpy arrays: bytes, words, and hashes of word windows.

An Arrow string column already holds its texts end to end in one buffer.  The functions here
find and hash all words of such a buffer with array operations, so no Python object is made
for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked through in slices of about so many bytes; a longer text is a slice alone.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier has an inverse modulo 2**64
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_set(values: bytes) -> np.ndarray:
    """A lookup table over the 256 byte values, true for the given ones."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(values, dtype=np.uint8)] = True
    return table


#: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = byte_set(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))
#: All but the blank and the control characters from tab to carriage return.
NON_BLANK_BYTES = ~byte_set(b" \t\n\x0b\x0c\r")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: index of the first text, bytes, and text offsets.

    Nulls count as empty texts.  ``lower`` turns the text to lower case first.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


class _Powers:
    """Powers of the multiplier and of its inverse, kept for the longest slice so far."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            steps = np.full(n, _ODD, dtype=np.uint64)
            steps[0] = 1
            cls.up = np.multiply.accumulate(steps)
            steps[1:] = _ODD_INVERSE
            cls.down = np.multiply.accumulate(steps)
        return cls.up, cls.down


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a slice: start and end of each, and the number of the first word of each text.

    A word is a longest run of bytes in ``table`` inside one text.
    """
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    inside = table[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from one running polynomial over the slice."""
    up, down = _Powers.of(len(data) + 1)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=running[1:])
    return mix((running[ends] - running[starts]) * down[starts])


def windows(hashes: np.ndarray, first_word: np.ndarray, size: int
            ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, and the number of the first one of each text.

    A text with fewer words has one window over all of them; a text without words has none.
    """
    counts = np.diff(first_word)
    n_windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first_window = np.concatenate([[0], np.cumsum(n_windows)])
    at = np.arange(first_window[-1]) + np.repeat(first_word[:-1] - first_window[:-1], n_windows)
    last = np.repeat(first_word[1:], n_windows)
    out = np.zeros(len(at), dtype=np.uint64)
    for step in range(size):
        pos = at + step
        there = pos < last
        part = hashes[np.minimum(pos, max(len(hashes) - 1, 0))] if len(hashes) else out
        out = out * _ODD + np.where(there, part, np.uint64(step + 1))
    return mix(out), first_window
