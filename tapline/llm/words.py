"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Other letters keep their case.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Words above this many bytes are hashed one by one.
LONG_WORD = 256
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLY = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
#: Keeps the lowest 1 to 8 bytes of a 64-bit value.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> _SHIFT)) * _MULTIPLY
    x = (x ^ (x >> _SHIFT)) * _MULTIPLY
    return x ^ (x >> _SHIFT)


def text_chunks(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with their UTF-8 bytes: first row, row after the last, bytes, start of each text.

    A run holds up to ``most_bytes``, or one longer text; a null is an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most_bytes, side="right")) - 1)
        yield first, last, data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        first = last


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and length of each word, and the number of words before each text (and in all)."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[starts] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begin = np.flatnonzero(begins)
    return begin, np.flatnonzero(ends) + 1 - begin, np.searchsorted(begin, starts)


def word_hashes(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes at a time."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[: len(data)] = LOWER[data]
    eight = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = length.astype(np.uint64) * _ODD
    rest = np.flatnonzero(length <= LONG_WORD)
    at = 0
    while len(rest):
        part = eight[begin[rest] + at] & _KEEP[np.minimum(length[rest] - at, 8)]
        hashes[rest] = mix(hashes[rest] ^ part) + _ODD
        at += 8
        rest = rest[length[rest] > at]
    for i in np.flatnonzero(length > LONG_WORD):
        word = padded[begin[i] : begin[i] + length[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and where each text's shingles start.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    begin, length, first = word_spans(data, starts)
    words = word_hashes(data, begin, length)
    count = np.diff(first)
    owner = np.repeat(np.arange(len(count)), count)
    left = first[1:][owner] - np.arange(len(words))  # words from here to the text's end
    shingles = np.zeros(len(words), dtype=np.uint64)
    taken = np.zeros(len(words), dtype=bool)
    running = np.zeros(len(words), dtype=np.uint64)
    for n in range(1, size + 1):
        running[: len(words) - n + 1] = mix(running[: len(words) - n + 1] * _ODD + words[n - 1 :])
        here = left >= size if n == size else (count[owner] == n) & (left == n)
        shingles[here] = running[here] + np.uint64(n)
        taken |= here
    owner, shingles = owner[taken], shingles[taken]
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    owner, shingles = owner[new], shingles[new]
    return shingles, np.searchsorted(owner, np.arange(len(count) + 1))
