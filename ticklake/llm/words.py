"""Words, hashes and shingles of a whole Arrow batch of texts at once.

Texts are handled as the concatenated UTF-8 bytes of an Arrow string column, so
splitting and hashing are a few numpy passes over bytes instead of a Python
loop over words. All delimiters are ASCII, so no character is ever split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled in one numpy pass; bounds the memory of a task, not a text's length.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z

#: Words are runs without the ASCII white space 0x20 and 0x09 to 0x0D.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Words are runs of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        have = _powers[base] = np.multiply.accumulate(table)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's bounds in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
                         else pa.large_string())
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_large_binary(column.type) else "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of runs of whole texts of about ``limit`` bytes."""
    data, bounds = text_buffer(column)
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


@dataclass
class Words:
    """Words of several texts: byte spans, and per text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray, fold: bool = True) -> Words:
    """Words (maximal runs of ``letters``) of each text with 64-bit hashes; ``fold`` ignores the case of A-Z."""
    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    values = _LETTERS if fold else mix(_LETTERS + np.arange(256, dtype=np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])
    return Words(starts, ends, np.searchsorted(starts, bounds), hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, in order, with per text their range and each one's first word.

    A text of fewer words, but not none, has its whole sequence as its only shingle.
    """
    n = len(words.hashes)
    sums, counts = np.zeros(n, np.uint64), words.counts
    for k in range(size):
        sums[:n - k] += mix(words.hashes[k:] + np.uint64(k + 1)) if n > k else 0
    last = np.repeat(words.bounds[1:], counts)
    valid = np.arange(n) + size <= last
    for length in range(1, size):  # texts of fewer words: one shingle at their first word
        short = words.bounds[:-1][counts == length]
        if len(short):
            total = np.full(len(short), length, np.uint64)
            for k in range(length):
                total += mix(words.hashes[short + k] + np.uint64(k + 1))
            sums[short], valid[short] = total, True
    ranks = np.concatenate([[0], np.cumsum(valid)])
    return mix(sums[valid]), ranks[words.bounds], np.flatnonzero(valid)
