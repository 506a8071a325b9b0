"""Vectorised access to the texts of an Arrow batch: bytes, words, hashes of word runs.

Texts are handled as the UTF-8 bytes Arrow already holds, a fraction of a megabyte at a time,
so no Python string is made per document and memory does not depend on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

#: True for the bytes that end a word: space and the controls from tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.Generator(np.random.PCG64(20240501))
_BYTE_CODES = _rng.integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
#: Odd bases of the rolling hashes; odd numbers have an inverse modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class Texts(NamedTuple):
    """Consecutive rows of an array: text i is data[offsets[i]:offsets[i + 1]]."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 20) -> Iterator[Texts]:
    """The texts of a string array in slices of about max_bytes; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    if n == 0:
        return
    _, where, held = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64, count=n + 1 + texts.offset)[texts.offset :]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        to = min(to, n, at + max_rows)
        yield Texts(at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most so many, to bound what a task holds at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more at the end)."""
    space = IS_SPACE[data]
    first = ~space
    last = first.copy()
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    before = np.empty(len(data), dtype=bool)
    after = np.empty(len(data), dtype=bool)
    if len(data):
        before[0], before[1:] = True, space[:-1]
        after[-1], after[:-1] = True, space[1:]
        before[inner] = True
        after[inner - 1] = True
    starts = np.flatnonzero(first & before)
    ends = np.flatnonzero(last & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _POWERS[base] = known
    return known[:n]


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """A 64-bit hash of each run codes[start:end], equal for equal runs wherever they stand."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(base, len(codes)), out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    return mix((sums[ends] - sums[starts]) * _powers(inverse, len(codes) + 1)[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with lower, A-Z count as a-z."""
    return run_hashes((_LOWER_CODES if lower else _BYTE_CODES)[data], starts, ends)


def gram_counts(codes: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Counts of hashed n-grams, a row of 2**bits columns per text; no n-gram crosses texts."""
    rows = len(offsets) - 1
    counts = np.zeros(rows << bits, dtype=np.int64)
    text_of = np.repeat(np.arange(rows, dtype=np.int64) << bits, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(codes))
    hashed = np.zeros(len(codes), dtype=np.uint32)
    codes = codes.astype(np.uint32)
    for n in range(1, max(sizes) + 1):
        m = len(codes) - n + 1
        if m <= 0:
            break
        hashed[:m] = (hashed[:m] ^ codes[n - 1 :]) * np.uint32(0x9E3779B1)
        hashed[:m] ^= hashed[:m] >> np.uint32(15)
        if n in sizes:
            whole = left[:m] >= n
            place = ((hashed[:m] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits))[whole]
            counts += np.bincount(text_of[:m][whole] + place, minlength=len(counts))
    return counts.reshape(rows, 1 << bits).astype(np.float32)
