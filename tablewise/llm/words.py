"""Hashes of words and word shingles, computed for whole Arrow columns at once.

A word is a run of ASCII letters, digits and non-ASCII characters.  Letters are
compared without case (A-Z and the Latin-1 capitals).  Every function works on
bounded slices of a column, so memory follows the longest single text and not
the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """The first n powers of an odd number and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, SLICE_BYTES + 1)), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = _ODD, _ODD_INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[:, :n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``; no text is cut.

    A row counts as 64 bytes at least, so that a run has a bounded number of rows too.
    """
    sizes = pc.binary_length(batch[column].cast(pa.large_binary())).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(np.maximum(sizes, 64)) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def folded(data: np.ndarray, latin: bool = True) -> np.ndarray:
    """UTF-8 bytes with A-Z, and with ``latin`` also the Latin-1 capitals, in lower case."""
    low = _LOWER[data]
    if latin and len(data):
        low[np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1] += 32
    return low


def word_hashes(data: np.ndarray, at: np.ndarray, word_byte: np.ndarray = _WORD_BYTE, fold_latin: bool = True, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of the first word of each text.

    Words ``first[i]`` to ``first[i + 1]`` belong to text i; no word crosses texts.  Without
    ``fold``, upper and lower case differ.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    low = folded(data, fold_latin) if fold else data
    inside = word_byte[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    power, inverse = _power_table(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[low] * power[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), np.searchsorted(starts, at)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words, and the number of each text's first shingle.

    A text with fewer words, but at least one, has one shingle: all its words.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.uint64), np.zeros_like(first)
    lengths = np.diff(first)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    at = np.concatenate([[0], np.cumsum(counts)])
    start = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], counts)
    room = np.repeat(first[1:], counts) - start
    out = np.zeros(at[-1], np.uint64)
    short = room < size
    for k in range(size):
        word = words[np.minimum(start + k, n - 1)]
        if k and short.any():
            word = np.where(room > k, word, np.uint64(0))
        out = out * _ODD + word
    return mix(out), at
