"""Vectorised access to the UTF-8 bytes of text columns inside Arrow batches.

A batch's texts lie back to back in one buffer, so byte classes, word
boundaries and hashes of all its documents are computed with whole-array
numpy operations and no Python object per word.

Strings are hashed by sums of ``value(byte) * BASE**position`` modulo 2**64,
which gives the hash of any substring from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
BATCH = 4 << 20
PIECE = 1 << 20  # bytes hashed at once: keeps the temporary arrays in cache

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z hash as a-z


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(BASE, PIECE + 1), powers(INVERSE, PIECE + 1)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if n <= len(_UP):
        return _UP, _DOWN
    return powers(BASE, n), powers(INVERSE, n)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets of each text); a null text has no bytes."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def small_batches(batches: Iterator[pa.RecordBatch], size: int = BATCH) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of text (in the second column) each.

    Arrays over words and shingles take many times the memory of the text.
    A single text is never split.
    """
    for batch in batches:
        ends = text_buffer(batch.column(1))[1]
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def _pieces(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer into pieces of about PIECE bytes, never inside a word."""
    start, n = 0, len(data)
    while start < n:
        end, step = min(start + PIECE, n), PIECE
        while end < n:
            document = offsets[np.searchsorted(offsets, end, "right") - 1]
            if document > start:
                end = int(document)
                break
            gaps = np.flatnonzero(separator[data[end - step : end]])
            if len(gaps):
                end += int(gaps[-1]) + 1 - step
                break
            step = min(PIECE, n - end)
            end += step
        yield start, end
        start = end


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SEPARATOR
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words and, per text, the offsets of its words.

    A word is a maximal run of bytes outside ``separator`` (ASCII white space
    unless told otherwise); A-Z count as a-z.  Words never cross texts.
    """
    starts_of_texts = np.zeros(len(data) + 1, bool)
    starts_of_texts[offsets] = True
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _pieces(data, offsets, separator):
        part = data[lo:hi]
        inside = np.concatenate(([False], ~separator[part], [False]))
        fresh = starts_of_texts[lo : hi + 1]
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
        up, down = power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(FOLDED_VALUES[part] * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        places.append(starts + lo)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and, per text, their offsets.

    A text with fewer words has its whole sequence as its only shingle; a
    text without words has none.  Repeated shingles are kept.
    """
    multiplier = np.uint64(0xC2B2AE3D27D4EB4F)
    n = len(words)
    rolled = np.zeros(max(0, n - size + 1), np.uint64)
    for i in range(size):
        rolled = rolled * multiplier + words[i : i + len(rolled)]
    rolled = mix(rolled)
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, counts > 0)
    out_bounds = np.concatenate(([0], np.cumsum(made)))
    owner_start = np.repeat(bounds[:-1] - out_bounds[:-1], made)
    source = np.arange(out_bounds[-1]) + owner_start
    short = np.flatnonzero((counts > 0) & (counts < size))
    out = rolled[np.minimum(source, max(0, len(rolled) - 1))] if len(rolled) else np.zeros(len(source), np.uint64)
    for i in short:
        value = np.uint64(counts[i])
        with np.errstate(over="ignore"):
            for word in words[bounds[i] : bounds[i + 1]]:
                value = value * multiplier + word
        out[out_bounds[i]] = mix(np.array([value], np.uint64))[0]
    return out, out_bounds


class MinHasher:
    """A family of hash functions and the smallest value of each over sets of shingles."""

    AT_ONCE = 1 << 16  # shingles hashed at once; keeps the temporary arrays in cache

    def __init__(self, hashes: int):
        self.salts = mix(np.arange(1, hashes + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        self.factors = mix(self.salts + np.uint64(1)) | np.uint64(1)

    def minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row per hash function, one column per run of shingles.

        Runs begin at ``starts`` (strictly rising) and end where the next begins.
        """
        out = np.empty((len(self.salts), len(starts)), np.uint64)
        ends = np.append(starts[1:], len(shingles))
        first = 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + self.AT_ONCE, "right")))
            part = shingles[starts[first] : ends[last - 1]]
            places = starts[first:last] - starts[first]
            for k, (salt, factor) in enumerate(zip(self.salts, self.factors)):
                out[k, first:last] = np.minimum.reduceat((part ^ salt) * factor, places)
            first = last
        return out
