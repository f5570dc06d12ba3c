"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidemark.llm import tables

STEP = np.uint64(0x9E3779B97F4A7C15)
#: Times STEP, this is 1 modulo 2 ** 64.
STEP_BACK = np.uint64(pow(int(STEP), -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, in order, and the n + 1 offsets that part the texts.

    Words are separated by ASCII white space; only the letters A to Z are lower-cased.
    """
    data, ends = tables.flat_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside & np.r_[True, ~inside[:-1]]
    starts = ends[:-1][ends[:-1] < len(data)]
    first[starts] |= inside[starts]
    starts = np.flatnonzero(first)
    last = inside & np.r_[first[1:] | ~inside[1:], True]
    stops = np.flatnonzero(last) + 1
    # A word's hash is a difference of prefix sums, scaled so that its place does not matter.
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(data), STEP, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[1:])]
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(data), STEP_BACK, np.uint64)])
    hashes = mixed((sums[stops] - sums[starts]) * back[starts])
    return hashes, np.searchsorted(starts, ends)


def shingle_hashes(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` words of each text, repeats included, and the offsets.

    A text of fewer words has its whole sequence as its only shingle; one without words has none.
    """
    hashes, ends = word_hashes(column)
    counts = np.diff(ends)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    offsets = np.r_[0, np.cumsum(sizes)]
    at = np.repeat(ends[:-1] - offsets[:-1], sizes) + np.arange(offsets[-1])
    short = np.repeat(counts < words, sizes)
    padded = np.r_[hashes, np.zeros(words, np.uint64)]
    total = np.zeros(len(at), np.uint64)
    left = np.repeat(ends[1:], sizes) - at
    for k in range(words):
        step = np.where(short & (left <= k), np.uint64(0), padded[at + k])
        total = total * STEP + step
    return mixed(total), offsets
