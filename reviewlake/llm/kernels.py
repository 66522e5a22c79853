"""Vectorised text helpers that run inside tasks on Arrow batches.

A text column arrives as one byte buffer plus offsets.  The helpers find the
words of many texts at once and give hashes of runs of words or bytes by
differences of running sums, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _separators(codes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


BLANKS = _separators([0x20, *range(0x09, 0x0E)])


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        out = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            out.append(np.multiply.accumulate(p))
        have = _POWERS[base] = tuple(out)
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (each value keeps an own image)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Hash of values[start:end] for every pair of bounds."""
    p, inverse = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.add(values, np.uint64(1), out=sums[1:])
    sums[1:] *= p[: len(values)]
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(data: np.ndarray, bounds: np.ndarray, size: int = CHUNK_BYTES):
    """Cut a batch between texts into pieces of about `size` bytes: yields
    (first row, bytes, bounds).  A longer text is a piece of its own."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray,
               separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its
    first word (one more entry closes the last text)."""
    word = ~separators[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    cut = bounds[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    first[cut] = word[cut]
    last[cut - 1] = word[cut - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def window_starts(first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of `width` words inside one text: index of its first word,
    and of its text."""
    n = np.maximum(np.diff(first_word) - width + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    return first_word[:-1][text] + np.arange(len(text)) - (np.cumsum(n) - n)[text], text


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of the positions inside any of the half-open ranges."""
    edge = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(edge[:size]) > 0


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in every run of `width` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def int_lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """An array column whose rows begin at `firsts` in `values`."""
    offsets = np.append(firsts, len(values)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.asarray(values, np.int32)))


def spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indices of the runs that begin at `firsts` and have `counts` entries."""
    before = np.cumsum(counts) - counts
    return np.repeat(firsts - before, counts) + np.arange(int(counts.sum()))
