"""Find equal strings of fixed length by sorting suffixes of one text.

Suffixes are sorted by their first `length` bytes.  The first and last machine
words are compared directly.  Longer ties are settled by ranks that were
computed beforehand for a difference cover only: the positions whose residue
modulo 8 is in {0, 1, 2, 4}.  For any two positions some shift below 8 moves
both into the cover, so half of the positions need a rank.
"""

from __future__ import annotations

import numpy as np

PERIOD = 8
COVER = (0, 1, 2, 4)
SHIFT = np.array([[next(d for d in range(PERIOD) if {(a + d) % PERIOD, (b + d) % PERIOD} <= set(COVER))
                   for b in range(PERIOD)] for a in range(PERIOD)])


def machine_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number that sorts like them."""
    words = np.concatenate([text, np.zeros(PERIOD - 1, np.uint8)])
    for kind, step in ((np.uint16, 1), (np.uint32, 2), (np.uint64, 4)):
        words = words.astype(kind)
        words = words[:-step] << kind(8 * step) | words[step:]
    return words


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.uint64)


def cover_ranks(words: np.ndarray, size: int) -> np.ndarray:
    """For every cover position the rank of the `size` bytes from there (a
    multiple of 8), by doubling; other positions hold nothing of use."""
    n = len(words)
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(n) % PERIOD])
    out = np.zeros(n + size, np.uint64)
    out[at] = _ranks(words[at])
    done = PERIOD
    while done < size:
        step = min(done, size - done)
        out[at] = _ranks(out[at] << np.uint64(32) | out[at + step])
        done += step
    return out


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the given starts begin a string of `length` bytes (16 or more)
    that also begins at another given start."""
    again = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return again
    words = machine_words(text)
    size = (length - PERIOD) // PERIOD * PERIOD
    ends = (words[starts + length - 2 * PERIOD], words[starts + length - PERIOD], words[starts])
    order = np.lexsort(ends)
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([e[order[1:]] != e[order[:-1]] for e in ends])
    ranks = cover_ranks(words, size)
    group = np.cumsum(new) - 1
    while len(order):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        many = np.diff(np.append(first, len(group))) > 1
        group_size = np.diff(np.append(first, len(group)))
        keep = np.repeat(many, group_size)
        pivot = np.repeat(order[first], group_size)[keep]
        order, group = order[keep], group[keep]
        if not len(order):
            break
        a, b = starts[order], starts[pivot]
        shift = SHIFT[a % PERIOD, b % PERIOD]
        mine, theirs = ranks[a + shift], ranks[b + shift]
        equal = mine == theirs
        met = equal & (order != pivot)
        again[order[met]] = True
        again[pivot[met]] = True
        side = (2 * group + (mine > theirs))[~equal]
        order = order[~equal]
        by = np.argsort(side, kind="stable")
        order, side = order[by], side[by]
        group = np.cumsum(np.diff(side, prepend=side[:1]) > 0)
    return again
