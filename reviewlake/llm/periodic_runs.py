"""Runs of words that repeat with a fixed period, such as a looping phrase.

A run is a stretch of words in which words `period` apart are equal and which no
neighbouring word extends.  Its first two periods start a maximal pair: the
suffixes at `start` and `start + period` share `length - period` words, differ in
the word before them and in the word after.  So runs are read off the maximal
pairs of each text, found bottom-up in its tree of LCP intervals: suffixes are
sorted, neighbours are merged from the longest common prefix down, and each merged
interval keeps its positions in order with the word to their left.  A pair counts
if its distance is a small enough part of its common prefix; nothing is extended.

Only suffixes whose first words occur again in the same text enter the tree, and
of the other positions only the nearest on either side can pair with one: between
them the text would repeat at a shorter distance.
"""

from __future__ import annotations

from bisect import bisect, insort
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import kernels

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _sorted_repeats(symbols: np.ndarray, prefix: int) -> np.ndarray:
    """Positions whose first symbols, at most `prefix`, occur again, in suffix order
    (symbols ordered by value)."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1]
    width = 1
    while 2 * width <= prefix:
        rank = np.unique(rank * (n + 1) + _ahead(rank, np.arange(n), width), return_inverse=True)[1]
        width *= 2
    order = np.argsort(rank, kind="stable")
    sizes = np.bincount(rank)
    tied = np.flatnonzero(sizes[rank[order]] > 1)
    rank = (np.cumsum(sizes) - sizes)[rank]
    repeats = tied
    while len(tied):
        at = order[tied]
        key = rank[at] * (n + 1) + _ahead(rank, at, width)
        by_key = np.argsort(key, kind="stable")
        order[tied], key = at[by_key], key[by_key]
        first = np.append(True, key[1:] != key[:-1])
        sizes = np.diff(np.append(np.flatnonzero(first), len(key)))
        rank[order[tied]] = np.repeat(tied[first], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        width *= 2
    return order[repeats]


def _ahead(rank: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Rank + 1 of what stands `width` further on, 0 beyond the end."""
    return np.where(at + width < len(rank), rank[np.minimum(at + width, len(rank) - 1)] + 1, 0)


def _common(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b."""
    size, n = np.zeros(len(a), np.int64), len(symbols)
    step = 1 << max(n - 1, 1).bit_length()
    while step:
        fits = np.flatnonzero(np.maximum(a, b) + size + step <= n)
        x, y = a[fits] + size[fits], b[fits] + size[fits]
        same = kernels.run_hashes(symbols, x, x + step) == kernels.run_hashes(symbols, y, y + step)
        size[fits[same]] += step
        step //= 2
    return size


def find_runs(symbols: np.ndarray, firsts: np.ndarray, min_repeats: int, min_words: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.  Texts lie one
    after another and share no symbol; `firsts` are their first positions."""
    if len(symbols) < min_words:
        return []
    need = max(min_words - min_words // min_repeats, min_repeats - 1)
    order = _sorted_repeats(symbols, need)
    shared = _common(symbols, order[:-1], order[1:])
    left = np.zeros(len(symbols), np.uint64)
    left[1:] = symbols[:-1]
    opening = np.zeros(len(symbols), bool)
    opening[firsts[firsts < len(symbols)]] = True
    group: dict[int, tuple[int, int, list[int]]] = {}
    found: dict[tuple[int, int], int] = {}
    merges = np.flatnonzero(shared >= need)
    merges = merges[np.argsort(-shared[merges], kind="stable")]
    for k, common in zip(merges.tolist(), shared[merges].tolist()):
        low, _, one = group.pop(k, None) or (k, k, [int(order[k])])
        _, high, other = group.pop(k + 1, None) or (k + 1, k + 1, [int(order[k + 1])])
        few, many = (one, other) if len(one) <= len(other) else (other, one)
        for i in few:
            at = bisect(many, i)
            for j in many[max(at - 1, 0) : at + 1]:
                start, period = min(i, j), abs(i - j)
                if (period * (min_repeats - 1) <= common and common + period >= min_words
                        and (opening[start] or left[start] != left[start + period])):
                    run = start, common + period
                    found[run] = min(period, found.get(run, period))
        if 8 * len(few) < len(many):
            for i in few:
                insort(many, i)
        else:
            many = sorted(many + few)
        group[low] = group[high] = low, high, many
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse_runs(documents: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """doc_id, runs (start, length and period in words, by start and period), the
    strongest run (most repeats; then the earliest, then the shortest period; null
    if none) and the collapsed text: the words left, joined by one space, when
    each run keeps only its first period.

    A run has at least `min_repeats` periods and `min_words` words.  Words are
    parted by ASCII white space.  A text without words, or a missing one, has no
    runs and an empty collapsed text; repeated rows are treated alike; other
    columns are ignored.  A text is held whole by one task.
    """
    def scan(batches):
        for batch in batches:
            data, bounds = kernels.text_buffer(batch.column(1))
            for row, piece, cuts in kernels.chunks(data, bounds):
                yield from collapse(batch.column(0)[row : row + len(cuts) - 1], piece, cuts)

    def collapse(ids, data, bounds):
        starts, ends, first = kernels.word_spans(data, bounds)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        symbols = kernels.mix(kernels.run_hashes(data, starts, ends) + text.astype(np.uint64) * np.uint64(kernels.BASES[1]))
        runs = [[] for _ in range(len(ids))]
        gone = np.zeros(len(symbols), bool)
        for start, length, period in find_runs(symbols, first[:-1], min_repeats, min_words):
            k = int(text[start])
            runs[k].append({"start": start - int(first[k]), "length": length, "period": period})
            gone[start + period : start + length] = True
        whole, out = data.tobytes(), []
        for k, own in enumerate(runs):
            words = whole[bounds[k] : bounds[k + 1]].split()
            if own:
                words = [words[i] for i in np.flatnonzero(~gone[first[k] : first[k + 1]])]
            out.append(b" ".join(words).decode())
        best = [max(own, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
                for own in runs]
        kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        yield pa.RecordBatch.from_arrays([ids, pa.array(runs, pa.list_(kind)), pa.array(best, kind), pa.array(out, pa.string())],
                                         ["doc_id", "runs", "strongest", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string")


def run_report(documents: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """One row per document: its number of runs, the strongest one with its
    exponent in thousandths, and checksums of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(documents, min_repeats, min_words).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
