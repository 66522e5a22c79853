"""Remove word windows that an earlier document already has.

A window is `width` consecutive words.  Most windows of a corpus are unique,
so a count-min sketch of all windows comes first (`sketch`): it overestimates
counts, never underestimates them, and only windows that it estimates as
repeated reach the exact second pass.  There, neighbouring windows with the
same smallest hash of a few words travel as one run, so equal windows meet in
one bucket, where the smallest doc_id of every window is found.  A run that
several documents of a batch share is sent once, for its smallest doc_id; the
others already know that they repeat it.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reviewlake.llm import kernels as K
from reviewlake.llm import sketch
from reviewlake.llm.marks import keyed_texts, with_ranges

GRAM = 5
GROUP_WINDOWS = 1 << 20
FOUND = ("_bucket long, hashes binary, size int, _id long, _text_key long, starts array<int>, sizes array<int>")
RANGES = "_id long, _text_key long, starts array<int>, sizes array<int>"


def _windows(column: pa.Array, width: int):
    """Per piece of a text column: first row, window hashes, text of each
    window, first word of each text, first word of each window, word hashes."""
    for row, data, bounds in K.chunks(*K.text_buffer(column)):
        starts, ends, first = K.word_spans(data, bounds)
        words = K.run_hashes(data, starts, ends)
        at, text = K.window_starts(first, width)
        yield row, K.run_hashes(words, at, at + width, K.BASES[1]), text, first, at, words


def _runs(h, text, at, words, width):
    """Cut windows into runs of neighbours that share their smallest hash of
    `GRAM` words: bucket, first window and number of windows of each run."""
    gram = min(GRAM, width)
    begin = np.arange(max(len(words) - gram + 1, 0))
    bucket = K.smallest(K.run_hashes(words, begin, begin + gram, K.BASES[2]), width - gram + 1)[at]
    new = np.ones(len(h), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return K.mix(bucket[first]), first, np.diff(np.append(first, len(h)))


def repeated_windows(spark: SparkSession, texts: DataFrame, width: int, cell_bits: int) -> DataFrame:
    """Ranges of words whose window also starts in a document with a smaller id."""
    def hashes(batch):
        for _, h, *_ in _windows(batch.column(0), width):
            yield h

    packed = sketch.repeated(spark, texts.select("text"), hashes, cell_bits)

    def candidates(batches):
        bits = sketch.unpack_bits(packed)
        for batch in batches:
            ids, keys = (batch.column(k).to_numpy() for k in (1, 2))
            for row, h, text, begins, at, words in _windows(batch.column(0), width):
                keep = sketch.flagged(h, bits, cell_bits)
                h, text, at = h[keep], text[keep], at[keep]
                if not len(h):
                    continue
                bucket, first, size = _runs(h, text, at, words, width)
                start, text = at[first], text[first]
                content = K.run_hashes(words, start, start + size - 1 + width)
                start, text = start - begins[text], text + row
                order = np.lexsort((start, text, ids[text], content, bucket))
                new = np.ones(len(order), bool)
                new[1:] = (bucket[order[1:]] != bucket[order[:-1]]) | (content[order[1:]] != content[order[:-1]])
                head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
                later = ids[text[order]] > ids[text[head]]

                own = order[~later]
                new = new[~later]
                new[1:] |= text[own[1:]] != text[own[:-1]]
                lead = own[new]
                raw = h.tobytes()
                places = K.int_lists(start[own], np.flatnonzero(new))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[lead].view(np.int64)),
                     pa.array([raw[8 * a : 8 * (a + n)] for a, n in zip(first[lead].tolist(), size[lead].tolist())], pa.binary()),
                     pa.array(size[lead].astype(np.int32)), pa.array(ids[text[lead]]), pa.array(keys[text[lead]]), places,
                     pa.nulls(len(lead), pa.list_(pa.int32()))], NAMES).take(pa.array(np.argsort(text[lead], kind="stable")))
                known = np.sort(order[later])
                if len(known):
                    t = text[known]
                    group = np.flatnonzero(np.diff(t, prepend=-1))
                    u = t[group]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(K.mix(keys[u].view(np.uint64)).view(np.int64)), pa.nulls(len(u), pa.binary()),
                         pa.array(np.zeros(len(u), np.int32)), pa.array(ids[u]), pa.array(keys[u]),
                         K.int_lists(start[known], group), K.int_lists(size[known] - 1 + width, group)], NAMES)

    def compare(batches):
        held, size = [], 0
        for batch in batches:
            done = batch.column(6).is_valid()
            yield batch.filter(done).select(["_id", "_text_key", "starts", "sizes"])
            batch = batch.filter(pa.compute.invert(done))
            if not batch.num_rows:
                continue
            held.append(batch)
            size += pa.compute.sum(batch.column(2)).as_py()
            if size >= GROUP_WINDOWS:
                table = pa.Table.from_batches(held).combine_chunks()
                bucket = table.column(0).to_numpy()
                cut = int(np.searchsorted(bucket, bucket[-1]))
                if cut:
                    yield from _compared(table.slice(0, cut), width)
                    held = table.slice(cut).to_batches()
                    size = sum(pa.compute.sum(b.column(2)).as_py() for b in held)
        if held:
            yield from _compared(pa.Table.from_batches(held), width)

    sent = texts.select("text", "_id", "_text_key").mapInArrow(candidates, FOUND)
    return sent.repartition("_bucket").sortWithinPartitions("_bucket").mapInArrow(compare, RANGES)


NAMES = ["_bucket", "hashes", "size", "_id", "_text_key", "starts", "sizes"]


def _compared(table: pa.Table, width: int):
    """Ranges of the windows of some whole buckets that a smaller id has too."""
    table = table.combine_chunks()
    ids, keys, size = (table.column(k).to_numpy() for k in ("_id", "_text_key", "size"))
    h = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
    row = np.repeat(np.arange(len(size)), size)
    bucket = table.column("_bucket").to_numpy()[row]
    order = np.lexsort((ids[row], h, bucket))
    new = np.ones(len(order), bool)
    new[1:] = (h[order[1:]] != h[order[:-1]]) | (bucket[order[1:]] != bucket[order[:-1]])
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    gone = np.zeros(len(order), bool)
    gone[order] = ids[row[order]] > ids[row[head]]

    at = np.flatnonzero(gone)
    if not len(at):
        return
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (row[at[1:]] != row[at[:-1]])
    first = at[new]
    length = np.diff(np.append(np.flatnonzero(new), len(at))) - 1 + width
    owner = row[first]
    offset = first - (np.cumsum(size) - size)[owner]
    starts = table.column("starts").combine_chunks()
    bounds = starts.offsets.to_numpy()
    places = np.diff(bounds)[owner]
    start = starts.values.to_numpy()[K.spread(bounds[:-1][owner], places)] + np.repeat(offset, places)
    each = np.cumsum(places) - places
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[owner]), pa.array(keys[owner]), K.int_lists(start, each),
         K.int_lists(np.repeat(length, places), each)], ["_id", "_text_key", "starts", "sizes"])


def remove_repeated_windows(spark: SparkSession, documents: DataFrame, width: int = 13,
                            cell_bits: int = sketch.CELL_BITS, with_text: bool = True) -> DataFrame:
    """Every document without the words covered by a repeated window.

    Returns doc_id, n_words, n_removed, kept_sha256 (SHA-256 of the remaining
    words joined by single spaces) and, unless `with_text` is false, that text
    as kept_text.  Words are runs of
    characters other than ASCII white space; a missing or empty text has none.
    Repeated rows of one doc_id do not remove each other's words, and a missing
    doc_id counts as the largest.  Other columns are ignored.
    """
    texts = keyed_texts(documents)
    joined = with_ranges(texts, repeated_windows(spark, texts, width, cell_bits))

    def keep(batches):
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, starts, sizes in zip(*(batch.column(k) for k in (1, 2, 3))):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if starts.is_valid and len(starts):
                    s = starts.values.to_numpy()
                    gone = K.covered(len(words), s, s + sizes.values.to_numpy())
                    words = list(compress(words, ~gone))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            out = {"doc_id": batch.column(0), "n_words": pa.array(n_words, pa.int64()),
                   "n_removed": pa.array(n_removed, pa.int64()),
                   "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())}
            if with_text:
                out["kept_text"] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict(out)

    return joined.select("doc_id", "text", "starts", "sizes").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text)
