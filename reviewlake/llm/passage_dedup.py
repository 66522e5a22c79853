"""Remove every passage of `length` bytes that the corpus holds more than once.

The suffixes of all texts are sorted bucket by bucket, never as a whole.  The
bucket of a suffix is the smallest hash among the short byte strings inside
its first `length` bytes, so equal passages always meet in one bucket, and
neighbouring suffixes mostly share a bucket and travel as one piece of text.
A count-min sketch of the buckets keeps pieces at home that are alone in
theirs.  Equal pieces are counted before they are sent and again on arrival;
the suffixes of what is left are sorted with difference-cover ranks
(`suffix_sort`), a bounded stretch of buckets at a time.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reviewlake.llm import kernels as K
from reviewlake.llm import sketch
from reviewlake.llm.marks import keyed_texts, with_ranges
from reviewlake.llm.suffix_sort import repeated_starts

GRAM = 24
BUCKET_BYTES = 2 << 20
PIECE = "bucket long, piece binary, _id long, _text_key long, at int, open boolean, starts array<int>, sizes array<int>"
RANGES = "_id long, _text_key long, starts array<int>, sizes array<int>"


def _pieces(column: pa.Array, length: int):
    """Per stretch of a text column: first row, bytes, bounds, and for each run
    of neighbouring suffixes in one bucket the bucket, start, number and text."""
    gram = min(GRAM, length // 2)
    for row, data, bounds in K.chunks(*K.text_buffer(column)):
        if len(data) < length:
            continue
        at = np.arange(len(data) - gram + 1)
        grams = K.run_hashes(data, at, at + gram)
        low = K.smallest(grams, length - gram + 1)
        ends = np.maximum(bounds[1:] - length + 1, bounds[:-1])
        inside = K.covered(len(low), np.minimum(bounds[:-1], len(low)), np.minimum(ends, len(low)))
        new = inside.copy()
        new[1:] &= (low[1:] != low[:-1]) | (grams[: len(low) - 1] == low[:-1]) | ~inside[:-1]
        first_of_text = bounds[:-1][(ends > bounds[:-1])]
        new[first_of_text] = True
        start = np.flatnonzero(new)
        stop = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
        yield row, data, K.mix(low[start]), start, stop - start, np.searchsorted(bounds, start, "right") - 1, bounds


def _merged(text: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Join touching ranges of one text; all arrays sorted by text and start."""
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return text[first], start[first], np.maximum.reduceat(end, first) if len(first) else end


def repeated_passages(spark: SparkSession, texts: DataFrame, length: int, cell_bits: int) -> DataFrame:
    """Ranges of bytes covered by strings of `length` bytes that start twice."""
    def buckets(batch):
        for _, _, bucket, *_ in _pieces(batch.column(0), length):
            yield bucket

    packed = sketch.repeated(spark, texts.select("text"), buckets, cell_bits)

    def send(batches):
        bits = sketch.unpack_bits(packed)
        for batch in batches:
            ids, keys = (batch.column(k).to_numpy() for k in (1, 2))
            for row, data, bucket, start, n, text, bounds in _pieces(batch.column(0), length):
                keep = sketch.flagged(bucket, bits, cell_bits)
                bucket, start, n, text = bucket[keep], start[keep], n[keep], text[keep]
                if not len(bucket):
                    continue
                end = start + n - 1 + length
                content = K.run_hashes(data, start, end, K.BASES[1]), K.run_hashes(data, start, end, K.BASES[2])
                order = np.lexsort((*content, n, bucket))
                new = np.ones(len(order), bool)
                for x in (*content, n, bucket):
                    new[1:] &= x[order[1:]] == x[order[:-1]]
                new[1:] = ~new[1:]
                copies = np.diff(np.append(np.flatnonzero(new), len(order)))
                known = np.zeros(len(order), bool)
                known[order] = np.repeat(copies > 1, copies)

                one = order[new]
                raw = data.tobytes()
                t = text[one] + row
                yield _batch(bucket[one].view(np.int64), [raw[a:b] for a, b in zip(start[one], end[one])], ids[t], keys[t],
                             start[one] - bounds[text[one]], ~known[one], None, None)
                t, a, b = _merged(text[known], start[known], end[known])
                if len(t):
                    first = np.flatnonzero(np.diff(t, prepend=-1))
                    u = t[first] + row
                    yield _batch(K.mix(keys[u].view(np.uint64)).view(np.int64), None, ids[u], keys[u], np.zeros(len(u)),
                                 np.zeros(len(u), bool), K.int_lists(a - bounds[t], first), K.int_lists(b - a, first))

    def sort(batches):
        held, size = [], 0
        for batch in batches:
            done = batch.filter(pa.compute.is_valid(batch.column(6)))
            if done.num_rows:
                yield done.select(["_id", "_text_key", "starts", "sizes"])
            batch = batch.filter(pa.compute.is_null(batch.column(6)))
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.column(1).nbytes
            if size >= BUCKET_BYTES:
                table = pa.Table.from_batches(held).combine_chunks()
                bucket = table.column(0).to_numpy()
                cut = int(np.searchsorted(bucket, bucket[-1]))
                if cut:
                    yield from _sorted(table.slice(0, cut), length)
                held = table.slice(cut).to_batches()
                size = sum(b.column(1).nbytes for b in held) if cut else size
        if held:
            yield from _sorted(pa.Table.from_batches(held), length)

    sent = texts.select("text", "_id", "_text_key").mapInArrow(send, PIECE)
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(sort, RANGES)


def _batch(bucket, pieces, ids, keys, at, open_, starts, sizes) -> pa.RecordBatch:
    n = len(ids)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket), pa.array(pieces, pa.binary()) if pieces else pa.nulls(n, pa.binary()), pa.array(ids),
         pa.array(keys), pa.array(at.astype(np.int32)), pa.array(open_),
         pa.nulls(n, pa.list_(pa.int32())) if starts is None else starts,
         pa.nulls(n, pa.list_(pa.int32())) if sizes is None else sizes],
        ["bucket", "piece", "_id", "_text_key", "at", "open", "starts", "sizes"])


def _sorted(table: pa.Table, length: int):
    """Ranges for the open pieces of some whole buckets."""
    bucket = table.column("bucket").to_numpy()
    pieces = table.column("piece").combine_chunks()
    data, bounds = K.text_buffer(pieces.cast(pa.large_binary()).view(pa.large_string()))
    own, at = table.column("open").to_numpy(), table.column("at").to_numpy()
    content = K.run_hashes(data, bounds[:-1], bounds[1:], K.BASES[1]), K.run_hashes(data, bounds[:-1], bounds[1:], K.BASES[2])
    order = np.lexsort((*content, bucket))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([x[order[1:]] != x[order[:-1]] for x in (*content, bucket)])
    firsts = np.flatnonzero(new)
    copies = np.diff(np.append(firsts, len(order)))
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(new) - 1
    again = np.repeat(copies > 1, copies)
    whole = np.zeros(len(order), bool)
    whole[order] = again

    distinct = order[firsts]
    shared = np.ones(len(distinct), bool)
    b = bucket[distinct]
    shared[1:] = b[1:] == b[:-1]
    shared[:-1] |= b[1:] == b[:-1]
    if len(b):
        shared[0] = len(b) > 1 and b[0] == b[1]
    compare = distinct[shared]
    sizes = np.diff(bounds)
    offset = np.cumsum(sizes[compare]) - sizes[compare]
    take = np.repeat(bounds[compare] - offset, sizes[compare]) + np.arange(sizes[compare].sum())
    n = sizes[compare] - length + 1
    piece = np.repeat(np.arange(len(compare)), n)
    inner = np.arange(len(piece)) - (np.cumsum(n) - n)[piece]
    hit = repeated_starts(data[take], offset[piece] + inner, length)

    piece, inner = piece[hit], inner[hit]
    new = np.ones(len(piece), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (inner[1:] != inner[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(piece)) - 1 if len(first) else first
    row = compare[piece[first]]
    alone = own[row] & ~whole[row]
    row, start, size = row[alone], inner[first][alone], (inner[last] - inner[first])[alone] + length
    full = np.flatnonzero(own & whole)
    row = np.concatenate([row, full])
    start = np.concatenate([start, np.zeros(len(full), np.int64)]) + at[row]
    size = np.concatenate([size, sizes[full]])
    if len(row):
        each = np.arange(len(row))
        yield pa.RecordBatch.from_arrays(
            [pa.array(table.column("_id").to_numpy()[row]), pa.array(table.column("_text_key").to_numpy()[row]),
             K.int_lists(start, each), K.int_lists(size, each)], ["_id", "_text_key", "starts", "sizes"])


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, length: int = 200,
                             cell_bits: int = sketch.CELL_BITS, with_text: bool = True) -> DataFrame:
    """Every document without the bytes covered by a repeated passage.

    A passage is any `length` bytes (16 or more) of one document's UTF-8 text.
    Every place where it occurs is removed, the first one too.  Returns doc_id,
    n_bytes, n_removed, n_spans (unbroken stretches removed), kept_sha256 and,
    unless `with_text` is false, the remaining bytes as `kept`.  A missing or
    empty text has no bytes; rows that repeat a doc_id count as documents of
    their own; other columns are ignored.
    """
    texts = keyed_texts(documents)
    joined = with_ranges(texts, repeated_passages(spark, texts, length, cell_bits))

    def cut(batches):
        for batch in batches:
            n_bytes, n_removed, n_spans, kept = [], [], [], []
            for text, starts, sizes in zip(*(batch.column(k) for k in (1, 2, 3))):
                data = (text.as_py() or "").encode()
                n_bytes.append(len(data))
                spans = 0
                if starts.is_valid and len(starts):
                    s = starts.values.to_numpy()
                    gone = K.covered(len(data), s, s + sizes.values.to_numpy())
                    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                n_removed.append(n_bytes[-1] - len(data))
                n_spans.append(spans)
                kept.append(data)
            out = {"doc_id": batch.column(0), "n_bytes": pa.array(n_bytes, pa.int64()),
                   "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()),
                   "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())}
            if with_text:
                out["kept"] = pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    return joined.select("doc_id", "text", "starts", "sizes").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)
