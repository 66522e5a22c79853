"""A count-min sketch that says which hashes may occur more than once.

Every partition counts its own hashes in sparse cells, the partial sketches
are merged slice by slice on the executors, and what remains is one bit per
cell: "counted at least twice".  A hash that occurs twice always has all its
bits set; a unique one has them only by collision.  The bits have a fixed
size (`ROWS` times 2**`cell_bits` / 8 bytes, 64 MB for 28), whatever the
size of the corpus, which makes them safe to broadcast.  A fuller sketch lets
more unique hashes through to the exact pass that follows; it loses none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

ROWS = 2
CELL_BITS = 28
SLICE_BITS = 22
FLUSH = 1 << 24


def cells(hashes: np.ndarray, row: int, cell_bits: int) -> np.ndarray:
    """The cell of each hash in one row of the sketch."""
    h = hashes if row == 0 else hashes * np.uint64(0xC2B2AE3D27D4EB4F)
    return (h >> np.uint64(64 - cell_bits)).astype(np.uint32)


def _pack(values: np.ndarray) -> bytes:
    """Rising cell numbers as compressed differences, one plane per byte."""
    steps = np.diff(values, prepend=np.uint32(0)).astype("<u4")
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def _partial(hashes: list[np.ndarray], cell_bits: int) -> Iterator[pa.RecordBatch]:
    every = np.concatenate(hashes)
    slice_bits = min(SLICE_BITS, cell_bits)
    for row in range(ROWS):
        found, counts = np.unique(cells(every, row, cell_bits), return_counts=True)
        cuts = np.searchsorted(found, np.arange(1, 1 << (cell_bits - slice_bits), dtype=np.uint64) << slice_bits)
        keys, once, more = [], [], []
        for k, (c, n) in enumerate(zip(np.split(found, cuts), np.split(counts, cuts))):
            if len(c):
                c = c & np.uint32((1 << slice_bits) - 1)
                keys.append(row << 16 | k)
                once.append(_pack(c[n == 1]))
                more.append(_pack(c[n > 1]))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(once, pa.binary()),
                                          pa.array(more, pa.binary())], ["part", "once", "more"])


def repeated(spark: SparkSession, texts: DataFrame, hashes_of: Callable, cell_bits: int = CELL_BITS) -> Broadcast:
    """Broadcast compressed bits of the cells counted at least twice.

    `hashes_of(batch)` yields arrays of 64-bit hashes for an Arrow batch of
    `texts`.
    """
    slice_bits = min(SLICE_BITS, cell_bits)

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for h in hashes_of(batch):
                held.append(h)
                size += len(h)
                if size >= FLUSH:
                    yield from _partial(held, cell_bits)
                    held, size = [], 0
        if size:
            yield from _partial(held, cell_bits)

    def merge(batches):
        part, counts = None, None

        def done():
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())],
                ["part", "bits"])

        for batch in batches:
            for k, once, more in zip(*(c.to_pylist() for c in batch.columns)):
                if k != part:
                    if part is not None:
                        yield done()
                    part, counts = k, np.zeros(1 << slice_bits, np.uint8)
                c = _unpack(once)
                counts[c] = np.minimum(counts[c] + 1, 2)
                counts[_unpack(more)] = 2
        if part is not None:
            yield done()

    slices = (texts.mapInArrow(count, "part int, once binary, more binary")
              .repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part int, bits binary"))
    bits = np.zeros((ROWS, 1 << (cell_bits - slice_bits), max(1, (1 << slice_bits) // 8)), np.uint8)
    for r in slices.collect():
        bits[r["part"] >> 16, r["part"] & 0xFFFF] = np.frombuffer(r["bits"], np.uint8)
    return spark.sparkContext.broadcast(zstandard.ZstdCompressor(level=1).compress(bits.tobytes()))


def unpack_bits(packed: Broadcast) -> np.ndarray:
    """The bits of a broadcast sketch, one row for each hash function."""
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.value), np.uint8).reshape(ROWS, -1)


def flagged(hashes: np.ndarray, bits: np.ndarray, cell_bits: int = CELL_BITS) -> np.ndarray:
    """Which hashes the sketch estimates as repeated."""
    keep = np.ones(len(hashes), bool)
    for row in range(ROWS):
        c = cells(hashes, row, cell_bits)
        keep &= (bits[row][c >> np.uint32(3)] >> (7 - (c & np.uint32(7))).astype(np.uint8) & 1).astype(bool)
    return keep
