"""Near-duplicate groups by SimHash and the generalised pigeonhole principle.

Fingerprints within `distance` bits are linked, and linked documents form a
group.  The 64 bits are divided into parts, correlated bits together, and part
i gets a threshold t_i with sum(t_i) = distance - parts + 1: two fingerprints
within the distance then agree on some part up to its threshold.  Thresholds
may differ and may be -1 (part not used); dynamic programming picks those, and
the number of parts, with the smallest estimated work.  Each fingerprint is
filed under its own value of a part and probes the values up to t_i bits away;
only fingerprints that meet are compared in full.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.marks import LAST_ID, keyed_texts, without, without_repeats
from reviewlake.operators.identity import connected_components
from reviewlake.session import checkpoint_root

BITS = 64
PART_COUNTS = (2, 3, 4)
ROW_COST = 40.0
EDGE_BATCH = 1 << 21


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority of the bits of the hashes of all word shingles (0 without words)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), ends[-n:].tolist())], ">u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, _text_key, _print, _id) of every document."""
    def scan(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(prints.view(np.int64))],
                                             ["doc_id", "_text_key", "_print"])

    found = keyed_texts(documents).select("doc_id", "text", "_text_key").mapInArrow(
        scan, "doc_id long, _text_key long, _print long")
    return found.withColumn("_id", F.coalesce("doc_id", F.lit(LAST_ID)))


@dataclass(frozen=True)
class Part:
    """Bits of one part and the distance up to which it is probed."""

    bits: tuple[int, ...]
    threshold: int


def _bit_values(prints: np.ndarray, bits) -> np.ndarray:
    """The given bits of every fingerprint, packed into one number."""
    out = np.zeros(len(prints), np.uint64)
    for k, b in enumerate(bits):
        out |= (prints >> np.uint64(b) & np.uint64(1)) << np.uint64(k)
    return out


def _together(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both."""
    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(BITS), BITS)), pa.array(np.tile(np.arange(BITS), BITS)),
             pa.array(total.ravel().astype(np.int64))], ["i", "j", "n"])

    both = np.zeros((BITS, BITS))
    for r in prints.select("_print").mapInArrow(count, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        both[r[0], r[1]] = r[2]
    return prints.count(), both


def group_bits(both: np.ndarray, total: int, parts: int) -> list[tuple[int, ...]]:
    """Divide the bits into equal parts, each grown from its most correlated pair."""
    p = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, out = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        rest = sorted(free)
        a, b = np.unravel_index(np.argmax(related[np.ix_(rest, rest)]), (len(rest), len(rest)))
        own = [rest[a]] if a == b else [rest[a], rest[b]]
        while len(own) < size:
            rest = sorted(free - set(own))
            own.append(rest[int(np.argmax(related[np.ix_(rest, own)].sum(1)))])
        free -= set(own)
        out.append(tuple(sorted(own)))
    return out


def allocate(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Thresholds of least total cost that add up to `budget`; costs[i][t + 1]
    is the cost of threshold t for part i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for k, extra in enumerate(options):
                t = spent + k - 1
                if t not in step or cost + extra < step[t][0]:
                    step[t] = (cost + extra, [*chosen, k - 1])
        best = step
    return best[budget]


def plan_parts(prints: DataFrame, distance: int) -> list[Part]:
    """Choose parts and thresholds from counts over all fingerprints."""
    total, both = _together(prints)
    p = np.diag(both) / max(total, 1)
    differ = 2 * p * (1 - p)
    layouts = [group_bits(both, total, n) for n in PART_COUNTS if n <= distance + 1] or [group_bits(both, total, 1)]
    flat = [bits for layout in layouts for bits in layout]

    def values(batches):
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for k, bits in enumerate(flat):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), k)),
                                                  pa.array(_bit_values(own, bits).view(np.int64))], ["part", "value"])

    sizes = prints.select("_print").mapInArrow(values, "part long, value long").groupBy("part", "value").count()
    pairs = {r[0]: r[1] for r in sizes.groupBy("part").agg(
        F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)).collect()}
    plans, k = [], 0
    for layout in layouts:
        costs = []
        for bits in layout:
            odds = differ[list(bits)] / (1 - differ[list(bits)])
            met, options, ways = pairs.get(k, 0.0) + total / 2.0**len(bits), [0.0], 1.0
            for t in range(distance + 1):
                ways *= odds.sum() / t if t else 1.0
                met += met * ways if t else 0.0
                options.append(ROW_COST * total * sum(comb(len(bits), j) for j in range(t + 1)) + met)
            costs.append(options)
            k += 1
        cost, thresholds = allocate(costs, distance - len(layout) + 1)
        plans.append((cost, [Part(b, t) for b, t in zip(layout, thresholds) if t >= 0]))
    return min(plans, key=lambda x: x[0])[1]


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by links of each member to the smallest one it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        for side in (u, v, label[u], label[v]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    member = label != np.arange(len(nodes))
    return nodes[label[member]], nodes[member]


def _links(prints: np.ndarray, key: np.ndarray, own: np.ndarray, distance: int):
    """Links inside groups of equal keys, sorted by key, as stars."""
    a, b, held = [], [], 0
    at, gap = np.arange(len(key)), 1
    while True:
        at = at[at + gap < len(key)]
        at = at[key[at] == key[at + gap]]
        if not len(at):
            break
        near = at[(own[at] | own[at + gap]) & (np.bitwise_count(prints[at] ^ prints[at + gap]) <= distance)]
        near = near[prints[near] != prints[near + gap]]
        a.append(prints[near])
        b.append(prints[near + gap])
        held += len(near)
        if held > EDGE_BATCH:
            a, b = ([x] for x in _stars(np.concatenate(a), np.concatenate(b)))
            held = len(a[0])
        gap += 1
    return _stars(np.concatenate(a), np.concatenate(b)) if held else (prints[:0], prints[:0])


def links(prints: DataFrame, distance: int) -> DataFrame:
    """(u, v): links that join all fingerprints reachable from each other."""
    parts = plan_parts(prints, distance)

    def probe(batches):
        for batch in batches:
            all_prints = batch.column(0).to_numpy().view(np.uint64)
            for k, part in enumerate(parts):
                for flips in (c for t in range(part.threshold + 1) for c in combinations(part.bits, t)):
                    mask = np.uint64(sum(1 << b for b in flips))
                    p = all_prints[all_prints & mask == 0] if len(flips) == 1 else all_prints
                    key = _bit_values(p ^ mask, part.bits) | np.uint64(k) << np.uint64(60)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(p.view(np.int64)), pa.array(np.full(len(p), not flips))],
                        ["key", "_print", "own"])

    def verify(batches):
        rest = None
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rest = new if rest is None else [np.concatenate(x) for x in zip(rest, new)]
            cut = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0
            if cut:
                yield from found([c[:cut] for c in rest])
                rest = [c[cut:] for c in rest]
        if rest is not None:
            yield from found(rest)

    def found(columns):
        key, prints_, own = columns
        u, v = _links(prints_.view(np.uint64), key, own, distance)
        if len(u):
            yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

    filed = prints.select("_print").mapInArrow(probe, "key long, _print long, own boolean")
    return (filed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(verify, "u long, v long").distinct())


def _grouped(spark: SparkSession, documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The rows of `fingerprints` with their _group and its smallest _id, component_id."""
    checkpoint_root(spark)
    rows = fingerprints(documents, shingle).checkpoint()
    firsts = rows.groupBy("_print").agg(F.min("_id").alias("_id")).checkpoint()
    edges = links(firsts, distance).checkpoint()
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    members = connected_components(spark, edges, nodes)
    firsts = firsts.join(members, F.col("_print") == F.col("node"), "left").select(
        "_print", "_id", F.coalesce("component", "_print").alias("_group"))
    ids = firsts.groupBy("_group").agg(F.min("_id").alias("component_id"))
    groups = firsts.join(ids, "_group").select("_print", "_group", "component_id")
    return rows.join(groups, "_print")


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    A group holds every document that linked fingerprints lead to; its id is
    its smallest doc_id.  Documents without words, or without a text, have
    fingerprint zero and are linked like any other.  A missing doc_id counts as
    the largest; repeated rows share a group; other columns are ignored.
    """
    return _grouped(spark, documents, shingle, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("component_id") < LAST_ID, F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with
    the smallest doc_id, and among several of those any one text."""
    rows = _grouped(spark, documents, shingle, distance).groupBy("_group", "component_id", "_id", "_text_key").agg(
        F.count(F.lit(1)).alias("_rows")).checkpoint()
    lowest = rows.where("_id = component_id")
    tied = lowest.groupBy("_group").agg(F.min("_text_key").alias("_first"), F.max("_text_key").alias("_last")).where("_first < _last")
    others = lowest.join(tied, "_group").where("_text_key > _first")
    keys = ["_id", "_text_key"]
    kept = without(documents, rows.where("_id > component_id").select(keys).union(others.select(keys)))
    return without_repeats(kept, lowest.where("_rows > 1"))
