"""Near-duplicate documents by MinHash signatures in a forest of sorted orders.

Each document's set of word shingles gets a signature of 128 minimum hashes.  Every
tree of the forest orders the signatures by another rotation of these values.
Documents that share a long prefix in some order are its neighbours there, and the
prefix is as long as the region needs: it starts at a few values and doubles
wherever more documents share it than one task should compare.  Neighbours with
similar signatures then meet with their full sets, which alone decide the links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import kernels
from reviewlake.llm.marks import BROADCAST_ROWS, LAST_ID
from reviewlake.operators.identity import connected_components
from reviewlake.session import checkpoint_root, scratch_path

VALUES = 128
TREES = 12
DEPTH = 3
REGION_DOCUMENTS = 4096
REGION_SHINGLES = 1 << 22
HASH_BYTES = 5
_RNG = np.random.default_rng(20)
_FLIP, _SPREAD = (_RNG.integers(0, 1 << 32, (VALUES, 1), np.uint32) | np.uint32(1) for _ in range(2))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest of all shingles under each of 128 hashes."""
    low = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(shingles), 4096):
        np.minimum(low, ((shingles[k : k + 4096].astype(np.uint32) ^ _FLIP) * _SPREAD).min(1), out=low)
    return low.astype(np.uint16)


def shingle_sets(documents: DataFrame, shingle: int = 2) -> DataFrame:
    """Per document: its number of distinct shingles, a digest of the set, the
    signature, a sketch (one byte of each of its values), and the hashes of the set,
    sorted, HASH_BYTES each."""
    def scan(batches):
        for batch in batches:
            data, bounds = kernels.text_buffer(batch.column(1))
            for row, piece, cuts in kernels.chunks(data, bounds):
                upper = (piece >= 65) & (piece <= 90)
                starts, ends, first = kernels.word_spans(piece + upper * np.uint8(32), cuts)
                words = kernels.run_hashes(piece + upper * np.uint8(32), starts, ends)
                yield sets(batch.column(0)[row : row + len(cuts) - 1], words, first)

    def sets(ids, words, first):
        columns = [[], [], [], [], []]
        for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
            width = min(shingle, hi - lo)
            spans = np.arange(lo, hi - width + 1 if width else lo)
            own = np.unique(kernels.run_hashes(words[lo:hi], spans - lo, spans - lo + width, kernels.BASES[1])) if width else words[:0]
            kept = own.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
            values = signature(own)
            row = len(own), xxhash.xxh3_128_digest(own.tobytes()), values.tobytes(), values.astype(np.uint8).tobytes(), kept
            for column, value in zip(columns, row):
                column.append(value)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
            ["doc_id", "n_shingles", "digest", "signature", "sketch", "hashes"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_shingles long, digest binary, signature binary, sketch binary, hashes binary")


def _sizes(members: DataFrame) -> DataFrame:
    """Per region of several documents: how many tasks should share it, and its first."""
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / REGION_DOCUMENTS), F.ceil(F.sum("n_shingles") / REGION_SHINGLES))
    return members.groupBy("region").agg(F.count(F.lit(1)).alias("_size"), parts.cast("int").alias("_parts"),
                                         F.min("node").alias("_hub")).where("_size > 1")


def _spread(members: DataFrame) -> DataFrame:
    """Divide regions too large for one task, each part with the region's first document."""
    part = F.pmod(F.xxhash64("node"), "_parts").cast("int")
    parts = F.when(F.col("node") == F.col("_hub"), F.sequence(F.lit(0), F.col("_parts") - 1)).otherwise(F.array(part))
    return members.join(_sizes(members), "region").withColumn("_part", F.explode(parts)).select(
        F.xxhash64("region", "_part").alias("region"), "node")


def _regions(nodes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(region, node): the neighbourhoods of all trees, each small enough for one
    task.  A crowded region is divided by longer prefixes, and the first document of
    each part also meets those of the other parts.  The crowded regions follow whole,
    if there are any."""
    at = nodes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).withColumn("above", F.lit(0).cast("long"))
    found, depth, crowded_regions = [], DEPTH, None
    while True:
        prefix = F.expr(f"substring(concat(signature, signature), 1 + tree * {2 * (VALUES // TREES)}, {2 * depth})")
        members = at.select("above", "tree", F.xxhash64("tree", prefix).alias("region"), "node", "n_shingles")
        if found:
            firsts = members.groupBy("above", "region").agg(F.min(F.struct("node", "n_shingles")).alias("_f"))
            found.append(_spread(firsts.select(F.xxhash64("above", F.lit(depth)).alias("region"), "_f.*")))
        sizes = _sizes(members).checkpoint()
        last = depth == VALUES
        fitting = members if last else members.join(sizes.where("_parts = 1").select("region"), "region", "left_semi")
        found.append(_spread(fitting) if last else fitting.select("region", "node"))
        crowds = sizes.where("_parts > 1").select("region")
        if last or crowds.isEmpty():
            break
        crowded = members.join(crowds, "region", "left_semi").select(F.col("region").alias("above"), "tree", "node")
        at = crowded.join(nodes, "node").checkpoint()
        if crowded_regions is None:
            crowded_regions = at.select(F.col("above").alias("region"), "node", "n_shingles")
        depth = min(2 * depth, VALUES)
    regions = found[0]
    for more in found[1:]:
        regions = regions.union(more)
    return regions, crowded_regions


def _apart(crowds: DataFrame, groups: DataFrame) -> DataFrame:
    """(region, node, group): blocks, each small enough for one task, in which any two
    documents of a crowd meet that are not yet in one group.  Only those outside the
    crowd's largest group have to meet all others."""
    members = crowds.join(groups, "node")
    sizes = members.groupBy("region", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("s")).groupBy("region").agg(
        F.max(F.struct("n", "group", "s")).alias("_most"), F.sum("n").alias("_n"), F.sum("s").alias("_s")).where("_n > _most.n")

    def parts(n, s):
        return F.greatest(F.ceil(2 * n / REGION_DOCUMENTS), F.ceil(2 * s / REGION_SHINGLES)).cast("int")

    met = members.join(sizes.select("region", F.col("_most.group").alias("_main"), parts(F.col("_n"), F.col("_s")).alias("_columns"),
                                    parts(F.col("_n") - F.col("_most.n"), F.col("_s") - F.col("_most.s")).alias("_rows")), "region")
    outside = F.col("group") != F.col("_main")
    row, column = (F.pmod(F.xxhash64("node", F.lit(k)), c).cast("int") for k, c in enumerate(("_rows", "_columns")))
    down = F.transform(F.sequence(F.lit(0), F.col("_rows") - 1), lambda r: F.struct(r.alias("r"), column.alias("c")))
    across = F.transform(F.sequence(F.lit(0), F.col("_columns") - 1), lambda c: F.struct(row.alias("r"), c.alias("c")))
    blocks = F.when(outside, F.array_union(down, across)).otherwise(down)
    return met.withColumn("_b", F.explode(blocks)).select(F.xxhash64("region", "_b.r", "_b.c").alias("region"), "node", "group")


def _whole_regions(batches):
    """Rows sorted by region (the first column), handed on in tables that cut no region."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = rows if rest is None else pa.concat_tables([rest, rows])
        keys = rest.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield rest.slice(0, cut)
            rest = rest.slice(cut)
    if rest is not None and len(rest):
        yield rest


def _alike(regions: DataFrame, least: float) -> DataFrame:
    """(region, node) of documents whose sketch agrees with that of another group's
    document in the region in at least this share of the values."""
    def compare(batches):
        for rows in _whole_regions(batches):
            region, node = rows.column(0).to_numpy(), rows.column(1)
            sketches = np.frombuffer(b"".join(rows.column(2).to_pylist()), np.uint8).reshape(-1, VALUES)
            group = rows.column(3).to_numpy()
            near = np.zeros(len(region), bool)
            at, gap = np.arange(len(region)), 1
            while True:
                at = at[at + gap < len(region)]
                at = at[region[at] == region[at + gap]]
                if not len(at):
                    break
                apart = at[group[at] != group[at + gap]]
                for part in np.array_split(apart, len(apart) // 65536 + 1):
                    close = part[(sketches[part] == sketches[part + gap]).mean(1) >= least]
                    near[close] = near[close + gap] = True
                gap += 1
            yield pa.RecordBatch.from_arrays([pa.array(region[near]), node.combine_chunks().filter(pa.array(near))],
                                             ["region", "node"])

    return (regions.repartition("region").sortWithinPartitions("region")
            .mapInArrow(compare, "region long, node long"))


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what sets of this similarity connect: from each set
    reached, one link to every set that it reaches first."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(int(codes.max()) + 1, np.int32)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    left, flat, starts = np.arange(len(sets)), codes, np.cumsum(sizes) - sizes
    open_, links, reached = np.ones(len(sets), bool), [], []
    while open_.any():
        if not reached:
            reached.append(int(np.argmax(open_)))
            open_[reached[0]] = False
        k = reached.pop()
        if 2 * open_[left].sum() < len(left):
            left = left[open_[left]]
            if not len(left):
                break
            flat = np.concatenate([own[i] for i in left])
            starts = np.cumsum(sizes[left]) - sizes[left]
        marked[own[k]] = 1
        both = np.add.reduceat(marked[flat], starts)
        marked[own[k]] = 0
        near = left[open_[left] & (100 * both >= percent * (sizes[k] + sizes[left] - both))]
        open_[near] = False
        reached.extend(near.tolist())
        links.extend((k, int(i)) for i in near)
    return links


def _confirmed(members: DataFrame, percent: int) -> DataFrame:
    """(u, v): links between nodes of a region by their full sets."""
    def verify(batches):
        for rows in _whole_regions(batches):
            region, node = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            packed, u, v = rows.column(2), [], []
            cuts = np.append(np.flatnonzero(np.append(True, region[1:] != region[:-1])), len(region))
            for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                sets = []
                for value in packed[lo:hi]:
                    raw = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, HASH_BYTES)
                    full = np.zeros((len(raw), 8), np.uint8)
                    full[:, :HASH_BYTES] = raw
                    sets.append(full.view(np.uint64).ravel())
                for a, b in linked(sets, percent):
                    u.append(node[lo + a])
                    v.append(node[lo + b])
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    return members.repartition("region").sortWithinPartitions("region").mapInArrow(verify, "u long, v long").distinct()


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, shingle: int = 2, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents whose sets of distinct word shingles overlap by at least `percent`
    of their union are linked; component_id is the smallest doc_id that links lead
    to, and the document with that id is kept.  A text shorter than a shingle is
    one shingle.  A text without words, or a missing one, is linked with nothing.
    A missing doc_id counts as the largest and is returned as null, its row kept if
    its group has no other id; repeated rows share a group; other columns are
    ignored.  A pair at exactly 80 percent that no other link connects is missed
    with a probability of about one in 5,000.  In a crowd of more than
    REGION_DOCUMENTS documents each one first meets those nearest to it in every
    tree; then all that are not yet in one group meet, block by block.
    """
    checkpoint_root(spark)
    table = scratch_path(spark, "shingle-sets")
    shingle_sets(documents, shingle).withColumn("node", F.monotonically_increasing_id()).write.parquet(table)
    rows = spark.read.parquet(table).withColumn("_id", F.coalesce("doc_id", F.lit(LAST_ID)))
    firsts = rows.where("n_shingles > 0").groupBy("digest").agg(F.min("node").alias("node"), F.min("_id").alias("_id")).checkpoint()
    nodes = rows.join(firsts.select("node"), "node", "left_semi").select("node", "n_shingles", "signature")
    # Four standard deviations below the similarity sought.
    share = percent / 100
    least = share - 4 * (share * (1 - share) / VALUES) ** 0.5

    def links(regions: DataFrame) -> DataFrame:
        met = regions.join(rows.select("node", "sketch"), "node").select("region", "node", "sketch", "group")
        members = _alike(met, least).checkpoint()
        if members.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
            members = F.broadcast(members)
        return _confirmed(rows.select("node", "hashes").join(members, "node").select("region", "node", "hashes"), percent).checkpoint()

    def groups(edges: DataFrame) -> DataFrame:
        ends = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
        return firsts.join(connected_components(spark, edges, ends), "node", "left").withColumn("_group", F.coalesce("component", "node"))

    regions, crowds = _regions(nodes)
    edges = links(regions.withColumn("group", F.col("node")))
    grouped = groups(edges)
    if crowds is not None:
        more = links(_apart(crowds, grouped.select("node", F.col("_group").alias("group"))))
        if not more.isEmpty():
            grouped = groups(edges.union(more))
    lowest = grouped.groupBy("_group").agg(F.min("_id").alias("_low"))
    labels = grouped.join(lowest, "_group").select("digest", "_low")
    low = F.coalesce("_low", "_id")
    return rows.select("doc_id", "_id", "n_shingles", "digest").join(labels, "digest", "left").select(
        "doc_id", "n_shingles", F.when(low < LAST_ID, low).alias("component_id"), (F.col("_id") == low).alias("kept"))
