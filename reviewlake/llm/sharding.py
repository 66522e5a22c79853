"""Cut a corpus into contiguous shards of nearly equal bytes.

Documents stand in the order of a hash of their text, so copies of one text
are neighbours.  Byte totals of small partitions of that order give every
document its place in a global running sum, and the sum is cut at equal
targets.  No partition is larger than a fixed share of the order, and a text
repeated in a third of all documents is spread over `SPREAD` partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import checkpoint_root

SPREAD = 64
RANGE_BITS = 12


def shard_by_bytes(documents: DataFrame, shards: int = 40, row_bytes: int = 16) -> DataFrame:
    """Shard and slot of every document.

    A document weighs its UTF-8 bytes plus `row_bytes`; a missing text has no
    bytes.  Copies of one text stay in one shard unless together they outweigh
    the largest document, so a shard misses its target by no more than the
    largest document at either end.  Slots count from 0 without gaps in every
    shard.  Repeated rows are separate documents; other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(
        "doc_id", (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("_part")).checkpoint()
    total, largest = rows.agg(F.coalesce(F.sum("size"), F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()

    parts = (rows.groupBy("_text", "_part").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
             .withColumn("_range", F.shiftright("_text", 64 - RANGE_BITS)))
    ranges = parts.groupBy("_range").agg(F.sum("_bytes").alias("_b"), F.sum("_rows").alias("_r"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_range", F.coalesce(F.sum("_b").over(before), F.lit(0)).alias("_b"),
                           F.coalesce(F.sum("_r").over(before), F.lit(0)).alias("_r"))
    before = Window.partitionBy("_range").orderBy("_text", "_part").rowsBetween(Window.unboundedPreceding, -1)
    same = Window.partitionBy("_range", "_text")
    parts = (parts.withColumn("_byte", F.coalesce(F.sum("_bytes").over(before), F.lit(0)))
             .withColumn("_row", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
             .join(ranges, "_range")
             .select("_text", "_part", (F.col("_byte") + F.col("_b")).alias("_byte"),
                     (F.col("_row") + F.col("_r")).alias("_row"),
                     F.sum("_bytes").over(same).alias("_group"),
                     F.min(F.col("_byte") + F.col("_b")).over(same).alias("_group_byte")))

    order = Window.partitionBy("_text", "_part").orderBy("doc_id")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(parts, ["_text", "_part"]).select(
        "doc_id", "size", "text_crc32", (F.col("_row") + F.row_number().over(order) - 1).alias("_row"),
        F.when(F.col("_group") <= largest, 2 * F.col("_group_byte") + F.col("_group"))
        .otherwise(2 * (F.col("_byte") + F.sum("size").over(upto)) - F.col("size")).alias("_twice_middle"))
    placed = placed.withColumn(
        "shard", F.expr(f"cast((_twice_middle * {shards}L) div {2 * total}L as int)")).checkpoint()
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("_row") - F.col("_first")).cast("int").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def _in_order(rows: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Add the place of each row in an even mix: copies of one document stand as far
    apart as they can, and each source keeps its share everywhere in the order.
    With the totals before each range also the bytes and rows before each row."""
    copies = Window.partitionBy("doc_id", "_text")
    start = F.shiftrightunsigned(F.xxhash64("doc_id", "_text"), 11) / F.lit(float(1 << 53))
    rows = rows.withColumn("_copy", F.row_number().over(copies.orderBy("size")) - 1).withColumn(
        "_at", (F.col("_copy") + start) / F.count(F.lit(1)).over(copies)).withColumn(
        "_range", F.floor(F.col("_at") * (1 << RANGE_BITS)))
    if ranges is None:
        return rows
    upto = Window.partitionBy("_range").orderBy("_at", "doc_id", "_text", "_copy").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_byte", F.sum("size").over(upto)).withColumn("_row", F.count(F.lit(1)).over(upto) - 1)
            .join(F.broadcast(ranges), "_range")
            .withColumn("_byte", F.col("_byte") + F.col("_b")).withColumn("_row", F.col("_row") + F.col("_r")))


def shard_documents(documents: DataFrame, shards: int = 40, row_bytes: int = 16) -> DataFrame:
    """The documents with their size, shard and slot: training data ready to write.

    Reading the shards one after another, each by slot, gives an even mix: a
    repeated document comes back as late as it can.  Shards hold nearly equal
    bytes (see `shard_by_bytes`) and slots count from 0 without gaps.  The order is
    first worked out without the texts, whose rows are then placed by it.  Missing
    texts have no bytes, every repeated row keeps a place of its own, and columns
    named size, shard or slot are replaced."""
    checkpoint_root(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.drop("size", "shard", "slot")
    rows = rows.select(F.struct("*").alias("_document"), "doc_id", F.xxhash64(text).alias("_text"),
                       (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"))
    light = rows.drop("_document").checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = _in_order(light).groupBy("_range").agg(F.sum("size").alias("_b"), F.count(F.lit(1)).alias("_r")).select(
        "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_b", "_r")]).checkpoint()
    total = light.agg(F.sum("size")).first()[0] or 1
    shard = F.expr(f"cast(((2 * _byte - size) * {shards}L) div {2 * total}L as int)")
    firsts = _in_order(light, ranges).groupBy(shard.alias("shard")).agg(F.min("_row").alias("_first")).checkpoint()
    return _in_order(rows, ranges).withColumn("shard", shard).join(F.broadcast(firsts), "shard").select(
        "_document.*", "size", "shard", (F.col("_row") - F.col("_first")).alias("slot"))
