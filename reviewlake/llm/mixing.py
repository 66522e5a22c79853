"""Mix sources to target weights by temperature.

The weight of a source is its share of all tokens raised to an exponent
between 0 (all sources alike) and 1 (the shares as they are), normalised.
The exponent is found by bisection, for a wanted entropy or for a limit on
how often the most repeated source may be read.  The weights become whole
passes over a source plus one partial pass: the source's documents stand in a
random order cut into blocks, and the partial pass takes blocks, then
documents of the last block, until its token budget is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import checkpoint_root

LEVELS = 5
STEPS = 6
BLOCK_BITS = 10


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _place(seed: int) -> Column:
    """A document's place in its source's random order, 0 to 2**62 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 2)


def _bisect(shares: DataFrame, measure, wanted: float) -> float:
    """The exponent at which `measure(exponent)`, an aggregate that falls as
    the exponent rises, meets `wanted`; 1 if it is met there already, 0 if
    nowhere.  Each job settles `LEVELS` halvings."""
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        n = 1 << LEVELS
        tries = [low + (high - low) * k / n for k in range(n + 1)]
        found = shares.agg(*[measure(t).alias(f"m{k}") for k, t in enumerate(tries)]).first()
        above = [k for k, v in enumerate(found) if v is not None and v > wanted]
        if not above:
            return low
        if above[-1] == n:
            return high
        low, high = tries[above[-1]], tries[above[-1] + 1]
    return high


def _entropy(exponent: float) -> Column:
    """Entropy of the weights over its maximum."""
    w = F.pow("share", F.lit(exponent))
    return (F.log(F.sum(w)) - F.sum(w * F.log(w)) / F.sum(w)) / F.greatest(F.log(F.count("share")), F.lit(1e-9))


def _repeats(exponent: float) -> Column:
    """Passes over the most repeated source when every source is read at least once."""
    per_token = F.pow("share", F.lit(exponent - 1.0))
    return F.max(per_token) / F.min(per_token)


def source_passes(documents: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                  seed: int = 0) -> DataFrame:
    """Per source: tokens, share, weight, passes, whole passes and the place
    up to which the partial pass goes.

    With `entropy` (a fraction of the largest possible) the mix has as many
    tokens as the corpus.  With `max_repeats` every document is kept, and no
    source is read more often than that.  Sources without a token get one pass.
    """
    checkpoint_root(documents.sparkSession)
    blocks = (documents.select("source", word_count().alias("_n"),
                               F.shiftright(_place(seed), 62 - BLOCK_BITS).alias("_block"))
              .groupBy("source", "_block").agg(F.sum("_n").alias("_tokens")).checkpoint())
    sources = blocks.groupBy("source").agg(F.sum("_tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    sources = sources.withColumn("share", F.when(F.col("tokens") > 0, F.col("tokens") / F.lit(total))).checkpoint()
    if entropy is not None:
        exponent = _bisect(sources, _entropy, entropy)
    else:
        exponent = _bisect(sources, _repeats, max_repeats)
    weight = F.pow("share", F.lit(exponent))
    scale, least = sources.agg(F.sum(weight), F.min(weight / F.col("share"))).first()
    budget = 1.0 / (scale or 1.0) if entropy is not None else 1.0 / (least or 1.0)
    sources = (sources.withColumn("weight", weight / F.lit(scale or 1.0))
               .withColumn("passes", F.coalesce(F.round(weight * F.lit(budget) / F.col("share"), 9), F.lit(1.0)))
               .withColumn("whole", F.floor("passes").cast("int"))
               .withColumn("_left", F.col("tokens") * (F.col("passes") - F.col("whole"))))

    run = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    cut = (blocks.withColumn("_upto", F.sum("_tokens").over(run)).withColumnRenamed("source", "_source")
           .join(sources, F.col("_source").eqNullSafe(F.col("source")))
           .where((F.col("_upto") > F.col("_left")) & (F.col("_upto") - F.col("_tokens") <= F.col("_left")))
           .select("_source", "_block", (F.col("_left") - F.col("_upto") + F.col("_tokens")).alias("_room")))
    last = documents.select("source", word_count().alias("_n"), _place(seed).alias("_at"))
    last = last.join(F.broadcast(cut) if cut.count() <= 100_000 else cut,
                     F.col("source").eqNullSafe(F.col("_source"))
                     & (F.shiftright("_at", 62 - BLOCK_BITS) == F.col("_block")))
    run = Window.partitionBy("_source").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    last = (last.withColumn("_fits", F.sum("_n").over(run) <= F.col("_room"))
            .groupBy("_source").agg(F.max(F.when(F.col("_fits"), F.col("_at"))).alias("_doc"),
                                    F.first("_block").alias("_block")))
    block_start = F.shiftleft(F.col("_block").cast("long"), 62 - BLOCK_BITS) - 1
    return sources.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "tokens", "share", "weight", "passes", "whole",
        F.coalesce("_doc", block_start, F.lit(-1)).alias("upto")).checkpoint()


def mix_sources(documents: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                seed: int = 0) -> DataFrame:
    """The documents in the mix, one row per pass that reads them.

    Keeps every column and adds struct `_mix` (epoch, block, place, position):
    reading by epoch, block and place gives each source's permutation, reading by
    position (0 to 1) all sources at their weights throughout.  Documents without
    a source form a source of their own; rows that repeat a doc_id share its
    place; an empty table stays empty.
    """
    passes = source_passes(documents, entropy, max_repeats, seed).select(
        F.col("source").alias("_s"), F.col("whole").alias("_whole"), F.col("upto").alias("_upto"))
    bounded = F.broadcast(passes) if passes.count() <= 100_000 else passes
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"),
                            F.col("source").alias("_source"), _place(seed).alias("_place"))
    rows = rows.join(bounded, F.col("_source").eqNullSafe(F.col("_s")))
    n = F.col("_whole") + (F.col("_place") <= F.col("_upto")).cast("int")
    rows = rows.where(n > 0).select("_row", "_place", "_whole", "_upto", F.explode(F.sequence(F.lit(0), n - 1)).alias("_epoch"))
    end = F.col("_whole") + (F.col("_upto") + 1) / F.lit(float(1 << 62))
    return rows.select("_row.*", F.struct(
        F.col("_epoch").alias("epoch"), F.shiftright("_place", 62 - BLOCK_BITS).cast("int").alias("block"),
        F.col("_place").alias("place"),
        ((F.col("_epoch") + F.col("_place") / F.lit(float(1 << 62))) / end).alias("position")).alias("_mix"))
