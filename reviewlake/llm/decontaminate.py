"""Find benchmark items in training text with a positional inverted index.

The index stores a posting (term, document, position) for every training word
that is also a benchmark word, sorted by term; terms are numbers from a
dictionary of the benchmark's words.  Each window of an item is
looked up by its rarest term: the term's postings, moved back by its offset,
give the alignments of item and document that can hold the window.  The other
terms' postings are then intersected at their own offsets, and runs of at
least a window's length are exact phrase matches.  The rarest terms of an item
that merely occur close together give proximity matches.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.marks import row_keys, without
from reviewlake.session import scratch_path

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all other characters
    beyond ASCII; only A-Z change their case."""
    ascii_only = F.octet_length(text) == F.length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.array_remove(F.split(low, SEPARATORS), "")


def _small(df: DataFrame) -> DataFrame:
    """Mark a side for broadcast if it has at most `BROADCAST_ROWS` rows."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _documents(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.xxhash64("doc_id", "text").alias("_doc"), words(F.col("text")).alias("_words"), *row_keys())


def item_terms(benchmark: DataFrame) -> DataFrame:
    """(item_id, _item, _length, k, word, term): the words of every item in
    order, each with its number in the dictionary."""
    items = benchmark.select("item_id", F.xxhash64("item_id", "text").alias("_item"),
                             words(F.col("text")).alias("_words")).dropDuplicates(["_item"])
    items = _stored(items.select("item_id", "_item", F.size("_words").alias("_length"),
                                 F.posexplode("_words").alias("k", "word")), "benchmark-words")
    dictionary = _stored(items.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "dictionary")
    return _stored(items.join(dictionary, "word"), "benchmark-terms")


def build_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Write and reread the postings (term, _doc, pos) of the given terms."""
    postings = _documents(documents).select("_doc", F.posexplode("_words").alias("pos", "word"))
    postings = postings.join(_small(terms.select("word", "term").distinct()), "word")
    return _stored(postings.select("term", "_doc", "pos").sortWithinPartitions("term"), "postings")


def phrase_matches(index: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """(item_id, _doc, start, length): each run of document words that equals
    a run of item words and holds a window of the item."""
    in_item = Window.partitionBy("_item").orderBy("k")
    ahead = in_item.rowsBetween(0, window - 1)
    anchors = (terms.withColumn("_rarest", F.min(F.struct("df", "k", "term")).over(ahead))
               .where((F.col("k") + F.least("_length", F.lit(window)) <= F.col("_length")) & (F.col("_rarest.df") > 0))
               .select("_item", F.col("_rarest.k").alias("_k"), F.col("_rarest.term").alias("term")).distinct())
    aligned = index.join(_small(anchors), "term").select("_doc", "_item", (F.col("pos") - F.col("_k")).alias("_shift"))
    aligned = _stored(aligned.distinct(), "alignments")

    near = index.join(_small(aligned.select("_doc").distinct()), "_doc", "left_semi")
    wanted = aligned.join(_small(terms), "_item").select(
        "_doc", "_item", "item_id", "_length", "_shift", "k", "term", (F.col("_shift") + F.col("k")).alias("pos"))
    met = wanted.join(near, ["_doc", "pos", "term"]).select("_doc", "_item", "item_id", "_length", "_shift", "k")
    met = met.distinct()
    run = F.col("k") - F.row_number().over(Window.partitionBy("_doc", "_item", "item_id", "_length", "_shift").orderBy("k"))
    return (met.withColumn("_run", run).groupBy("_doc", "_item", "item_id", "_length", "_shift", "_run")
            .agg(F.min("k").alias("_k"), F.count(F.lit(1)).cast("int").alias("length"))
            .where(F.col("length") >= F.least("_length", F.lit(window)))
            .select("item_id", "_doc", (F.col("_shift") + F.col("_k")).alias("start"), "length"))


def proximity_matches(index: DataFrame, terms: DataFrame, rarest: int = 3, reach: int = 20) -> DataFrame:
    """(item_id, _doc, start, end): places where the item's `rarest` rarest
    terms all occur within `reach` words, in any order.  Of an item with fewer
    terms in the documents, all of them must."""
    rank = F.row_number().over(Window.partitionBy("_item").orderBy("df", "word"))
    few = (terms.where("df > 0").select("item_id", "_item", "word", "term", "df").distinct().withColumn("_rank", rank)
           .where(F.col("_rank") <= rarest)
           .withColumn("_needed", F.max("_rank").over(Window.partitionBy("_item"))).select("item_id", "_item", "term", "_needed"))
    back = Window.partitionBy("_doc", "_item").orderBy("pos").rangeBetween(-reach, 0)
    near = index.join(_small(few), "term")
    near = near.withColumn("_terms", F.size(F.collect_set("term").over(back))).withColumn("start", F.min("pos").over(back))
    return near.where(F.col("_terms") == F.col("_needed")).select("item_id", "_doc", "start", F.col("pos").alias("end"))


def contamination_report(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, window: int = 13,
                         min_share: float = 0.05) -> DataFrame:
    """How much of every document repeats benchmark items.

    Returns doc_id, n_words, n_hit (words inside an exact match), n_items,
    items_sha256 (of the matched item_ids, sorted as strings and joined by
    commas), contaminated (hit words reach `min_share` of all words) and
    n_near_items (items whose rarest terms occur close together).  An item of
    fewer than `window` words must occur whole; items and documents without
    words match nothing.  An item without an id marks words but is not listed.
    Other columns are ignored.
    """
    return _report(spark, documents, benchmark, window, min_share).drop("_id", "_text_key")


def _report(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, window: int = 13,
            min_share: float = 0.05) -> DataFrame:
    """The report with the _id and _text_key of every document."""
    terms = item_terms(benchmark)
    index = build_index(documents, terms)
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    terms = _stored(terms.join(counts, "term", "left").withColumn("df", F.coalesce("df", F.lit(0))), "terms")

    exact = _stored(phrase_matches(index, terms, window), "matches")
    ids = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    items = exact.groupBy("_doc").agg(ids.alias("_ids"))
    hit = (exact.select("_doc", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("pos"))
           .distinct().groupBy("_doc").agg(F.count(F.lit(1)).alias("n_hit")))
    near = proximity_matches(index, terms).groupBy("_doc").agg(F.count_distinct("item_id").alias("n_near_items"))
    found = hit.join(items, "_doc").join(near, "_doc", "full")

    none = F.lit(0).cast("long")
    rows = _documents(documents).select("doc_id", "_doc", "_id", "_text_key", F.greatest(F.size("_words"), F.lit(0)).cast("long").alias("n_words"))
    rows = rows.join(found, "_doc", "left").withColumn("n_hit", F.coalesce("n_hit", none))
    return rows.select(
        "doc_id", "n_words", "n_hit", F.coalesce(F.size("_ids").cast("long"), none).alias("n_items"),
        F.sha2(F.coalesce(F.array_join("_ids", ","), F.lit("")), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(min_share) * F.col("n_words"))).alias("contaminated"),
        F.coalesce("n_near_items", none).alias("n_near_items"), "_id", "_text_key")


def keep_uncontaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return without(documents, _report(spark, documents, benchmark).where("contaminated"))
