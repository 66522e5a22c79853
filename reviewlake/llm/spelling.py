"""Spelling variants: words one edit apart, found by walking a trie kept as a table.

Two words are near if one letter inserted, deleted or replaced turns one into the
other.  The trie's edges are a distributed table, and a frontier of states (word,
position, node, edits) moves down it one level at a time: each level joins the
states with the edges below their nodes, either along the word's own next letter or
off it by an edit.  States that reach a word's node with the word used up and one
edit made are near words.

The edit lies in the second half of the word or in the second half of its mirror
image, so the walk runs over the words and over the reversed words, each from the
node of the word's first half.  Near the root, where nodes have most children, no
state ever branches.  Every edge also carries a mask of the word endings below it: a
state that has made its edit goes on only where its own ending may follow.

A node that only a few words share is a leaf and holds what follows it in each of
them.  A state that reaches a leaf is compared with those few endings at once, so
only the well-filled part of the trie is walked level by level.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.session import checkpoint_root

LETTERS = "[A-Za-zÀ-ÿ]"
LEAF_WORDS = 100
STATE = ["side", "word", "position", "node", "edits", "ends"]


def count_words(documents: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters, A-Z lower-cased, with their number in all texts."""
    long_runs = re.compile(f"{LETTERS}{{{min_letters},}}")

    def count(batches):
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(long_runs.findall((text.as_py() or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                             ["word", "n"])

    found = documents.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _inner_nodes(sides: DataFrame, first: int) -> DataFrame:
    """(side, node, ends, endings): prefixes of at least `first` letters that more than
    `LEAF_WORDS` words have.  `ends` says that the node is itself a word, and `endings`
    has a bit set for the hash of whatever follows the node in some word."""
    at = sides.select("side", "word", F.explode(F.expr(f"sequence({first}, length(word))")).alias("level"))
    return at.groupBy("side", F.expr("left(word, level)").alias("node")).agg(
        F.count(F.lit(1)).alias("_words"), F.max(F.expr("level = length(word)")).alias("ends"),
        F.bit_or(F.expr("shiftleft(1L, hash(substring(word, level + 1)) & 63)")).alias("endings")).where(
        F.col("_words") > LEAF_WORDS).drop("_words")


def _leaves(sides: DataFrame, inner: DataFrame, first: int) -> DataFrame:
    """(side, leaf, tails, endings): the first node on the way to a word that at most
    `LEAF_WORDS` words have, with all that follows it in those words."""
    at = sides.select("side", "word", F.explode(F.expr(f"sequence({first}, length(word))")).alias("level"),
                      F.expr("left(word, level)").alias("node"))
    depth = at.join(inner.select("side", "node"), ["side", "node"]).groupBy("side", "word").agg(F.max("level").alias("_depth"))
    placed = sides.join(depth, ["side", "word"], "left").withColumn("_level", F.coalesce(F.col("_depth") + 1, F.lit(first)))
    return placed.where("_level <= length(word)").groupBy("side", F.expr("left(word, _level)").alias("leaf")).agg(
        F.collect_list(F.expr("substring(word, _level + 1)")).alias("tails"),
        F.bit_or(F.expr("shiftleft(1L, hash(substring(word, _level + 1)) & 63)")).alias("endings"))


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """(word, near): every ordered pair of different words one edit apart.  The
    number of levels is at most the length of the longest word."""
    checkpoint_root(spark)
    sides = words.select(F.explode(F.expr("array(struct(false as side, word), struct(true as side, reverse(word) as word))"))
                         .alias("_s")).select("_s.*")
    shortest = words.agg(F.min(F.length("word"))).first()[0]
    if shortest is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    first = shortest // 2
    inner = _inner_nodes(sides, first).checkpoint()
    leaves = _leaves(sides, inner, first).checkpoint()
    # Words whose first half already leads to a leaf have their near words there.
    together = leaves.select("side", "leaf", "tails", F.explode("tails").alias("_tail")).where(
        "length(leaf) <= (length(leaf) + length(_tail)) div 2").select(
        "side", F.concat("leaf", "_tail").alias("word"), "leaf",
        F.explode(F.expr("filter(tails, t -> levenshtein(t, _tail, 1) = 1)")).alias("_near"))
    found = [together.select("side", "word", F.concat("leaf", "_near").alias("node"))]
    steps_to = [F.expr(f"left({node}, length({node}) - 1)").alias("node") for node in ("node", "leaf")]
    edges = inner.select("side", steps_to[0], F.right("node", F.lit(1)).alias("letter"), "ends", "endings",
                         F.lit(None).cast("array<string>").alias("tails")).union(
        leaves.select("side", steps_to[1], F.right("leaf", F.lit(1)), F.lit(False), "endings", "tails")).checkpoint()
    starts = sides.selectExpr("side", "word", "length(word) div 2 as position", "left(word, length(word) div 2) as node",
                              "0 as edits", "false as ends").join(inner.select("side", "node"), ["side", "node"]).select(
        *STATE).checkpoint()
    last = starts.agg(F.max("position")).first()[0]
    frontier, level, tasks = starts.limit(0), first, int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Leaving out the word's next letter moves on in the word but not in the trie.
    skipping = F.expr("""if(edits = 0 and position < length(word),
        array(struct(position, edits), struct(position + 1 as position, 1 as edits)), array(struct(position, edits)))""")
    # A replaced letter is used up, an inserted one leaves the word where it was.
    follows, stays = (F.expr(f"(shiftright(endings, hash({rest}) & 63) & 1) = 1 and (tails is null or array_contains(tails, {rest}))")
                      for rest in ("_after", "_rest"))
    own = F.expr("position < length(word) and letter = left(_rest, 1)")
    on, replaced, inserted = (F.expr(f"struct({state})") for state in (
        "position + 1 as position, edits", "position + 1 as position, 1 as edits", "position, 1 as edits"))
    replaces = follows & F.expr("position < length(word)")
    steps = F.when(own, F.when((F.col("edits") == 0) | follows, F.array(on))).when(
        F.col("edits") == 0, F.when(replaces & stays, F.array(replaced, inserted)).when(replaces, F.array(replaced))
        .when(stays, F.array(inserted)))
    # In a leaf the rest of the way is compared at once; elsewhere the state walks on.
    arrivals = F.expr("""case when tails is null then array(cast(null as string))
        when _s.edits = 1 then array(substring(word, _s.position + 1))
        else filter(tails, t -> levenshtein(t, _after, 1) = 1) end""")
    while last is not None and (level <= last or not frontier.isEmpty()):
        here = frontier.union(starts.where(F.length("node") == level)).coalesce(tasks)
        # At a word's node: all letters used with one edit, or leaving out the last one.
        found.append(here.where("ends and position + 1 - edits = length(word)").select("side", "word", "node"))
        here = here.select("side", "word", "node", F.explode(skipping).alias("_s")).select(
            "side", "word", "node", "_s.*", F.expr("substring(word, _s.position + 1)").alias("_rest"),
            F.expr("substring(word, _s.position + 2)").alias("_after"))
        moved = here.join(edges.where(F.length("node") == level), ["side", "node"]).select(
            "side", "word", F.concat("node", "letter").alias("node"), "ends", "tails", "_after", F.explode(steps).alias("_s"))
        moved = moved.select("side", "word", "_s.position", "node", "_s.edits", "ends", F.explode(arrivals).alias("_tail")).checkpoint()
        found.append(moved.where("_tail is not null").select("side", "word", F.concat("node", "_tail").alias("node")))
        frontier, level = moved.where("_tail is null").select(*STATE), level + 1
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    turned = [F.when(F.col("side"), F.reverse(c)).otherwise(F.col(c)).alias(a) for c, a in (("word", "word"), ("node", "near"))]
    return pairs.select(*turned).where("word != near").coalesce(tasks).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form reached from each word that has one.  Every
    round doubles the number of steps taken."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = reached.join(ahead, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        if moved.where("_moved").isEmpty():
            return moved.drop("_moved")
        reached = moved.drop("_moved")


def spelling_variants(spark: SparkSession, documents: DataFrame, min_letters: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """Each frequent word with the more usual spelling that it may be a variant of.

    Returns word, form (its most frequent near word, if that is at least `ratio`
    times as frequent; ties: the first in code-point order; else null), root (the
    end of the chain of forms, the word itself if it has none), n, n_near and
    form_n.  Words are runs of Latin letters with A-Z lower-cased, of at least
    `min_letters` letters and `min_count` occurrences.  Missing and empty texts
    have no words, repeated rows count each time, an empty table gives an empty
    result and other columns are ignored.
    """
    checkpoint_root(spark)
    words = count_words(documents, min_letters, min_count).checkpoint()
    near = near_words(spark, words).join(words.select(F.col("word").alias("near"), F.col("n").alias("_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("_n"), "near")).alias("_best"))
    usual = F.when(-F.col("_best.col1") >= ratio * F.col("n"), F.struct(F.col("_best.near"), -F.col("_best.col1")))
    known = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), usual.alias("_form")).select(
        "word", "n", "n_near", F.col("_form.near").alias("form"), F.col("_form.col2").alias("form_n")).checkpoint()
    return known.join(_roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
