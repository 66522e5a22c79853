"""Customer identity: ids linked by shared emails.

Links come from stored customers and from survey records: an id is linked
to its email key (stripped, ignoring case and accents).  Clusters are the
connected components of the id-email graph.  Each email becomes a star of
edges from its smallest id to the others (never all pairs of a group), and
components come from iterated minimum-label propagation with hooking and
pointer jumping: every round is a few joins and group-bys, and the number of
rounds grows with the logarithm of the longest chain rather than its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.checks import int_text_value
from reviewlake.functions.text import fold, strip


def email_links(customers: DataFrame, bulk: DataFrame) -> DataFrame:
    """(customer_id, email key, email) pairs from stored customers (one
    record each) and from bulk survey records with an id and a non-empty
    stripped email."""
    stored = customers.where(F.col("email").isNotNull()).select("customer_id", strip("email").alias("email"))
    recs = bulk.where(F.col("customer_id").isNotNull() & (F.coalesce(strip("email"), F.lit("")) != "")).select(
        "customer_id", strip("email").alias("email"))
    return stored.unionByName(recs).withColumn("_ek", fold("email"))


def star_edges(links: DataFrame) -> DataFrame:
    """Id-id edges: each id to the smallest id sharing an email key (a star
    per email, never all pairs)."""
    m = links.groupBy("_ek").agg(F.min("customer_id").alias("_hub"))
    e = links.join(m, "_ek").select(F.col("customer_id").alias("u"), F.col("_hub").alias("v"))
    return e.where(F.col("u") != F.col("v")).distinct()


def connected_components(spark: SparkSession, edges: DataFrame, nodes: DataFrame,
                         checkpoint: bool = True) -> DataFrame:
    """Label every node with the smallest node id of its component.

    `edges` has columns u, v; `nodes` has column node and holds every end of
    an edge.  In each round a node hands the smallest label among itself and
    its neighbours to itself and to the node its current label names, and then
    every label jumps to its own label.  Labels only decrease, and the loop
    ends when none changed; chains need a number of rounds that grows with the
    logarithm of their length, in whatever order their ids run.
    """
    e = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    if checkpoint:
        e = e.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label"))
    changed = True
    while changed:
        nb = (e.join(labels, e["v"] == labels["node"]).groupBy(e["u"].alias("node"))
              .agg(F.min("label").alias("_nb")))
        offers = labels.join(nb, "node").where(F.col("_nb") < F.col("label")).select(
            F.explode(F.array("node", "label")).alias("_n"), "_nb")
        best = offers.groupBy("_n").agg(F.min("_nb").alias("_best"))
        step = labels.join(best, labels["node"] == best["_n"], "left").select(
            "node", F.col("label").alias("_old"), F.least("label", "_best").alias("label"))
        if checkpoint:
            step = step.checkpoint()
        hop = step.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        jumped = step.join(hop, step["label"] == hop["_n"], "left").select(
            "node", "_old", F.least("label", "_l").alias("label"))
        if checkpoint:
            jumped = jumped.checkpoint()
        changed = not jumped.where(F.col("label") < F.col("_old")).isEmpty()
        labels = jumped.select("node", "label")
    return labels.select("node", F.col("label").alias("component"))


def customer_identity_clusters(spark: SparkSession, customers: DataFrame, bulk: DataFrame,
                               checkpoint: bool = True) -> DataFrame:
    """One row per linked id: the smallest id of its cluster and the cluster size."""
    links = email_links(customers, bulk)
    nodes = links.select(F.col("customer_id").alias("node")).distinct()
    comp = connected_components(spark, star_edges(links), nodes, checkpoint)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size").orderBy(
        "customer_id")


def customer_identity_conflicts(customers: DataFrame, bulk: DataFrame) -> DataFrame:
    """Ids linked to several distinct emails and emails linked to several ids."""
    links = email_links(customers, bulk)
    by_id = links.groupBy("customer_id").agg(
        F.count_distinct("_ek").alias("linked"), F.count(F.lit(1)).alias("records")).where(F.col("linked") >= 2)
    ids = by_id.select(F.lit("id").alias("kind"), F.col("customer_id").cast("string").alias("value"),
                       "linked", "records")
    by_email = links.groupBy("_ek").agg(
        F.min("email").alias("value"), F.count_distinct("customer_id").alias("linked"),
        F.count(F.lit(1)).alias("records")).where(F.col("linked") >= 2)
    emails = by_email.select(F.lit("email").alias("kind"), "value", "linked", "records")
    return ids.unionByName(emails).orderBy("kind", "value")


def customer_region_changes(survey_records: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored customers whose last survey record names another region, with both
    values.  Regions compare stripped and ignoring case and accents; a missing
    or blank stored region differs from any."""
    region = strip("region")
    last = (survey_records.select(int_text_value("customer_id").alias("customer_id"),
                                  F.struct("received_at", "file", "position", region.alias("region")).alias("_r"))
            .where(F.col("customer_id").isNotNull() & (F.coalesce(F.col("_r.region"), F.lit("")) != ""))
            .groupBy("customer_id").agg(F.max("_r")["region"].alias("survey_region")))
    both = customers.select("customer_id", F.col("region").alias("stored_region")).join(last, "customer_id")
    same = fold(strip("stored_region")) == fold("survey_region")
    return both.where(~F.coalesce(same, F.lit(False))).select(
        "customer_id", "stored_region", "survey_region").orderBy("customer_id")
