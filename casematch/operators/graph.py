"""Parcels that the address service offers together, grouped into components.

Each 200 answer with several distinct candidate parcels links them. Linking
each candidate to the smallest one of its answer gives the same components
as linking every pair, with one edge per candidate instead of a quadratic
number. Components come from min-label propagation with pointer jumping:
every round a parcel takes the smallest label among its neighbours and its
label's label. Rounds stop when no label changes; each round's label table
is stored in the shared folder, so lineage never grows across rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casematch.functions.lookup import candidate_parcels
from casematch.sources.sinks import store


def candidate_edges(lookups: DataFrame) -> DataFrame:
    """Undirected edges (src, dst) between candidates offered together."""
    c = (lookups.select(F.array_distinct(candidate_parcels("http_status", "body")).alias("c"))
         .where(F.size("c") >= 2))
    star = c.select(F.array_min("c").alias("hub"), F.explode("c").alias("p")).where(F.col("p") != F.col("hub"))
    edges = star.select(F.col("hub").alias("src"), F.col("p").alias("dst")).distinct()
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """node, label: the smallest node of each component, for every node in ``edges``."""
    edges = store(edges, "edges")
    labels = store(edges.groupBy(F.col("src").alias("node"))
                   .agg(F.least(F.min("dst"), F.min("src")).alias("label")), "labels")
    while True:
        via_edges = (edges.join(labels.withColumnRenamed("node", "dst"), "dst")
                     .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("nl")))
        jumped = labels.alias("a").join(labels.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.col("a.label").alias("label"),
            F.col("b.label").alias("ll"))
        new = (jumped.join(via_edges, "node", "left")
               .select("node", F.least("label", "ll", "nl").alias("label"), F.col("label").alias("old")))
        new = store(new, "labels")
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new.select("node", "label")
        if changed == 0:
            return labels


def linked_parcel_groups(spark: SparkSession, lookups: DataFrame) -> DataFrame:
    """opa_account_num, group_id, group_size for parcels in groups of two or more."""
    labels = connected_components(spark, candidate_edges(lookups))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label").where(F.col("group_size") >= 2)
            .select(F.col("node").alias("opa_account_num"), F.col("label").alias("group_id"),
                    F.col("group_size").cast("long")))
