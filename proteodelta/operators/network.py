"""Interaction networks among each study's significant genes.

Interaction lines come in the network service's layout: both directions,
repeats, a few self-loops, names in mixed case. They are cleaned once into
undirected weighted edges; each study's subnetwork is then two equi-joins of
the high-confidence edges with the study's gene list. Hub genes make the join
keys skewed, which adaptive query execution splits at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proteodelta.functions.genes import clean_symbol, clean_symbols
from proteodelta.operators import graph

# Interactions at or above this score are high-confidence.
MIN_SCORE = 0.7
# Score channel used as the edge weight: the last field of the interaction line.
SCORE_COLUMN = "tscore"


def interaction_edges(links: DataFrame, score_col: str = SCORE_COLUMN) -> DataFrame:
    """Undirected edges (node1 < node2) with the greatest score over both directions and repeats."""
    ends = links.select(
        clean_symbol(F.col("name_a")).alias("a"), clean_symbol(F.col("name_b")).alias("b"), F.col(score_col).alias("score")
    ).where(F.col("a") != F.col("b"))
    return ends.groupBy(F.least("a", "b").alias("node1"), F.greatest("a", "b").alias("node2")).agg(
        F.max("score").alias("score")
    )


def confident(edges: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    return edges.where(F.col("score") >= min_score)


def subnetwork(edges: DataFrame, gene_list: DataFrame, min_score: float = MIN_SCORE, min_length: int = 2) -> DataFrame:
    """(study_id, node1, node2, score): confident edges with both ends among the study's genes."""
    genes = gene_list.where(F.length("gene") >= min_length).select("study_id", "gene")
    strong = confident(edges, min_score)
    first = strong.join(genes.withColumnRenamed("gene", "node1"), "node1")
    return first.join(genes.withColumnRenamed("gene", "node2"), ["study_id", "node2"]).select(
        "study_id", "node1", "node2", "score"
    )


def subnetwork_partners(
    edges: DataFrame, gene_list: DataFrame, k: int = 50, min_score: float = MIN_SCORE, min_length: int = 2
) -> DataFrame:
    """Per study, the k outside genes most strongly linked to the study's genes."""
    genes = gene_list.where(F.length("gene") >= min_length).select("study_id", "gene")
    strong = confident(edges, min_score)
    directed = strong.select(F.col("node1").alias("src"), F.col("node2").alias("dst"), "score").unionByName(
        strong.select(F.col("node2").alias("src"), F.col("node1").alias("dst"), "score")
    )
    touching = directed.join(genes.withColumnRenamed("gene", "src"), "src")
    outside = touching.join(genes.withColumnRenamed("gene", "dst"), ["study_id", "dst"], "left_anti")
    partners = outside.groupBy("study_id", F.col("dst").alias("node")).agg(
        F.max("score").alias("best_score"), F.count_distinct("src").alias("links")
    )
    w = Window.partitionBy("study_id").orderBy(F.col("best_score").desc(), "node")
    ranked = partners.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("study_id", "rank", "node", "best_score", "links")


def gene_fold_changes(sig: DataFrame) -> DataFrame:
    """One fold change per study and clean symbol: the least over the rows carrying it."""
    exploded = sig.select("study_id", F.explode(clean_symbols(F.col("gene"))).alias("gene"), "log2fc")
    return exploded.groupBy("study_id", "gene").agg(F.min("log2fc").alias("log2fc"))


def network_nodes(sub: DataFrame) -> DataFrame:
    return sub.select("study_id", F.explode(F.array("node1", "node2")).alias("node")).distinct()


def node_annotation(sub: DataFrame, fold_changes: DataFrame, label_length: int = 10) -> DataFrame:
    """Each node with its fold change (0 when unknown), short label and colour value."""
    nodes = network_nodes(sub)
    fc = fold_changes.select("study_id", F.col("gene").alias("node"), "log2fc")
    joined = nodes.join(fc, ["study_id", "node"], "left").withColumn(
        "fold_change", F.coalesce(F.col("log2fc"), F.lit(0.0))
    )
    return joined.select(
        "study_id",
        "node",
        "fold_change",
        F.substring("node", 1, label_length).alias("label"),
        ((F.col("fold_change") + 3.0) / 6.0).alias("color_value"),
    )


def node_degrees(sub: DataFrame) -> DataFrame:
    """Degree and degree centrality degree / (V - 1) per study and node."""
    degrees = graph.node_degrees(sub, ["study_id"])
    counts = degrees.groupBy("study_id").agg(F.count(F.lit(1)).alias("_v"))
    return degrees.join(counts, "study_id").select(
        "study_id", "node", "degree", F.try_divide(F.col("degree").cast("double"), F.col("_v") - 1).alias("centrality")
    )


def hub_proteins(degrees: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("study_id").orderBy(F.col("degree").desc(), "node")
    ranked = degrees.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("study_id", "rank", "node", "degree")


def components(sub: DataFrame) -> DataFrame:
    """(study_id, node, component, size) of each study's subnetwork."""
    return graph.connected_components(sub, ["study_id"])


def component_diameters(sub: DataFrame, comps: DataFrame) -> DataFrame:
    """(study_id, component, nodes, diameter) for every component of every subnetwork."""
    labelled = sub.join(
        comps.select("study_id", F.col("node").alias("node1"), "component"), ["study_id", "node1"]
    )
    diam = graph.diameters(labelled, ["study_id", "component"])
    sizes = comps.groupBy("study_id", "component").agg(F.count(F.lit(1)).alias("nodes"))
    return sizes.join(diam, ["study_id", "component"], "left").select(
        "study_id", "component", "nodes", F.coalesce("diameter", F.lit(0)).cast("int").alias("diameter")
    )


def connected_diameters(sub: DataFrame, comps: DataFrame) -> DataFrame:
    """(study_id, component, nodes, diameter) only for studies whose subnetwork is connected."""
    single = comps.groupBy("study_id").agg(F.count_distinct("component").alias("_n")).where(F.col("_n") == 1)
    connected_sub = sub.join(single.select("study_id"), "study_id", "left_semi")
    connected_comps = comps.join(single.select("study_id"), "study_id", "left_semi")
    return component_diameters(connected_sub, connected_comps)


def network_stats(studies: DataFrame, sub: DataFrame, comps: DataFrame, diameters: DataFrame) -> DataFrame:
    """One row per study: nodes, edges, mean degree, density, connectivity and diameter.

    ``diameters`` needs rows only for connected studies (see :func:`connected_diameters`).
    """
    edge_counts = sub.groupBy("study_id").agg(F.count(F.lit(1)).alias("edges"))
    node_counts = comps.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("nodes"), F.count_distinct("component").alias("_components")
    )
    single = diameters.groupBy("study_id").agg(F.max("diameter").alias("_diameter"))
    base = studies.select("study_id").join(edge_counts, "study_id", "left").join(node_counts, "study_id", "left")
    base = base.join(single, "study_id", "left")
    V = F.coalesce(F.col("nodes"), F.lit(0)).cast("long")
    E = F.coalesce(F.col("edges"), F.lit(0)).cast("long")
    connected = (V > 0) & (F.coalesce(F.col("_components"), F.lit(0)) == 1)
    return base.select(
        "study_id",
        V.alias("nodes"),
        E.alias("edges"),
        F.when(V > 0, 2.0 * E / V).alias("avg_degree"),
        F.when(V > 1, 2.0 * E / (V * (V - 1))).alias("density"),
        connected.alias("is_connected"),
        F.when(connected, F.col("_diameter")).cast("int").alias("diameter"),
    )
