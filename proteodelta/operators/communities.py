"""Densely linked modules of a network, by weighted modularity.

Modularity is high when links within modules outweigh what the strengths of their
nodes would give by chance. As in the Louvain method, nodes move to the neighbouring
module that gains most, modules then become the nodes of a smaller network, and so
on until nothing gains. Here all nodes look for a better module at once, but only
about half of them, by a hash, may move in a round, so that neighbours do not
keep swapping places. Weights are whole numbers and ties go to the least name,
so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proteodelta.sources.storage import rewritten

# Rounds of moves for each size of network, and times that modules are merged into nodes.
ROUNDS = 12
LEVELS = 20


def _spread(table: DataFrame) -> DataFrame:
    """Have ``table`` joined by shuffles: over many rounds, copies sent through the driver would add up."""
    return table.hint("merge")


def _moved(nodes: DataFrame, links: DataFrame, whole: int, turn: int) -> DataFrame:
    """One round: (node, strength, module, moves), where ``moves`` tells whether the node found a better module."""
    totals = nodes.groupBy("module").agg(F.sum("strength").alias("total"))
    near = links.join(_spread(nodes.select(F.col("node").alias("b"), "module")), "b").groupBy(F.col("a").alias("node"), "module").agg(F.sum("weight").alias("weight"))
    # A node without a link into its own module may still stay there.
    near = near.unionByName(nodes.select("node", "module", F.lit(0).cast("long").alias("weight")))
    near = near.groupBy("node", "module").agg(F.sum("weight").alias("weight")).join(_spread(totals), "module")
    own = nodes.select("node", "strength", F.col("module").alias("own"))
    others = F.col("total") - F.when(F.col("module") == F.col("own"), F.col("strength")).otherwise(0)
    gain = F.col("weight").cast("double") * whole - F.col("strength").cast("double") * others
    ranked = near.join(_spread(own), "node").select("node", "strength", "own", "module", gain.alias("gain"))
    best = ranked.groupBy("node", "strength", "own").agg(
        F.min(F.struct((-F.col("gain")).alias("loss"), "module")).alias("best"),
        F.max(F.when(F.col("module") == F.col("own"), F.col("gain"))).alias("stay"),
    )
    better = -F.col("best.loss") > F.col("stay")
    may_move = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    return best.select("node", "strength", F.when(better & may_move, F.col("best.module")).otherwise(F.col("own")).alias("module"), better.alias("moves"))


def modules(edges: DataFrame, scale: int = 1000) -> DataFrame:
    """(node, module, size) for every node of weighted edges (node1, node2, score); a module is named by its least node.

    Scores are taken in steps of 1 / ``scale``. Each pair of nodes has one edge, as from the cleaned interactions;
    edges from a node to itself, and those whose score rounds to zero, are left out.
    """
    weight = F.round(F.col("score") * scale).cast("long").alias("weight")
    pairs = edges.where("node1 != node2").select(F.col("node1").alias("a"), F.col("node2").alias("b"), weight).where("weight > 0")
    links = rewritten(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")))
    nodes = rewritten(links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("strength")).withColumn("module", F.col("node")))
    members = nodes.select("node", "module")
    whole = nodes.agg(F.sum("strength")).first()[0] or 0
    for _ in range(LEVELS):
        for turn in range(ROUNDS):
            nodes = rewritten(_moved(nodes, links, whole, turn))
            count = nodes.agg(F.count(F.lit(1)).alias("all"), F.count_if("moves").alias("moves"), F.count_if(F.col("node") != F.col("module")).alias("merged")).first()
            # The last few moves of a level are left to the next one, whose network is smaller.
            if count["moves"] <= (count["all"] // 10 if count["merged"] else 0):
                break
        if not count["merged"]:
            break
        renamed = nodes.select(F.col("node").alias("module"), F.col("module").alias("into"))
        members = rewritten(members.join(_spread(renamed), "module").select("node", F.col("into").alias("module")))
        for end in ("a", "b"):
            links = links.join(_spread(nodes.select(F.col("node").alias(end), F.col("module").alias("into"))), end).drop(end).withColumnRenamed("into", end)
        links = rewritten(links.where("a != b").groupBy("a", "b").agg(F.sum("weight").alias("weight")))
        nodes = rewritten(nodes.groupBy(F.col("module").alias("node")).agg(F.sum("strength").alias("strength")).withColumn("module", F.col("node")))
    named = members.groupBy("module").agg(F.min("node").alias("name"), F.count(F.lit(1)).alias("size"))
    return members.join(_spread(named), "module").select("node", F.col("name").alias("module"), "size")
