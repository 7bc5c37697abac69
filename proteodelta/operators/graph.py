"""Distributed graph algorithms over edge DataFrames, one graph per group.

A graph is an edge table ``(*group, node1, node2)``; many graphs (one per
study, say) are processed together by carrying the group columns through
every join. Both algorithms iterate on the driver with a bounded number of
rounds and cut lineage through ``DataFrame.checkpoint`` in the shared
checkpoint folder, so a lost executor only recomputes one round.

* Connected components use the alternating large-star / small-star rounds of
  Kiveris et al. (2014): each round is a min-aggregation and a join, and the
  number of rounds grows with the logarithm of the component size rather than
  its diameter. The result names each component by its least node.
* Diameters come from bounds on each node's eccentricity, its distance to the
  farthest node. A breadth-first search from a node that is e steps from its
  farthest, and d from some other, bounds the other's eccentricity by
  max(d, e - d) and e + d (Takes and Kosters, 2013). Each round searches from 64
  promising nodes of every graph at once, one bit of a ``long`` for each, and then
  drops all nodes that cannot lie farther out than what was found. Large networks
  take a few rounds, and no round holds more than one row for each node and level.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proteodelta.sources.storage import materialize as _checkpointed
from proteodelta.sources.storage import rewritten

MAX_ROUNDS = 10_000
# Nodes of each graph from which a round searches: bits of a long.
SOURCES = 64


def _undirected(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Edges as (group, a, b) with a < b, no self-loops, no repeats."""
    return (
        edges.where(F.col("node1") != F.col("node2"))
        .select(*group, F.least("node1", "node2").alias("a"), F.greatest("node1", "node2").alias("b"))
        .distinct()
    )


def _large_star(e: DataFrame, group: list[str]) -> DataFrame:
    both = e.select(*group, F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(*group, F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = both.groupBy(*group, "u").agg(F.min("v").alias("mv")).withColumn("m", F.least("u", "mv"))
    out = both.join(m.select(*group, "u", "m"), [*group, "u"]).where(F.col("v") > F.col("u"))
    return (
        out.select(*group, F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _small_star(e: DataFrame, group: list[str]) -> DataFrame:
    # Orient every edge from its greater to its lesser endpoint.
    d = e.select(*group, F.col("b").alias("u"), F.col("a").alias("v"))
    m = d.groupBy(*group, "u").agg(F.min("v").alias("m"))
    to_neighbours = d.join(m, [*group, "u"]).select(*group, "v", "m")
    out = to_neighbours.select(*group, F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b")).unionByName(
        m.select(*group, F.col("m").alias("a"), F.col("u").alias("b"))
    )
    return out.where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(e: DataFrame, group: list[str]) -> bool:
    """True when every node is either a root or the leaf of exactly one root."""
    leaves = e.select(*group, F.col("b").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("root"))
    roots = e.select(*group, F.col("a").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("root"))
    ends = leaves.unionByName(roots).groupBy(*group, "node").agg(F.sum("leaf").alias("leaf"), F.max("root").alias("root"))
    return ends.where((F.col("leaf") > 0) & (F.col("leaf") + F.col("root") > 1)).isEmpty()


def connected_components(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(group..., node, component, size): component = least node reachable, size = its nodes."""
    group = list(group)
    e = _checkpointed(_undirected(edges, group))
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(e, group):
            break
        e = _checkpointed(_small_star(_large_star(e, group), group))
    else:
        raise RuntimeError("connected components did not converge")
    # In a star forest every edge joins a leaf (b) to its component's root (a).
    leaves = e.select(*group, F.col("b").alias("node"), F.col("a").alias("component"))
    roots = e.select(*group, F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    labelled = leaves.unionByName(roots)
    sizes = labelled.groupBy(*group, "component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, [*group, "component"]).select(*group, "node", "component", "size")


def node_degrees(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(group..., node, degree) over undirected, de-duplicated edges."""
    group = list(group)
    e = _undirected(edges, group)
    ends = e.select(*group, F.explode(F.array("a", "b")).alias("node"))
    return ends.groupBy(*group, "node").agg(F.count(F.lit(1)).alias("degree"))


def _search(sources: DataFrame, adj: DataFrame, group: list[str]) -> list[DataFrame]:
    """Breadth-first search from some nodes of every graph: for each level, (group..., node, new).

    ``new`` has a bit for each source that reaches the node at that level and not before.
    """
    state = rewritten(sources.groupBy(*group, "node").agg(F.bit_or("bit").alias("new")).withColumn("seen", F.col("new")))
    levels = []
    zero = F.lit(0).cast("long")
    for _ in range(MAX_ROUNDS):
        frontier = state.where("new != 0").select(*group, "node", "new")
        if frontier.isEmpty():
            return levels
        levels.append(frontier)
        spread = frontier.withColumnRenamed("node", "u").join(adj, [*group, "u"])
        spread = spread.groupBy(*group, F.col("v").alias("node")).agg(F.bit_or("new").alias("reached"))
        seen, reached = F.coalesce("seen", zero), F.coalesce("reached", zero)
        state = rewritten(state.drop("new").join(spread, [*group, "node"], "full_outer").select(
            *group, "node", reached.bitwiseAND(F.bitwise_not(seen)).alias("new"), seen.bitwiseOR(reached).alias("seen")
        ))
    raise RuntimeError("breadth-first search did not end")


def _promising(nodes: DataFrame, group: list[str]) -> DataFrame:
    """(group..., node, bit): half the sources may lie farthest out, the others in the middle of their graph."""
    picked, half = [], SOURCES // 2
    for first, order in ((0, [F.desc("high"), F.desc("degree"), "node"]), (half, ["low", F.desc("degree"), "node"])):
        # Only the first rows of each task's share go on to the sort of a group.
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_rank") - 1 + first).cast("int"))
        picked.append(nodes.withColumn("_rank", rank).where(F.col("_rank") <= half).select(*group, "node", bit.alias("bit")))
    return picked[0].unionByName(picked[1])


def diameters(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(group..., diameter): greatest shortest-path length (in hops) within each group.

    A group should be one connected graph (e.g. a study and component); for a
    disconnected group the value is the greatest finite distance. Graphs without
    an edge between two nodes have no row.
    """
    group = list(group)
    if not group:
        return diameters(edges.withColumn("_graph", F.lit(0)), ["_graph"]).drop("_graph")
    e = _undirected(edges, group)
    adj = _checkpointed(e.select(*group, F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(*group, F.col("b").alias("u"), F.col("a").alias("v"))
    ))
    unbounded = F.lit(1 << 30)
    nodes = _checkpointed(adj.groupBy(*group, F.col("u").alias("node")).agg(F.count(F.lit(1)).alias("degree")).withColumns(
        {"low": F.lit(0), "high": unbounded}
    ))
    found = nodes.select(*group).distinct().withColumn("diameter", F.lit(0))
    while not nodes.isEmpty():
        levels = [level.withColumn("d", F.lit(d)) for d, level in enumerate(_search(_promising(nodes, group), adj, group))]
        # A source's eccentricity is the last level at which it reaches a node.
        ends = [level.groupBy(*group, "d").agg(F.bit_or("new").alias("new")) for level in levels]
        bits = F.explode(F.sequence(F.lit(0), F.lit(SOURCES - 1))).alias("source")
        reached = reduce(DataFrame.unionByName, ends).select(*group, "d", "new", bits).where(F.expr("shiftright(new, source) & 1") == 1)
        ecc = reached.groupBy(*group, "source").agg(F.max("d").alias("e"))
        ecc = _checkpointed(ecc.groupBy(*group).agg(F.collect_list(F.struct("source", "e")).alias("ecc"), F.max("e").alias("farthest")))
        found = _checkpointed(found.join(ecc.select(*group, "farthest"), group, "left").select(
            *group, F.greatest("diameter", F.coalesce("farthest", F.lit(0))).alias("diameter")
        ))
        own = F.expr("filter(ecc, s -> shiftright(new, s.source) & 1 = 1)")
        bounds = reduce(DataFrame.unionByName, levels).join(ecc, group).select(
            *group, "node",
            F.array_max(F.transform(own, lambda s: F.greatest(F.col("d"), s["e"] - F.col("d")))).alias("_low"),
            F.array_min(F.transform(own, lambda s: s["e"] + F.col("d"))).alias("_high"),
        ).groupBy(*group, "node").agg(F.max("_low").alias("_low"), F.min("_high").alias("_high"))
        closer = nodes.join(bounds, [*group, "node"], "left").select(
            *group, "node", "degree",
            F.greatest("low", F.coalesce("_low", "low")).alias("low"), F.least("high", F.coalesce("_high", "high")).alias("high"),
        )
        nodes = _checkpointed(closer.join(found, group).where("high > diameter").drop("diameter"))
    return found
