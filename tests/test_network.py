"""Graph algorithms against plain breadth-first search on small graphs."""

from __future__ import annotations

import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from proteodelta.operators import graph, network


def edges_df(spark, pairs, group=1):
    return spark.createDataFrame([(group, a, b) for a, b in pairs], "study_id long, node1 string, node2 string")


def bfs_all(adj, src):
    dist = {src: 0}
    q = deque([src])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def brute(pairs):
    adj = {}
    for a, b in pairs:
        if a == b:
            continue
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    comp, diam = {}, {}
    for node in adj:
        d = bfs_all(adj, node)
        root = min(d)
        comp[node] = root
        diam[root] = max(diam.get(root, 0), max(d.values()))
    return comp, diam


def test_path_and_two_pairs(spark):
    path = edges_df(spark, [("A", "B"), ("B", "C"), ("C", "D")], 1).unionByName(edges_df(spark, [("A", "B"), ("C", "D")], 2))
    comps = network.components(path)
    studies = spark.createDataFrame([(1,), (2,), (3,)], "study_id long")
    stats = {r["study_id"]: r for r in network.network_stats(studies, path, comps, network.connected_diameters(path, comps)).collect()}
    s1 = stats[1]
    assert (s1["nodes"], s1["edges"], s1["avg_degree"], s1["density"], s1["is_connected"], s1["diameter"]) == (4, 3, 1.5, 0.5, True, 3)
    assert (stats[2]["is_connected"], stats[2]["diameter"]) == (False, None)
    assert (stats[3]["nodes"], stats[3]["edges"], stats[3]["avg_degree"], stats[3]["is_connected"]) == (0, 0, None, False)


@pytest.mark.parametrize("seed", [1, 2])
def test_components_and_diameters_match_bfs(spark, seed):
    rng = random.Random(seed)
    nodes = [f"N{i:02d}" for i in range(40)]
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
    pairs += [(b, a) for a, b in pairs[:10]]  # both directions and repeats
    df = edges_df(spark, pairs)
    comp, diam = brute(pairs)
    got = {r["node"]: r["component"] for r in graph.connected_components(df, ["study_id"]).collect()}
    assert got == comp
    labelled = df.join(spark.createDataFrame(list(comp.items()), "node1 string, component string"), "node1")
    got_d = {r["component"]: r["diameter"] for r in graph.diameters(labelled, ["study_id", "component"]).collect()}
    assert got_d == {c: d for c, d in diam.items() if d > 0}


def test_interaction_edges_merge_directions(spark):
    links = spark.createDataFrame(
        [("a", "B", 0.5), ("b", "A", 0.8), ("A ", "b", 0.1), ("C", "c", 0.9), ("c", "d", 0.7)],
        "name_a string, name_b string, tscore double",
    )
    got = sorted(tuple(r) for r in network.interaction_edges(links).collect())
    assert got == [("A", "B", 0.8), ("C", "D", 0.7)]
    swapped = links.select(F.col("name_b").alias("name_a"), F.col("name_a").alias("name_b"), "tscore")
    assert sorted(tuple(r) for r in network.interaction_edges(swapped).collect()) == got


def test_gene_fold_change_takes_least(spark):
    sig = spark.createDataFrame([(1, "G", 2.0), (1, "g; H", -1.0)], "study_id long, gene string, log2fc double")
    got = sorted(tuple(r) for r in network.gene_fold_changes(sig).collect())
    assert got == [(1, "G", -1.0), (1, "H", -1.0)]
