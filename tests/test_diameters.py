"""Diameters against a plain search from every node."""

from __future__ import annotations

import random

from proteodelta.operators import graph


def plain_diameter(edges) -> int:
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    farthest = 0
    for start in near:
        steps, todo = {start: 0}, [start]
        for v in todo:
            for w in near[v] - steps.keys():
                steps[w] = steps[v] + 1
                todo.append(w)
        farthest = max(farthest, *steps.values())
    return farthest


def test_diameters_match_a_search_from_every_node(spark, monkeypatch):
    monkeypatch.setattr(graph, "SOURCES", 4)
    rng = random.Random(8)
    graphs = {
        "path": [(i, i + 1) for i in range(9)],
        "ring": [(i, (i + 1) % 8) for i in range(8)],
        "star": [(0, i) for i in range(1, 20)],
        "two parts": [(0, 1), (1, 2), (10, 11), (11, 12), (12, 13)],
        "pair, repeated": [(1, 2), (2, 1), (1, 1)],
    }
    for g in range(100):
        # A tree with a few further edges, connected.
        n = rng.randint(2, 25)
        graphs[f"random {g}"] = [(i, rng.randrange(i)) for i in range(1, n)] + [tuple(rng.sample(range(n), 2)) for _ in range(n // 9)]
    rows = [(g, a, b) for g, edges in graphs.items() for a, b in edges]
    found = graph.diameters(spark.createDataFrame(rows, "graph string, node1 int, node2 int"), ["graph"])
    assert {r.graph: r.diameter for r in found.collect()} == {g: plain_diameter(edges) for g, edges in graphs.items()}


def test_graphs_without_edges(spark):
    loops = spark.createDataFrame([(1, 1), (2, 2)], "node1 int, node2 int")
    assert graph.diameters(loops).collect() == []
