"""Modules of networks in which they were planted."""

from __future__ import annotations

import random

from proteodelta.operators import communities
from proteodelta.operators.communities import modules


def test_planted_modules_are_found_and_reruns_agree(spark):
    rng = random.Random(9)
    groups = [[f"{g}{i:02}" for i in range(12)] for g in "abcdef"]
    edges = {(x, y): 0.9 for own in groups for x in own for y in own if x < y and rng.random() < 0.7}
    for own in groups:
        edges |= {(x, y): 0.9 for x, y in zip(own, own[1:])}
    for _ in range(20):
        one, other = sorted(rng.sample(range(6), 2))
        edges[rng.choice(groups[one]), rng.choice(groups[other])] = 0.7
    rows = [(*sorted(pair), score) for pair, score in edges.items()] + [("x", "x", 0.9), ("y", "z", 0.8)]
    table = spark.createDataFrame(rows, "node1 string, node2 string, score double")
    found = {tuple(r) for r in modules(table).collect()}
    assert found == {(node, own[0], 12) for own in groups for node in own} | {("y", "y", 2), ("z", "y", 2)}
    assert {tuple(r) for r in modules(table.repartition(7)).collect()} == found


def test_network_without_edges(spark):
    assert modules(spark.createDataFrame([], "node1 string, node2 string, score double")).collect() == []


def test_rounds_send_no_table_through_the_driver(spark):
    links = spark.createDataFrame([("A", "B", 900), ("B", "A", 900)], "a string, b string, weight long")
    nodes = spark.createDataFrame([("A", 900, "A"), ("B", 900, "B")], "node string, strength long, module string")
    plan = communities._moved(nodes, links, 1800, 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
