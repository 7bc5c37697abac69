"""Connected components against a plain search on small graphs."""

from __future__ import annotations

import random

import pytest

from proteodelta.operators.graph import connected_components


def plain_components(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return out


def test_two_nodes_that_meet_in_a_greater_one(spark):
    edges = spark.createDataFrame([("A", "C"), ("B", "C")], "node1 string, node2 string")
    rows = {tuple(r) for r in connected_components(edges).collect()}
    assert rows == {("A", "A", 3), ("B", "A", 3), ("C", "A", 3)}


def test_many_random_graphs_at_once(spark):
    rng = random.Random(5)
    graphs = {0: [(i, 99) for i in range(6)]}  # a star whose hub sorts last
    for g in range(1, 300):
        n = rng.randint(3, 12)
        graphs[g] = [tuple(rng.sample(range(n), 2)) for _ in range(rng.randint(1, n + 2))]
    rows = [(g, a, b) for g, edges in graphs.items() for a, b in edges]
    found = connected_components(spark.createDataFrame(rows, "graph int, node1 int, node2 int"), ["graph"]).collect()
    assert len(found) == len({(r.graph, r.node) for r in found})
    for g, edges in graphs.items():
        assert {r.node: r.component for r in found if r.graph == g} == plain_components(edges)


@pytest.mark.parametrize("value", [20.1, 24.6, 21.35])
def test_equal_values_have_no_spread(spark, value):
    from proteodelta.operators.differential import paired_t_table, welch_ttest

    schema = "study_id long, protein_id string, s1 double, s2 double, s3 double, r1 double, r2 double, r3 double"
    equal = spark.createDataFrame([(1, "P", 0.0, 0.0, 0.0, value, value, value)], schema)
    assert paired_t_table(equal).first().t == float("inf")
    assert paired_t_table(equal).first().p_value == 0.0
    assert welch_ttest(equal).first().welch_t is None
