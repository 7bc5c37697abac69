"""PCA against NumPy, cohort geometry and average linkage on small inputs."""

from __future__ import annotations

import numpy as np
import pytest

from proteodelta.operators import matrix, ranking


def test_cohort_regression_and_ellipse(spark):
    pts = spark.createDataFrame([(1, "A", 0.0, 0.0), (1, "A", 1.0, 2.0), (1, "A", 2.0, 1.0), (1, "B", 5.0, 1.0)],
                                "study_id long, cohort string, pc1 double, pc2 double")
    reg = {r["cohort"]: r for r in matrix.cohort_regression(pts).collect()}
    assert set(reg) == {"A"}
    assert (reg["A"]["slope"], reg["A"]["intercept"], reg["A"]["x_from"], reg["A"]["x_to"]) == pytest.approx((0.5, 0.5, -1.0, 3.0))
    ell = matrix.cohort_ellipse(pts).first()
    assert (ell["width"], ell["height"], ell["angle"]) == pytest.approx((3.674235, 2.121320, 45.0), abs=1e-6)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(20, 2, size=(30, 6))
    rows = [(7, f"P{i}", None, *map(float, v), 3) for i, v in enumerate(values)]
    designed = spark.createDataFrame(rows, "study_id long, protein_id string, gene string, s1 double, s2 double, s3 double, r1 double, r2 double, r3 double, replicates int")
    pca = {r["sample"]: (r["pc1"], r["pc2"]) for r in matrix.pca_from_gram(matrix.gram_matrices(matrix.zscore_rows(designed))).collect()}
    x = values.T  # samples by proteins
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    u, s, _vt = np.linalg.svd(z, full_matrices=False)
    scores = u[:, :2] * s[:2]
    for j in range(2):
        col = scores[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            scores[:, j] = -col
    labels = ["SEN1", "SEN2", "SEN3", "RES1", "RES2", "RES3"]
    for i, lab in enumerate(labels):
        assert pca[lab] == pytest.approx(tuple(scores[i]), abs=1e-8)


def test_average_linkage_ties_and_names(spark):
    d = spark.createDataFrame(
        [(1, "a", "b", 1.0), (1, "a", "c", 4.0), (1, "b", "c", 4.0), (1, "a", "d", 6.0), (1, "b", "d", 6.0), (1, "c", "d", 1.0)],
        "study_id long, x string, y string, distance double",
    )
    got = [tuple(r)[1:] for r in matrix.average_linkage(d, "x", "y").orderBy("step").collect()]
    assert got == [(1, "a", "b", 1.0, 2), (2, "c", "d", 1.0, 2), (3, "a", "c", 5.0, 4)]


def designed_rows(spark, values, study=7):
    rows = [(study, f"P{i:03}", None, *map(float, v), 3) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "study_id long, protein_id string, gene string, s1 double, s2 double, s3 double, r1 double, r2 double, r3 double, replicates int")


def test_loadings_rebuild_the_scores(spark):
    values = np.random.default_rng(4).normal(20, 2, size=(40, 6))
    values[3] = 21.0  # a constant protein
    z = matrix.zscore_rows(designed_rows(spark, values))
    pca = matrix.pca_from_gram(matrix.gram_matrices(z))
    found = {(r.component, r.protein_id): r.loading for r in matrix.protein_loadings(z, pca).collect()}
    labels = ["SEN1", "SEN2", "SEN3", "RES1", "RES2", "RES3"]
    x = np.array([[r[f"z_{s}"] for s in labels] for r in z.orderBy("protein_id").collect()])
    scores = {r["sample"]: r for r in pca.collect()}
    for j in (1, 2):
        loading = np.array([found[j, f"P{i:03}"] for i in range(40)])
        assert (loading @ loading, loading[3]) == pytest.approx((1.0, 0.0))
        assert loading @ x == pytest.approx([scores[s][f"pc{j}"] for s in labels])


def test_one_varying_direction_has_no_second_component(spark):
    z = matrix.zscore_rows(designed_rows(spark, [[1, 2, 3, 4, 5, 6], [2, 4, 6, 8, 10, 12]]))
    found = matrix.protein_loadings(z, matrix.pca_from_gram(matrix.gram_matrices(z))).collect()
    assert {r.component for r in found} == {1}


def test_ranks_match_a_plain_sort(spark, monkeypatch):
    monkeypatch.setattr(ranking, "PARTS", 5)
    rng = np.random.default_rng(5)
    rows = [(g, f"id-{i:04}x", float(rng.choice([0, 0, 0.5, -0.5, rng.normal()]))) for g in (1, 2) for i in range(200)] + [(3, "b", 0.0), (3, "a", 0.0)]
    table = spark.createDataFrame(rows, "g int, id string, v double")
    found = sorted((r.g, r["rank"], r.id) for r in ranking.rank_by_size(table, ["g"], "v", "id").collect())
    ordered = sorted(rows, key=lambda r: (r[0], -abs(r[2]), r[1]))
    assert found == [(g, 1 + i - sum(r[0] < g for r in rows), name) for i, (g, name, _) in enumerate(ordered)]


def test_leaf_order_keeps_clusters_together(spark):
    merges = [(1, 1, "RES1", "RES2", 1.0, 2), (1, 2, "SEN1", "SEN2", 2.0, 2), (1, 3, "RES1", "SEN1", 3.0, 4),
              (2, 1, "a", "c", 1.0, 2), (2, 2, "a", "b", 2.0, 3)]
    items = [(1, "SEN1", 0), (1, "SEN2", 1), (1, "RES1", 3), (1, "RES2", 4), (2, "a", 3), (2, "b", 2), (2, "c", 1), (3, "only", 1)]
    found = matrix.leaf_order(spark.createDataFrame(merges, matrix.LINKAGE_SCHEMA), spark.createDataFrame(items, "study_id long, item string, priority int"))
    order = {}
    for r in found.orderBy("study_id", "position").collect():
        order.setdefault(r.study_id, []).append(r["item"])
    assert order == {1: ["RES1", "RES2", "SEN1", "SEN2"], 2: ["b", "c", "a"], 3: ["only"]}


def test_heatmap_has_each_place_once(spark):
    values = np.random.default_rng(6).normal(20, 2, size=(12, 6))
    top = designed_rows(spark, values).drop("replicates").selectExpr("*", "protein_id AS label", "int(substring(protein_id, 2)) + 1 AS rank")
    studies = spark.createDataFrame([(7, 3)], "study_id long, replicates int")
    cells = matrix.clustered_heatmap(matrix.top_protein_z(top, studies)).collect()
    assert sorted((r.row_position, r.column_position) for r in cells) == [(i, j) for i in range(1, 13) for j in range(1, 7)]
    assert len({(r.protein_id, r.row_position) for r in cells}) == 12


def test_distances_of_samples_and_proteins(spark):
    z = [(7, "a", *[1.0, 0.0, None, -1.0, 0.0, None]), (7, "b", *[0.0, 1.0, None, 0.0, -1.0, None])]
    columns = ", ".join(f"z_{s} double" for s in ("SEN1", "SEN2", "SEN3", "RES1", "RES2", "RES3"))
    top = spark.createDataFrame(z, f"study_id long, protein_id string, {columns}")
    samples = {(r.sample_a, r.sample_b): r.distance for r in matrix.sample_distances(top).collect()}
    root = 2**0.5
    assert samples == pytest.approx({("RES1", "RES2"): root, ("RES1", "SEN1"): 2.0, ("RES1", "SEN2"): root, ("RES2", "SEN1"): root,
                                     ("RES2", "SEN2"): 2.0, ("SEN1", "SEN2"): root})
    assert [tuple(r) for r in matrix.protein_distances(top).collect()] == [(7, "a", "b", 2.0)]
