"""Differential statistics on small hand-checkable rows, including odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from proteodelta.functions.numeric import coerce_double
from proteodelta.operators import differential as de_ops

SCHEMA = "study_id long, protein_id string, gene string, s1 double, s2 double, s3 double, r1 double, r2 double, r3 double"


def de_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["protein_id"]: r for r in de_ops.paired_statistics(de_ops.condition_means(df)).collect()}


def test_paired_t_cases(spark):
    out = de_rows(spark, [
        (1, "a", "G", 10.0, 10.0, 10.0, 11.0, 12.0, 13.0),
        (1, "b", "G", 10.0, 10.0, 10.0, 11.0, 13.0, None),
        (1, "c", "G", 1.0, 2.0, 3.0, 2.0, 3.0, 4.0),
        (1, "d", "G", 1.0, 2.0, 3.0, 1.0, 2.0, 3.0),
        (1, "e", "G", 1.0, None, None, 2.0, 5.0, None),
        (1, "f", None, None, None, None, None, None, None),
    ])
    assert out["a"]["mean_r"] - out["a"]["mean_s"] == pytest.approx(2.0)
    assert out["a"]["t"] == pytest.approx(3.464102, abs=1e-6)
    assert out["a"]["p_value"] == pytest.approx(0.074180, abs=1e-6)
    assert (out["b"]["n_pairs"], out["b"]["df"]) == (2, 1)
    assert out["b"]["t"] == pytest.approx(2.0)
    assert out["b"]["p_value"] == pytest.approx(0.295167, abs=1e-6)
    assert out["c"]["p_value"] == 0.0 and math.isinf(out["c"]["t"])
    assert out["d"]["p_value"] is None and out["d"]["t"] is None
    assert out["e"]["p_value"] is None and out["e"]["n_pairs"] == 1
    assert out["f"]["mean_s"] is None and out["f"]["n_pairs"] == 0 and out["f"]["mean_diff"] is None


def test_swapping_conditions_negates_fold_change_and_keeps_p(spark):
    rows = [(1, "a", "G", 20.1, 21.3, 19.8, 22.0, 23.5, 21.1), (1, "b", "G", 5.0, 6.0, None, 4.0, 4.5, 7.0)]
    swapped = [(s, p, g, r1, r2, r3, s1, s2, s3) for s, p, g, s1, s2, s3, r1, r2, r3 in rows]
    a = de_ops.differential_expression(spark.createDataFrame(rows, SCHEMA)).collect()
    b = {r["protein_id"]: r for r in de_ops.differential_expression(spark.createDataFrame(swapped, SCHEMA)).collect()}
    for r in a:
        assert b[r["protein_id"]]["log2fc"] == pytest.approx(-r["log2fc"])
        assert b[r["protein_id"]]["p_value"] == pytest.approx(r["p_value"])


def test_welch_case(spark):
    df = spark.createDataFrame([(1, "a", "G", 1.0, 2.0, 3.0, 2.0, 4.0, 6.0), (1, "z", "G", 1.0, 1.0, 1.0, 2.0, 2.0, 2.0)], SCHEMA)
    out = {r["protein_id"]: r for r in de_ops.welch_ttest(df).collect()}
    assert abs(out["a"]["welch_t"]) == pytest.approx(1.549193, abs=1e-6)
    assert out["a"]["welch_df"] == pytest.approx(2.941176, abs=1e-6)
    assert out["a"]["welch_p"] == pytest.approx(0.220881, abs=1e-6)
    assert out["z"]["welch_p"] is None


def test_classification_cases(spark):
    df = spark.createDataFrame(
        [(0.01, 0.8), (0.01, -0.7), (0.2, 1.0), (0.01, 0.3), (0.01, 0.585), (0.1, 1.0), (0.01, None), (None, 2.0)],
        "p_value double, log2fc double",
    )
    got = [r["category"] for r in de_ops.classify(df).collect()]
    assert got == ["Upregulated", "Downregulated", "Nonsignificant", "Nonsignificant", "Upregulated",
                   "Nonsignificant", "Nonsignificant", "Nonsignificant"]


def test_strict_numeric_coercion(spark):
    texts = ["22.5", " 24.1 ", "2.08e+01", "0", "-1.5", ".5", "+3", "NaN", "inf", "", "1,234", "#N/A", "n.d.",
             "Filtered", "1.5d", None, "\t7\n"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(coerce_double(F.col("x"))).collect()]
    assert got == [22.5, 24.1, 20.8, 0.0, -1.5, 0.5, 3.0, None, None, None, None, None, None, None, None, None, 7.0]


def brute_bh(ps):
    valid = [p for p in ps if p is not None]
    m = len(valid)
    out = []
    for p in ps:
        if p is None:
            out.append(None)
            continue
        best = 1.0
        for q in valid:
            if q >= p:
                f = sum(1 for x in valid if x <= q)
                best = min(best, q * m / f)
        out.append(best)
    return out
