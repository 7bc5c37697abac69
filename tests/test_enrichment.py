"""Gene cleaning and the hypergeometric tail against exact fractions."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from proteodelta.functions.stats import hypergeom_upper_tail
from proteodelta.operators import enrichment as enr


def exact_tail(N, K, n, k):
    total = Fraction(0)
    for i in range(k, min(K, n) + 1):
        total += Fraction(math.comb(K, i) * math.comb(N - K, n - i), math.comb(N, n))
    return total


def test_significant_gene_list_cleans_symbols(spark):
    rows = [(1, "tp53; Brca1"), (1, "TP53"), (1, "x"), (1, None), (1, " nan "), (1, "\tegfr\t;;"), (2, "NaN; ")]
    sig = spark.createDataFrame(rows, "study_id long, gene string")
    got = sorted((r["study_id"], r["gene"]) for r in enr.significant_gene_list(sig).collect())
    assert got == [(1, "BRCA1"), (1, "EGFR"), (1, "TP53"), (1, "X")]


@pytest.mark.parametrize(
    "N,K,n,k",
    [(20, 5, 4, 3), (20, 5, 4, 0), (20, 5, 4, 4), (260, 40, 24, 2), (260, 98, 24, 16), (5000, 1500, 300, 120), (10, 10, 10, 10)],
)
def test_hypergeometric_tail_matches_fractions(spark, N, K, n, k):
    df = spark.createDataFrame([(N, K, n, k)], "population long, marked long, drawn long, overlap long")
    got = df.select(
        hypergeom_upper_tail(F.col("overlap"), F.col("population"), F.col("marked"), F.col("drawn"))
    ).first()[0]
    assert got == pytest.approx(float(exact_tail(N, K, n, k)), rel=1e-10, abs=1e-300)


def test_over_representation_case(spark):
    # 20 library genes; the term holds 5 of them; the query has 4 genes, 3 in the term.
    library = [f"G{i}" for i in range(20)]
    pathways = spark.createDataFrame(
        [("lib", "T", library[:5]), ("lib", "U", library[5:])],
        "library string, term string, genes array<string>",
    )
    membership = enr.gene_set_membership(pathways)
    genes = spark.createDataFrame([(1, g) for g in ["G0", "G1", "G2", "G10"]], "study_id long, gene string")
    out = {r["term"]: r for r in enr.over_representation(genes, membership).collect()}
    assert out["T"]["overlap"] == "3/5"
    assert out["T"]["p_value"] == pytest.approx(31 / 969, rel=1e-12)
    assert out["T"]["odds_ratio"] == pytest.approx(21.0)
    assert out["T"]["universe_size"] == 20 and out["T"]["query_size"] == 4
