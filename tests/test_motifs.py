"""Motif scanning against Python's re.finditer, and the heuristic score cases."""

from __future__ import annotations

import random
import re

import pytest

from proteodelta.operators import motifs


def test_examples(spark):
    seqs = spark.createDataFrame([("A", "SSSSSSS", 7), ("B", "RRRRPA", 6), ("C", "KWKYKA", 6)], "gene string, sequence string, length int")
    pos = {(r["gene"], r["motif"]): r["positions"] for r in motifs.motif_positions(seqs).collect()}
    assert pos[("A", "CK1")] == [0, 3]
    assert pos[("B", "SH3")] == [1]
    assert pos[("C", "KAc")] == [4]


def test_random_sequences_match_finditer(spark):
    rng = random.Random(7)
    letters = "ACDEFGHIKLMNPQRSTVWY"
    rows = [(f"G{i}", "".join(rng.choice("RKSTPQLAYEG" if i % 2 else letters) for _ in range(rng.randint(1, 300)))) for i in range(60)]
    seqs = spark.createDataFrame([(g, s, len(s)) for g, s in rows], "gene string, sequence string, length int")
    hits = {(r["gene"], r["motif"]): r for r in motifs.motif_hits(seqs).collect()}
    pos = {(r["gene"], r["motif"]): r["positions"] for r in motifs.motif_positions(seqs).collect()}
    for gene, seq in rows:
        for name, pattern, _role in motifs.CATALOG:
            starts = [m.start() for m in re.finditer(pattern, seq)]
            assert hits[(gene, name)]["hits"] == len(starts)
            assert hits[(gene, name)]["density"] == pytest.approx(len(starts) / len(seq) * 1000)
            assert pos.get((gene, name), []) == starts


def test_gene_sequences_cleaning(spark):
    proteins = spark.createDataFrame(
        [("P1", " g1 ", "acd\nef*"), ("P2", "G1", "ACDE"), ("P3", "G2", None), ("P4", None, "AAA"), ("P0", "G3", "MK"), ("P9", "g3", "MK")],
        "protein_id string, gene string, sequence string",
    )
    got = {r["gene"]: (r["protein_id"], r["sequence"], r["length"]) for r in motifs.gene_sequences(proteins).collect()}
    assert got == {"G1": ("P1", "ACDEF", 5), "G3": ("P0", "MK", 2)}


def test_heuristic_cases(spark):
    totals = spark.createDataFrame(
        [(1, "A", 15, 30, 20, 100), (1, "B", 40, 30, 90, 100), (1, "C", 3, 5, 0, 10), (1, "D", 0, 5, 0, 10)],
        "study_id long, motif string, sig_count long, sig_proteins long, bg_count long, bg_proteins long",
    )
    out = {r["motif"]: r for r in motifs.heuristic_scores(totals).collect()}
    assert out["A"]["odds_ratio"] == pytest.approx(4.0, abs=1e-6) and out["A"]["p_value"] == pytest.approx(0.917915, abs=1e-6)
    assert out["B"]["odds_ratio"] == pytest.approx(-0.444445, abs=1e-6) and out["B"]["p_value"] == pytest.approx(0.772699, abs=1e-6)
    assert out["C"]["odds_ratio"] == float("inf")
    assert out["D"]["odds_ratio"] is None


def test_motifs_by_direction(spark):
    # Three of four genes that went up carry WW, one of four that went down does.
    genes = [("UA", 1.0, "PPY"), ("UB", 1.0, "APPP"), ("UC", 2.0, "PPP"), ("UD", 1.0, "A"), ("DA", -1.0, "PPY"), ("DB", -1.0, "A"), ("DC", -2.0, "A"), ("DD", -1.0, "G")]
    seqs = spark.createDataFrame([(g, s, len(s)) for g, _, s in genes], "gene string, sequence string, length int")
    changes = [(1, g, fc) for g, fc, _ in genes] + [(2, g, -fc) for g, fc, _ in genes] + [(3, "UA", 1.0), (1, "UNKNOWN", 1.0), (1, "U", 1.0)]
    rows = motifs.fisher_by_direction(spark.createDataFrame(changes, "study_id long, gene string, log2fc double"), seqs).collect()
    assert {(r.study_id, r.motif) for r in rows} == {(s, m[0]) for s in (1, 2) for m in motifs.CATALOG}
    one, two = (next(r for r in rows if r.study_id == s and r.motif == "WW") for s in (1, 2))
    assert (one.up_with, one.up_genes, one.down_with, one.down_genes, one.odds_ratio) == (3, 4, 1, 4, 9.0)
    assert (one.p_value, two.p_value) == pytest.approx((0.485714, 0.485714), abs=1e-6)


def test_leading_motif_falls_back(spark):
    scores = spark.createDataFrame([(1, "WW", 0.5), (1, "CK1", 0.5), (1, "PKA", 0.9), (2, "SH2", None)], "study_id long, motif string, p_value double")
    found = motifs.leading_motif(scores, spark.createDataFrame([(1,), (2,), (3,)], "study_id long"))
    assert sorted(map(tuple, found.collect())) == [(1, "CK1", "[ST][ST][ST]"), (2, "PKA", "[RS][KR][T][S]"), (3, "PKA", "[RS][KR][T][S]")]


def test_totals_sum_genes_with_all_motifs_side_by_side(spark):
    seqs = spark.createDataFrame([("A", "LALLAL", 6), ("B", "LALA", 4), ("C", "YEYDYE", 6)], "gene string, sequence string, length int")
    groups = spark.createDataFrame([(1, "A", "foreground"), (1, "B", "foreground"), (1, "C", "background"), (2, "C", "background")], "study_id long, gene string, grp string")
    totals = motifs.motif_totals(groups, motifs.scan(seqs))
    rows = {(r.study_id, r.motif): tuple(r)[2:] for r in totals.collect()}
    assert len(rows) == 2 * len(motifs.CATALOG)
    assert rows[1, "UBA"] == (3, 2, pytest.approx((2000 / 6 + 250) / 2), 0, 1, 0.0)
    assert rows[2, "SH2"] == (0, 0, None, 3, 1, 500.0)
    # One row per study and group, not one per gene and motif, is summed up across tasks.
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_every_sequence_is_cleaned_once(spark):
    proteins = spark.createDataFrame(
        [("P1", "a1", " mk t**"), ("P2", "A1", "MKTA"), ("P3", "B1", "**"), ("P4", "C1", None), ("P5", "C1", "m*k*")],
        "protein_id string, gene string, sequence string",
    )
    sequences = motifs.gene_sequences(proteins)
    assert _optimized(sequences).count(r"\s+") == 1
    assert sorted(map(tuple, sequences.collect())) == [("A1", "P2", "MKTA", 4), ("C1", "P5", "M*K", 3)]


def test_positions_take_two_searches_for_each_motif(spark):
    sequences = spark.createDataFrame([("A1", "P1", "KAKAGKSPPRKKPA", 14)], "gene string, protein_id string, sequence string, length int")
    groups = spark.createDataFrame([(1, "A1", "foreground")], "study_id long, gene string, grp string")
    table = motifs.motif_matrix(groups, sequences)
    assert _optimized(table).count("[RS][KR][T][S]") == 2
    row = table.first()
    assert (row["kac_positions"], row["sh3_positions"], row["pka_count"], row["pka_positions"]) == ("0;2;5;10", "9", 0, "")
