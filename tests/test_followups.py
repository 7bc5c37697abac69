"""Pooled tests, corrected exports and protein annotation on small worked cases."""

from __future__ import annotations

import pytest

from proteodelta.operators import enrichment
from proteodelta.plans import jobs


def test_corrections_end_in_the_current_results(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = jobs.correction_impact(spark, folder).collect()
    current = {(r.study_id, r.protein_id): (r.log2fc, r.p_value, r.category) for r in jobs.protein_categories(spark, folder).collect()}
    assert rows and all(r.exports > 1 and r.changed == (r.category_before != r.category_after) for r in rows)
    assert all(current[r.study_id, r.protein_id] == (r.log2fc_after, r.p_value_after, r.category_after) for r in rows)


def test_annotation_lists_terms_in_order(spark):
    sig = spark.createDataFrame([(1, "p", " tp53;x", 1.0), (1, "q", None, 2.0)], "study_id long, protein_id string, gene string, log2fc double")
    proteins = spark.createDataFrame([("p", "guard")], "protein_id string, description string")
    terms = [(enrichment.PROCESS_LIBRARY, "b", "TP53"), (enrichment.PROCESS_LIBRARY, "a", "TP53"), (enrichment.COMPONENT_LIBRARY, "c", "X")]
    members = spark.createDataFrame(terms, "library string, term string, gene string")
    found = enrichment.protein_function_annotation(sig, proteins, members).orderBy("protein_id").collect()
    assert [tuple(r) for r in found] == [(1, "p", " tp53;x", 1.0, "guard", ["a", "b"], [], []), (1, "q", None, 2.0, None, [], [], [])]
