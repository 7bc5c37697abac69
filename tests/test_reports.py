"""Text files in, result tables out and back, and reports that join several analyses."""

from __future__ import annotations

import pytest

from proteodelta.operators import enrichment, network
from proteodelta.plans import jobs, reports
from proteodelta.sources import sinks, textfiles


def write(folder, name: str, text: str) -> str:
    (folder / name).write_text(text)
    return str(folder / name)


def test_interaction_lines_need_eleven_fields(spark, tmp_path):
    def line(a: str, b: str, score: str, fields: int = 13) -> str:
        return "\t".join(["1.x", "1.y", a, b, *["0"] * (fields - 5), score])

    head = line("name_a", "name_b", "tscore")
    folder = tmp_path / "links"
    folder.mkdir()
    write(folder, "a.tsv", "\n".join([head, line("A", "b ", "0.9"), line("A", "C", "0.8", 10), line("A", "D", "none"), ""]))
    write(folder, "b.tsv", "\r\n".join([head, line("E", "F", "0.5", 11)]))
    found = {tuple(r) for r in textfiles.read_interaction_lines(spark, str(folder)).collect()}
    assert found == {("A", "b ", 0.9), ("A", "D", None), ("E", "F", 0.5)}
    empty = write(tmp_path, "empty.tsv", "")
    assert textfiles.read_interaction_lines(spark, empty).count() == 0


def test_interaction_lines_are_split_once(spark, tmp_path):
    path = write(tmp_path, "links", "\t".join("abcdefghijklm") + "\n")
    edges = network.interaction_edges(textfiles.read_interaction_lines(spark, path), "score")
    assert edges._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_gene_set_lines(spark, tmp_path):
    path = write(tmp_path, "sets", "Repair (P1)\t\tabc\t DEF\n\nNone (P2)\tno members\nBare (P3)\n")
    found = [tuple(r) for r in textfiles.read_gene_set_lines(spark, path, "lib").collect()]
    assert found == [("lib", "Repair (P1)", "", ["abc", " DEF"]), ("lib", "None (P2)", "no members", []), ("lib", "Bare (P3)", None, [])]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_tables_read_back_as_written_and_are_built_once(spark, tmp_path, fmt):
    rows = [(1, ' a "quoted", text ', 0.1, True), (2, "x", float("inf"), None), (None, None, None, False), (3, 'back\\slash"', 1e-300, True)]
    table = spark.createDataFrame(rows, "n long, t string, x double, b boolean")
    built = []

    def build():
        built.append(1)
        return table

    for _ in range(2):
        back = sinks.stored(spark, str(tmp_path / "t"), build, fmt)
        assert back.schema == table.schema
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert len(built) == 1


def test_lists_become_text_in_csv(spark, tmp_path):
    table = spark.createDataFrame([(1, ["A", "B"]), (2, []), (3, None)], "n int, genes array<string>")
    back = sinks.stored(spark, str(tmp_path / "t"), lambda: table, "csv")
    assert {r.n: r.genes for r in back.collect()} == {1: "A;B", 2: None, 3: None}


@pytest.mark.parametrize("run", [reports.enrichment_report_run, reports.network_report_run, reports.motif_report_run])
def test_stage_jobs_give_the_same_rows_as_csv(spark, data_root, tmp_path, run):
    folder = f"{data_root}/sf0.001"
    as_csv = run(spark, folder, str(tmp_path / "csv"), "csv")
    as_parquet = run(spark, folder, str(tmp_path / "parquet"))
    assert as_csv.schema == as_parquet.schema
    assert as_csv.exceptAll(as_parquet).isEmpty() and as_parquet.exceptAll(as_csv).isEmpty()


def test_imported_terms_beside_computed_ones(spark):
    # The second import of a term replaces the first; malformed overlaps count as unknown.
    imported = spark.createDataFrame(
        [(1, 7, "L", "a", "3/9", 0.2, "2025-01-01"), (2, 7, "L", "a", " 2/5 ", 0.01, "2025-02-01"), (3, 7, "L", "b", "2 of 5", None, "2025-01-01"),
         (4, 7, "L", "gone", "1/4", 0.5, "2025-01-01")],
        "result_id long, study_id long, library string, term string, overlap string, adjusted_p_value double, imported_at string",
    )
    computed = spark.createDataFrame(
        [(7, "L", "a", 2, 5, 0.04), (7, "L", "b", 2, 5, 0.3), (7, "L", "new", 1, 3, 0.9)],
        "study_id long, library string, term string, overlap_count long, term_size long, p_adj double",
    )
    found = {r.term: tuple(r)[3:] for r in enrichment.compare_imported(imported, computed).collect()}
    assert found == {
        "a": ("both", 2, 5, 2, 5, 0.01, 0.04, True, True),
        "b": ("both", None, None, 2, 5, None, 0.3, None, None),
        "gone": ("imported", 1, 4, None, None, 0.5, None, None, None),
        "new": ("computed", None, None, 1, 3, None, 0.9, None, None),
    }


def test_summary_repeats_the_results_of_each_analysis(spark, data_root):
    folder = f"{data_root}/sf0.01"
    report = {r.study_id: r for r in jobs.study_summary_report(spark, folder).collect()}
    stats = {r.study_id: r for r in jobs.network_stats(spark, folder).collect()}
    assert report.keys() == stats.keys()
    assert all((r.network_nodes, r.network_edges) == (stats[s].nodes, stats[s].edges) for s, r in report.items())
    for job, pairs in (
        (jobs.de_summary, {"proteins": "total", "up": "up", "down": "down"}),
        (jobs.top_terms, {"pathway": "term", "pathway_p_adj": "p_adj"}),
        (jobs.hub_proteins, {"hub": "node", "hub_degree": "degree"}),
    ):
        rows = job(spark, folder)
        if "rank" in rows.columns:
            rows = rows.where("rank = 1")
        if "library" in rows.columns:
            rows = rows.where(rows.library == enrichment.PATHWAY_LIBRARY)
        for row in rows.collect():
            assert {name: report[row.study_id][name] for name in pairs} == {name: row[own] for name, own in pairs.items()}
