"""Stage jobs that write result tables.

Each job takes ``(spark, data_dir, out_dir=None)``, writes its tables under
``out_dir`` (by default a new folder under the shared checkpoint folder) and
returns rows read back from what was written, so that nothing is computed
twice. Tables already complete in ``out_dir`` are kept, so re-running a stopped
job only computes and writes what is missing.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proteodelta.operators import differential as de_ops
from proteodelta.operators import enrichment as enr
from proteodelta.operators import matrix, motifs, network
from proteodelta.plans import inputs
from proteodelta.sources.current import current_rows
from proteodelta.sources.sinks import stored
from proteodelta.sources.storage import materialize, rewritten, scratch_path
from proteodelta.sources.tables import read_abundance
from proteodelta.sources.textfiles import read_gene_set_lines, read_interaction_lines


class Sources(NamedTuple):
    """What a whole analysis reads: current abundance rows, studies, proteins, gene-set lines and cleaned edges."""

    current: DataFrame
    studies: DataFrame
    proteins: DataFrame
    pathways: DataFrame
    edges: DataFrame


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or scratch_path(spark, job)).rstrip("/")


def _process_table(enrichment: DataFrame) -> DataFrame:
    process = enrichment.where(F.col("library") == enr.PROCESS_LIBRARY)
    floored = F.greatest(F.col("p_adj"), F.lit(1e-10))
    return process.select(
        "study_id", "term", "overlap", F.col("overlap_count").alias("observed"),
        F.col("term_size").alias("pathway_size"), "p_value", "p_adj", "combined_score",
        F.when(F.col("p_adj").isNotNull(), -F.log10(floored)).alias("neg_log10_padj"),
    )


def _pathway_top(enrichment: DataFrame) -> DataFrame:
    top = enr.top_terms(enrichment.where(F.col("library") == enr.PATHWAY_LIBRARY))
    return top.select("study_id", "library", "rank", "term", "overlap", "p_value", "p_adj", "combined_score")


def _network_table(studies: DataFrame, sub: DataFrame) -> DataFrame:
    comps = network.components(sub)
    return network.network_stats(studies, sub, comps, network.connected_diameters(sub, comps))


def _motif_table(groups: DataFrame, sequences: DataFrame) -> DataFrame:
    """Totals and heuristic scores of every study and motif, sorted by the heuristic p."""
    totals = materialize(motifs.motif_totals(groups, motifs.scan(sequences)))
    both = totals.join(motifs.heuristic_scores(totals), ["study_id", "motif"])
    return both.orderBy("study_id", F.col("p_value").asc_nulls_last(), "motif")


def write_analysis(spark: SparkSession, sources: Sources, out: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Write the ten result tables of a whole analysis under ``out`` and return them, read back, by name.

    The differential table comes first and the others start from what was written
    of it, so abundance is read once.
    """
    table = {}

    def write(name: str, build) -> DataFrame:
        table[name] = stored(spark, f"{out}/{name}", build, fmt)
        return table[name]

    de = write("de_all", lambda: de_ops.differential_expression(sources.current))
    sig = write("de_significant", lambda: de_ops.significant(de).orderBy("study_id", F.col("log2fc").desc(), "protein_id"))
    write("volcano", lambda: sig)
    write("heatmap_top50", lambda: matrix.top_effect_proteins(sig))

    genes = enr.significant_gene_list(sig)

    @functools.cache
    def enrichment() -> DataFrame:
        wanted = sources.pathways.where(F.col("library").isin(enr.PATHWAY_LIBRARY, enr.PROCESS_LIBRARY))
        return materialize(enr.over_representation(genes, enr.gene_set_membership(wanted)))

    write("pathway_top20", lambda: _pathway_top(enrichment()))
    write("process_ontology", lambda: _process_table(enrichment()))

    sub = write("network_edges", lambda: network.subnetwork(sources.edges, genes))
    write("network_stats", lambda: _network_table(sources.studies, sub))

    sequences = functools.cache(lambda: rewritten(motifs.gene_sequences(sources.proteins)))
    groups = functools.cache(lambda: materialize(motifs.motif_groups(genes, de, sequences())))
    write("motif_enrichment", lambda: _motif_table(groups(), sequences()))
    write("motif_counts", lambda: motifs.motif_matrix(groups(), sequences()))
    return table


def enrichment_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the pathway top-20 and the full process-ontology enrichment per study; returns the latter."""
    out = _out(spark, out_dir, "enrichment_report")
    enrichment = functools.cache(lambda: materialize(inputs.enrichment(spark, data_dir)))
    stored(spark, f"{out}/pathway_top20", lambda: _pathway_top(enrichment()), fmt)
    return stored(spark, f"{out}/process_ontology", lambda: _process_table(enrichment()), fmt)


def network_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write each study's significant subnetwork edges and its statistics; returns the latter."""
    out = _out(spark, out_dir, "network_report")
    sub = stored(spark, f"{out}/network_edges", lambda: inputs.subnetwork(spark, data_dir), fmt)
    return stored(spark, f"{out}/network_stats", lambda: _network_table(inputs.studies(spark, data_dir), sub), fmt)


def motif_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the foreground motif table and the motif enrichment table (sorted by the heuristic p); returns the latter."""
    out = _out(spark, out_dir, "motif_report")
    groups, sequences = functools.cache(lambda: materialize(inputs.groups(spark, data_dir))), inputs.sequences(spark, data_dir)
    stored(spark, f"{out}/motif_counts", lambda: motifs.motif_matrix(groups(), sequences), fmt)
    return stored(spark, f"{out}/motif_enrichment", lambda: _motif_table(groups(), sequences), fmt)


def full_analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Run the whole analysis of a folder of tables and write its ten result tables; resumable.

    Returns one row per table: its name, location and row count.
    """
    out = _out(spark, out_dir, "full_analysis")
    pathways = inputs.read_table(spark, data_dir, "pathways")
    sources = Sources(
        inputs.current(spark, data_dir), inputs.studies(spark, data_dir), inputs.proteins(spark, data_dir), pathways,
        inputs.edges(spark, data_dir),
    )
    counted = [
        table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), F.lit(f"{out}/{name}").alias("path"), "rows")
        for name, table in write_analysis(spark, sources, out, fmt).items()
    ]
    return functools.reduce(DataFrame.unionByName, counted)


def analyse_files(
    spark: SparkSession, exports: str, interactions: str, gene_sets: Mapping[str, str], studies: DataFrame,
    proteins: DataFrame, out_dir: str | None = None,
) -> DataFrame:
    """Run the whole analysis from text files and write its ten result tables as headed CSV; resumable.

    ``exports`` are headed CSV files of abundance, ``interactions`` tab-separated lines, and
    ``gene_sets`` names the file of term lines of each library. Returns (table_name,
    study_id, rows): how many records of a study each CSV table holds.
    """
    out = _out(spark, out_dir, "file_analysis")
    libraries = [read_gene_set_lines(spark, path, library) for library, path in sorted(gene_sets.items())]
    sources = Sources(
        current_rows(read_abundance(spark, exports, "csv")), studies, proteins,
        functools.reduce(DataFrame.unionByName, libraries),
        network.interaction_edges(read_interaction_lines(spark, interactions), "score"),
    )
    counted = [
        table.groupBy("study_id").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "study_id", "rows")
        for name, table in write_analysis(spark, sources, out, "csv").items()
    ]
    return functools.reduce(DataFrame.unionByName, counted)
