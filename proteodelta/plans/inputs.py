"""Shared inputs of the analysis jobs, built lazily from a directory of tables.

Each job receives ``(spark, data_dir)`` and derives what it needs from the
raw tables. Building blocks that several jobs share (current rows, the
differential table, significant gene lists) are defined once here so that
every job applies the same cleaning rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proteodelta.operators import differential as de_ops
from proteodelta.operators import enrichment as enr
from proteodelta.operators import matrix, motifs, network
from proteodelta.sources.current import current_rows
from proteodelta.sources.storage import materialize
from proteodelta.sources.tables import declared_abundance, read_abundance, read_table, table_path


def raw_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_abundance(spark, table_path(data_dir, "abundance"))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(declared_abundance(spark.read.parquet(table_path(data_dir, "abundance"))))


def corrected(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows of the first export, current rows, number of exports) of the keys exported more than once."""
    raw = declared_abundance(spark.read.parquet(table_path(data_dir, "abundance")))
    exports = raw.groupBy("study_id", "protein_id").agg(
        F.count_distinct("exported_at").alias("exports"), F.min("exported_at").alias("exported_at")
    ).where(F.col("exports") > 1)
    again = raw.join(exports.select("study_id", "protein_id"), ["study_id", "protein_id"], "left_semi")
    first = raw.join(exports.drop("exports"), ["study_id", "protein_id", "exported_at"], "left_semi")
    return current_rows(first), current_rows(again), exports.drop("exported_at")


def differential(spark: SparkSession, data_dir: str) -> DataFrame:
    return de_ops.differential_expression(current(spark, data_dir))


def significant(spark: SparkSession, data_dir: str) -> DataFrame:
    return de_ops.significant(differential(spark, data_dir))


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return de_ops.classify(differential(spark, data_dir))


def studies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "studies")


def significant_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.significant_gene_list(significant(spark, data_dir))


def membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.gene_set_membership(read_table(spark, data_dir, "pathways"))


def enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.over_representation(significant_genes(spark, data_dir), membership(spark, data_dir))


def term_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "term_reports")


def fold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.gene_fold_changes(significant(spark, data_dir))


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.interaction_edges(read_table(spark, data_dir, "protein_links"))


def subnetwork(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.subnetwork(edges(spark, data_dir), significant_genes(spark, data_dir))


def materialized_subnetwork(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subnetwork computed once; graph rounds then start from this copy."""
    return materialize(subnetwork(spark, data_dir))


def network_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    sub = materialized_subnetwork(spark, data_dir)
    comps = network.components(sub)
    return network.network_stats(studies(spark, data_dir), sub, comps, network.connected_diameters(sub, comps))


def proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "proteins")


def sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return motifs.gene_sequences(proteins(spark, data_dir))


def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return motifs.motif_hits(sequences(spark, data_dir))


def groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return motifs.motif_groups(significant_genes(spark, data_dir), current(spark, data_dir), sequences(spark, data_dir))


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return motifs.motif_totals(groups(spark, data_dir), motifs.scan(sequences(spark, data_dir)))


def designed(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.with_design(current(spark, data_dir), studies(spark, data_dir))


def top_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.top_effect_proteins(significant(spark, data_dir))


def zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.zscore_rows(designed(spark, data_dir))


def top_z(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.top_protein_z(top_effect(spark, data_dir), studies(spark, data_dir))


def pca(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.pca_from_gram(matrix.gram_matrices(zscores(spark, data_dir)))
