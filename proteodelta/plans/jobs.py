"""Analysis jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as Parquet (``abundance``, ``studies``,
``proteins``, ``protein_links``, ``pathways``, ``term_reports``). A job reads
only the tables it needs and returns a lazy DataFrame; nothing runs until the
caller acts on it, but for jobs that store a table or an interim result first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proteodelta.operators import differential as de_ops
from proteodelta.operators import enrichment as enr
from proteodelta.operators import communities, fdr, matrix, motifs, network, quality, studies
from proteodelta.operators.ranking import rank_by_size
from proteodelta.plans import inputs
from proteodelta.sources.current import current_from_table, upsert_current
from proteodelta.sources.sinks import stored
from proteodelta.sources.storage import materialize, scratch_path
from proteodelta.sources.tables import load_validated


# ---------------------------------------------------------------- loading


def abundance_load_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exports read with a declared schema, checked, de-duplicated, coerced and written as a typed table."""
    path = scratch_path(spark, "abundance-typed")
    load_validated(inputs.raw_abundance(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def abundance_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all exports into a new current table, one row per study and protein, and read it."""
    path = scratch_path(spark, "abundance-current")
    upsert_current(spark, path, inputs.raw_abundance(spark, data_dir))
    return current_from_table(spark, path)


def export_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and export file: rows, repeats, keys, missing genes, bad and zero cells."""
    return quality.export_validation_report(inputs.raw_abundance(spark, data_dir))


def unparsable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-NULL sample cell whose text is not a number."""
    return quality.unparsable_cells(inputs.raw_abundance(spark, data_dir))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and sample column, current rows with a missing intensity."""
    return quality.missing_value_counts(inputs.current(spark, data_dir))


# ---------------------------------------------------------------- differential expression


def differential_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition means, log2 fold change and paired t-test p-value per study and protein."""
    return inputs.differential(spark, data_dir)


def paired_t_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paired t statistic, degrees of freedom and complete pairs behind each p-value."""
    return de_ops.paired_t_table(inputs.current(spark, data_dir))


def significant_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with p < 0.1 and |log2fc| >= 0.585, ordered by study and fold change."""
    sig = inputs.significant(spark, data_dir)
    return sig.orderBy("study_id", F.col("log2fc").desc(), "protein_id")


def bh_adjusted_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values of the paired test within each study."""
    de = inputs.differential(spark, data_dir).select("study_id", "protein_id", "gene", "log2fc", "p_value")
    return fdr.bh_adjust(de, "p_value", ["study_id"])


def significant_by_adjusted_p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significance filter on BH-adjusted instead of raw p-values."""
    de = inputs.differential(spark, data_dir).select("study_id", "protein_id", "gene", "log2fc", "p_value")
    adjusted = fdr.bh_adjust(de, "p_value", ["study_id"])
    return de_ops.significant(adjusted, p_col="p_adj")


def de_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study: proteins tested, significant, up and down."""
    return de_ops.de_summary(inputs.differential(spark, data_dir))


def protein_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upregulated / Downregulated / Nonsignificant label per study and protein."""
    cats = inputs.categories(spark, data_dir)
    return cats.select("study_id", "protein_id", "gene", "log2fc", "p_value", "category")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proteins per study and regulation category."""
    return de_ops.category_counts(inputs.categories(spark, data_dir))


def volcano_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volcano-plot coordinates with the threshold lines."""
    return de_ops.volcano_points(inputs.categories(spark, data_dir))


def ratio_fold_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guarded, clipped log2(mean_s / mean_r) per study and protein."""
    return de_ops.ratio_fold_change(inputs.differential(spark, data_dir))


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaired unequal-variance t-test per study and protein."""
    return de_ops.welch_ttest(inputs.current(spark, data_dir))


def result_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study: count, range and spread of fold changes; p-values outside (0, 1]."""
    return de_ops.result_profile(inputs.differential(spark, data_dir))


# ---------------------------------------------------------------- gene-set enrichment


def significant_gene_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean symbols of each study's significant proteins."""
    return inputs.significant_genes(spark, data_dir)


def gene_set_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene-set libraries as one row per (library, term, clean member)."""
    return inputs.membership(spark, data_dir)


def term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, library and term: the significant genes in the term and the term size."""
    return enr.term_overlap(inputs.significant_genes(spark, data_dir), inputs.membership(spark, data_dir))


def pathway_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypergeometric over-representation per study, library and term, BH-adjusted."""
    path = scratch_path(spark, "pathway-enrichment")
    return stored(spark, path, lambda: inputs.enrichment(spark, data_dir).select(*ENRICHMENT_COLUMNS))


ENRICHMENT_COLUMNS = (
    "study_id", "library", "term", "overlap", "query_size", "universe_size", "p_value", "p_adj",
    "odds_ratio", "combined_score", "genes",
)


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best enriched terms per study and library."""
    top = enr.top_terms(inputs.enrichment(spark, data_dir))
    return top.select("study_id", "library", "rank", "term", "overlap", "p_value", "p_adj", "combined_score")


def significant_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and library: enriched terms and those with adjusted p below 0.05."""
    return enr.significant_term_counts(inputs.enrichment(spark, data_dir))


def imported_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported enrichment results with parsed overlaps and -log10 adjusted p scores."""
    return enr.imported_term_scores(inputs.term_reports(spark, data_dir))


def imported_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best imported enrichment results per study and library."""
    return enr.imported_top_terms(inputs.term_reports(spark, data_dir))


def imported_significant_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and library: imported results and those with adjusted p below 0.05."""
    return enr.imported_significant_term_counts(inputs.term_reports(spark, data_dir))


def term_overlap_imported_vs_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported enrichment results beside the computed ones: do overlap and significance agree?"""
    return enr.compare_imported(inputs.read_table(spark, data_dir, "service_results"), inputs.enrichment(spark, data_dir))


def pathway_direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enriched term: overlapping genes that went up and that went down."""
    overlap = enr.term_overlap(inputs.significant_genes(spark, data_dir), inputs.membership(spark, data_dir))
    return enr.pathway_direction_counts(overlap, inputs.fold_changes(spark, data_dir))


# ---------------------------------------------------------------- interaction network


def interaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected weighted edges from the interaction lines."""
    return inputs.edges(spark, data_dir)


def significant_subnetwork(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, confident interactions among its significant genes."""
    return inputs.subnetwork(spark, data_dir)


def subnetwork_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, the 50 outside genes most strongly linked to its significant genes."""
    partners = network.subnetwork_partners(inputs.edges(spark, data_dir), inputs.significant_genes(spark, data_dir))
    return partners


def gene_fold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fold change per study and significant gene symbol (the least)."""
    return inputs.fold_changes(spark, data_dir)


def network_node_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subnetwork nodes with fold change, label and colour value."""
    ann = network.node_annotation(inputs.subnetwork(spark, data_dir), inputs.fold_changes(spark, data_dir))
    return ann


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and degree centrality of each subnetwork node."""
    return network.node_degrees(inputs.subnetwork(spark, data_dir))


def hub_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nodes of highest degree per study."""
    return network.hub_proteins(network.node_degrees(inputs.subnetwork(spark, data_dir)))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component (least reachable node) and component size of each subnetwork node."""
    return network.components(inputs.materialized_subnetwork(spark, data_dir))


def network_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diameter in hops of every connected component of every subnetwork."""
    sub = inputs.materialized_subnetwork(spark, data_dir)
    return network.component_diameters(sub, network.components(sub))


def network_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study: nodes, edges, mean degree, density, connectivity and diameter."""
    return inputs.network_statistics(spark, data_dir)


def interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the whole confident interaction network."""
    from proteodelta.operators import graph

    return graph.connected_components(network.confident(inputs.edges(spark, data_dir)))


def network_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densely linked modules of the whole confident interaction network, with the module of every node."""
    return communities.modules(network.confident(inputs.edges(spark, data_dir)))


def global_node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree of every node of the whole confident interaction network."""
    from proteodelta.operators import graph

    return graph.node_degrees(network.confident(inputs.edges(spark, data_dir)))


# ---------------------------------------------------------------- sequence motifs


def gene_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean protein sequence per gene symbol."""
    return inputs.sequences(spark, data_dir)


def sequence_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protein, flags for sequence defects."""
    return motifs.sequence_quality(inputs.proteins(spark, data_dir))


def motif_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene and catalog motif: non-overlapping matches and matches per 1,000 residues."""
    return inputs.hits(spark, data_dir)


def motif_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene and motif: 0-based starts of the matches."""
    return motifs.motif_positions(inputs.sequences(spark, data_dir))


def motif_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gene motif counts with the motif's pattern and functional role."""
    return motifs.motif_annotations(inputs.hits(spark, data_dir))


def motif_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study: foreground (significant) and background genes with a sequence."""
    return inputs.groups(spark, data_dir)


def motif_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide motif table of every foreground gene per study."""
    return motifs.motif_matrix(inputs.groups(spark, data_dir), inputs.sequences(spark, data_dir))


def motif_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and motif: hits, genes and mean densities in both groups."""
    return inputs.totals(spark, data_dir)


def motif_heuristic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heuristic enrichment odds and score per study and motif."""
    return motifs.heuristic_scores(inputs.totals(spark, data_dir))


def motif_fisher_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided Fisher test per study and motif on genes carrying it."""
    return motifs.fisher_enrichment(inputs.groups(spark, data_dir), inputs.hits(spark, data_dir))


def motif_fisher_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided Fisher test of whether genes that went up and down carry a motif equally often."""
    return motifs.fisher_by_direction(inputs.fold_changes(spark, data_dir), inputs.sequences(spark, data_dir))


def top_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, up to 15 motifs with heuristic odds above 1."""
    return motifs.top_motifs(motifs.heuristic_scores(inputs.totals(spark, data_dir)))


def motif_density_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, regulation category and motif: genes with a sequence and mean density."""
    dens = motifs.density_by_category(
        inputs.categories(spark, data_dir), inputs.sequences(spark, data_dir), inputs.hits(spark, data_dir)
    )
    return dens


# ---------------------------------------------------------------- sample structure


def top_effect_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, the 50 significant proteins with the largest |log2fc| (heatmap table)."""
    return inputs.top_effect(spark, data_dir)


def sample_matrix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample-by-protein intensity matrix in long form with labels and cohorts."""
    return matrix.sample_matrix_long(inputs.designed(spark, data_dir))


def row_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete row and sample, the z-score across the row's samples."""
    return matrix.row_zscores_long(inputs.zscores(spark, data_dir))


def sample_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distances between samples over the z-scored top proteins."""
    return matrix.sample_distances(inputs.top_z(spark, data_dir))


def protein_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distances between top proteins over their z-scored profiles."""
    return matrix.protein_distances(inputs.top_z(spark, data_dir))


def sample_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-linkage merge table of each study's samples."""
    dist = matrix.sample_distances(inputs.top_z(spark, data_dir))
    return matrix.average_linkage(dist, "sample_a", "sample_b")


def protein_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-linkage merge table of each study's top proteins."""
    dist = matrix.protein_distances(inputs.top_z(spark, data_dir))
    return matrix.average_linkage(dist, "protein_a", "protein_b")


def sample_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal-component scores of each study's samples."""
    return inputs.pca(spark, data_dir).select("study_id", "sample", "cohort", "pc1", "pc2")


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of variance carried by the first two components per study."""
    return matrix.explained_variance(inputs.pca(spark, data_dir))


def study_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete protein's loading on the first two components of its study, ranked by size."""
    z = materialize(inputs.zscores(spark, data_dir))
    loadings = matrix.protein_loadings(z, matrix.pca_from_gram(matrix.gram_matrices(z)))
    return rank_by_size(materialize(loadings), ["study_id", "component"], "loading", "protein_id")


def clustered_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of each study's clustered heatmap: z with the places of row and column in leaf order."""
    return matrix.clustered_heatmap(materialize(inputs.top_z(spark, data_dir)))


def cohort_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of PC2 on PC1 per study and cohort."""
    return matrix.cohort_regression(inputs.pca(spark, data_dir))


def cohort_ellipse(spark: SparkSession, data_dir: str) -> DataFrame:
    """1.5-standard-deviation covariance ellipse of PC scores per study and cohort."""
    return matrix.cohort_ellipse(inputs.pca(spark, data_dir))


# ---------------------------------------------------------------- across studies


def cross_study_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: studies measuring it and studies finding it up or down."""
    return studies.cross_study_direction(inputs.categories(spark, data_dir))


def gene_meta_fold_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: spread of its per-study fold changes."""
    return studies.gene_meta_fold_change(inputs.differential(spark, data_dir))


def study_gene_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap and Jaccard similarity of the significant gene sets of every two studies."""
    return studies.study_gene_similarity(inputs.significant_genes(spark, data_dir))


def approx_distinct_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study: approximate distinct gene symbols and exact current rows."""
    return studies.approx_distinct_genes(inputs.current(spark, data_dir))


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and sample column: approximate quartiles of intensities."""
    return studies.approx_intensity_quantiles(inputs.current(spark, data_dir))


def study_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per study: labels, design, proteins, missing cells, up and down."""
    return studies.study_overview(inputs.studies(spark, data_dir), inputs.differential(spark, data_dir))


def study_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per study with the main answer to each question; all parts start from one stored differential table."""
    studies_table = inputs.studies(spark, data_dir)
    de = materialize(inputs.differential(spark, data_dir))
    sig = materialize(de_ops.significant(de))
    genes = enr.significant_gene_list(sig)
    explained = matrix.explained_variance(matrix.pca_from_gram(matrix.gram_matrices(matrix.zscore_rows(matrix.with_design(de, studies_table)))))
    pathways = inputs.membership(spark, data_dir).where(F.col("library") == enr.PATHWAY_LIBRARY)
    degrees = materialize(network.node_degrees(network.subnetwork(inputs.edges(spark, data_dir), genes)))
    sequences = inputs.sequences(spark, data_dir)
    totals = motifs.motif_totals(motifs.motif_groups(genes, de, sequences), motifs.scan(sequences))
    return studies.study_summary(
        studies_table, de_ops.de_summary(de), explained, enr.top_terms(enr.over_representation(genes, pathways), k=1),
        degrees, network.hub_proteins(degrees, k=1), motifs.leading_motif(motifs.heuristic_scores(totals), studies_table),
    )


def study_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abundance and report rows whose study is missing from the study table."""
    return studies.study_reference_check(
        inputs.raw_abundance(spark, data_dir), inputs.term_reports(spark, data_dir), inputs.studies(spark, data_dir)
    )


def protein_meta_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protein: the paired tests of all studies pooled into one p-value and fold change."""
    return studies.protein_meta_analysis(inputs.differential(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every protein that was exported again, with its results before and after."""
    return de_ops.correction_impact(*inputs.corrected(spark, data_dir))


def protein_function_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant proteins with their description, processes, functions and components."""
    return enr.protein_function_annotation(
        inputs.significant(spark, data_dir), inputs.proteins(spark, data_dir), inputs.membership(spark, data_dir)
    )
