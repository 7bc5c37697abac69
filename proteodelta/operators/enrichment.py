"""Gene-set over-representation of each study's significant genes.

Gene-set libraries are ordinary tables: one line per term with its member
symbols. The query of a study in a library is its significant symbols (of a
minimum length that depends on the library) that occur in that library; the
universe is every gene of the library. For each term with at least one query
gene, the one-sided hypergeometric p-value, odds ratio, combined score and
Benjamini-Hochberg adjusted p (per study and library) are reported.

Everything is equi-joins on (library, gene) and aggregations; the gene lists
per term are bounded by the term's size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proteodelta.functions.genes import clean_symbol, clean_symbols
from proteodelta.functions.numeric import neg_log10, strip_space
from proteodelta.functions.stats import hypergeom_upper_tail
from proteodelta.operators.fdr import bh_adjust

# Library names of the default gene-set collection.
PATHWAY_LIBRARY = "pathway_atlas_2026"
PROCESS_LIBRARY = "process_ontology_2025"
FUNCTION_LIBRARY = "function_ontology_2025"
COMPONENT_LIBRARY = "component_ontology_2025"

# Minimum symbol length of the query genes: 1 for the pathway library, 2 for
# every ontology (and any library not listed).
MIN_LENGTH_BY_LIBRARY = {PATHWAY_LIBRARY: 1}
DEFAULT_MIN_LENGTH = 2
# Floor applied before -log10 of imported adjusted p-values: none for the
# pathway library, 1e-10 for the ontologies (and any library not listed).
SCORE_FLOOR_BY_LIBRARY = {PATHWAY_LIBRARY: None}
DEFAULT_SCORE_FLOOR = 1e-10


def _by_library(library: Column, mapping: Mapping, default) -> Column:
    expr = None
    for name, value in mapping.items():
        lit = F.lit(value) if value is not None else F.lit(None)
        expr = F.when(library == name, lit) if expr is None else expr.when(library == name, lit)
    default_lit = F.lit(default) if default is not None else F.lit(None)
    return default_lit if expr is None else expr.otherwise(default_lit)


def min_length(library: Column, mapping: Mapping = MIN_LENGTH_BY_LIBRARY, default: int = DEFAULT_MIN_LENGTH) -> Column:
    return _by_library(library, mapping, default)


def significant_gene_list(sig: DataFrame) -> DataFrame:
    """Distinct clean symbols of each study's significant rows: (study_id, gene)."""
    return sig.select("study_id", F.explode(clean_symbols(F.col("gene"))).alias("gene")).distinct()


def gene_set_membership(pathways: DataFrame) -> DataFrame:
    """One row per distinct (library, term, clean member gene)."""
    members = pathways.select("library", "term", F.explode("genes").alias("gene"))
    cleaned = members.select("library", "term", clean_symbol(F.col("gene")).alias("gene"))
    return cleaned.where(F.col("gene").isNotNull() & (F.col("gene") != "")).distinct()


def library_queries(gene_list: DataFrame, membership: DataFrame, lengths: Mapping = MIN_LENGTH_BY_LIBRARY) -> DataFrame:
    """(study_id, library, gene): a study's symbols long enough for and present in each library."""
    library_genes = membership.select("library", "gene").distinct()
    joined = gene_list.join(library_genes, "gene")
    return joined.where(F.length("gene") >= min_length(F.col("library"), lengths)).select("study_id", "library", "gene")


def term_overlap(gene_list: DataFrame, membership: DataFrame, lengths: Mapping = MIN_LENGTH_BY_LIBRARY) -> DataFrame:
    """Per study, library and term: overlapping query genes (sorted) and the term size."""
    queries = library_queries(gene_list, membership, lengths)
    hits = queries.join(membership, ["library", "gene"]).groupBy("study_id", "library", "term").agg(
        F.count(F.lit(1)).alias("overlap_count"), F.sort_array(F.collect_list("gene")).alias("genes")
    )
    sizes = membership.groupBy("library", "term").agg(F.count(F.lit(1)).alias("term_size"))
    return hits.join(sizes, ["library", "term"]).select(
        "study_id", "library", "term", "overlap_count", "term_size", "genes"
    )


def _neg_ln(p: Column) -> Column:
    return F.when(p == 0, F.lit(float("inf"))).otherwise(-F.log(p))


def over_representation(gene_list: DataFrame, membership: DataFrame, lengths: Mapping = MIN_LENGTH_BY_LIBRARY) -> DataFrame:
    """Hypergeometric over-representation of each study's genes in each term."""
    overlap = term_overlap(gene_list, membership, lengths)
    universe = membership.groupBy("library").agg(F.count_distinct("gene").alias("universe_size"))
    query_size = (
        library_queries(gene_list, membership, lengths)
        .groupBy("study_id", "library")
        .agg(F.count(F.lit(1)).alias("query_size"))
    )
    k, K = F.col("overlap_count"), F.col("term_size")
    n, N = F.col("query_size"), F.col("universe_size")
    denominator = (K - k) * (n - k)
    odds = F.when(denominator != 0, (k * (N - K - n + k)).cast("double") / denominator.cast("double"))
    scored = (
        overlap.join(query_size, ["study_id", "library"])
        .join(universe, "library")
        .withColumn("p_value", hypergeom_upper_tail(k, N, K, n))
        .withColumn("odds_ratio", odds)
        .withColumn("combined_score", F.when(odds.isNotNull(), _neg_ln(F.col("p_value")) * F.col("odds_ratio")))
        .withColumn("overlap", F.concat_ws("/", k.cast("string"), K.cast("string")))
    )
    adjusted = bh_adjust(scored, "p_value", ["study_id", "library"])
    return adjusted.select(
        "study_id", "library", "term", "overlap", "overlap_count", "term_size", "query_size", "universe_size",
        "p_value", "p_adj", "odds_ratio", "combined_score", "genes",
    )


def top_terms(enrichment: DataFrame, k: int = 20) -> DataFrame:
    """The k best terms per study and library by adjusted p, then p, then term."""
    w = Window.partitionBy("study_id", "library").orderBy(
        F.col("p_adj").asc_nulls_last(), F.col("p_value").asc_nulls_last(), "term"
    )
    return enrichment.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def significant_term_counts(enrichment: DataFrame, alpha: float = 0.05) -> DataFrame:
    return enrichment.groupBy("study_id", "library").agg(
        F.count(F.lit(1)).alias("terms"), F.count_if(F.col("p_adj") < alpha).alias("significant_terms")
    )


def enrichment_score(p: Column, library: Column, floors: Mapping = SCORE_FLOOR_BY_LIBRARY,
                     default_floor: float = DEFAULT_SCORE_FLOOR) -> Column:
    """-log10 of an adjusted p-value after the library's floor (if any)."""
    floor = _by_library(library, floors, default_floor).cast("double")
    floored = F.when(floor.isNull(), p).otherwise(F.when(p.isNotNull(), F.greatest(p, floor)))
    return neg_log10(floored)


OVERLAP_PATTERN = r"^([0-9]+)/([0-9]+)$"


def parse_overlap(df: DataFrame, col: str = "overlap") -> DataFrame:
    """Split a 'k/n' overlap text into observed and pathway_size (NULL when malformed)."""
    text = strip_space(F.col(col))
    ok = text.rlike(OVERLAP_PATTERN)
    return df.withColumns(
        {
            "observed": F.when(ok, F.regexp_extract(text, OVERLAP_PATTERN, 1).try_cast("int")),
            "pathway_size": F.when(ok, F.regexp_extract(text, OVERLAP_PATTERN, 2).try_cast("int")),
        }
    )


def imported_term_scores(reports: DataFrame) -> DataFrame:
    parsed = parse_overlap(reports)
    return parsed.select(
        "report_id", "study_id", "library", "term", "observed", "pathway_size",
        enrichment_score(F.col("adjusted_p_value"), F.col("library")).alias("neg_log10_padj"),
    )


def imported_top_terms(reports: DataFrame, k: int = 20) -> DataFrame:
    w = Window.partitionBy("study_id", "library").orderBy(
        F.col("adjusted_p_value").asc_nulls_last(), F.col("p_value").asc_nulls_last(), "term", "report_id"
    )
    ranked = reports.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("study_id", "library", "rank", "report_id", "term", "adjusted_p_value", "p_value")


def imported_significant_term_counts(reports: DataFrame, alpha: float = 0.05) -> DataFrame:
    return reports.groupBy("study_id", "library").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("adjusted_p_value") < alpha).alias("significant")
    )


def compare_imported(imported: DataFrame, computed: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Imported results beside the computed ones, for each study, library and term on either side.

    A term that was imported again counts as it was last; libraries and terms match as exact text.
    """
    key = ["study_id", "library", "term"]
    sent = imported.select(*key, "imported_at", "result_id", "overlap", F.col("adjusted_p_value").alias("imported_p_adj"))
    last = sent.groupBy(*key).agg(F.max(F.struct("imported_at", "result_id", "overlap", "imported_p_adj")).alias("last"))
    parsed = parse_overlap(last.select(*key, "last.overlap", "last.imported_p_adj")).select(
        *key, F.col("observed").cast("long").alias("imported_count"), F.col("pathway_size").cast("long").alias("imported_size"),
        "imported_p_adj", F.lit(True).alias("_imported"),
    )
    own = computed.select(
        *key, F.col("overlap_count").alias("computed_count"), F.col("term_size").alias("computed_size"),
        F.col("p_adj").alias("computed_p_adj"), F.lit(True).alias("_computed"),
    )
    found_in = F.when(F.col("_computed").isNull(), "imported").when(F.col("_imported").isNull(), "computed").otherwise("both")
    numbers = [F.col(f"{side}_{what}") for what in ("count", "size") for side in ("imported", "computed")]
    all_known = numbers[0].isNotNull() & numbers[1].isNotNull() & numbers[2].isNotNull() & numbers[3].isNotNull()
    return parsed.join(own, key, "full_outer").select(
        *key, found_in.alias("found_in"), "imported_count", "imported_size", "computed_count", "computed_size",
        "imported_p_adj", "computed_p_adj",
        F.when(all_known, (numbers[0] == numbers[1]) & (numbers[2] == numbers[3])).alias("same_overlap"),
        ((F.col("imported_p_adj") < alpha) == (F.col("computed_p_adj") < alpha)).alias("same_significance"),
    )


def pathway_direction_counts(overlap: DataFrame, gene_fold_changes: DataFrame) -> DataFrame:
    """Per term overlap: how many overlapping genes went up and how many down."""
    exploded = overlap.select("study_id", "library", "term", "overlap_count", F.explode("genes").alias("gene"))
    joined = exploded.join(gene_fold_changes, ["study_id", "gene"], "left")
    counted = joined.groupBy("study_id", "library", "term").agg(
        F.count_if(F.col("log2fc") > 0).alias("up_genes"), F.count_if(F.col("log2fc") < 0).alias("down_genes")
    )
    return overlap.select("study_id", "library", "term", "overlap_count").join(
        counted, ["study_id", "library", "term"]
    )


def protein_function_annotation(sig: DataFrame, proteins: DataFrame, membership: DataFrame, min_length: int = 2) -> DataFrame:
    """Significant proteins with their description and the ontology terms of their genes."""
    lists = {"processes": PROCESS_LIBRARY, "functions": FUNCTION_LIBRARY, "components": COMPONENT_LIBRARY}
    key = ["study_id", "protein_id"]
    symbols = sig.select(*key, F.explode(clean_symbols(F.col("gene"))).alias("gene")).where(F.length("gene") >= min_length)
    terms = symbols.join(membership.where(F.col("library").isin(*lists.values())), "gene").groupBy(*key).agg(
        *[F.sort_array(F.collect_set(F.when(F.col("library") == library, F.col("term")))).alias(name) for name, library in lists.items()]
    )
    described = sig.select(*key, "gene", "log2fc").join(proteins.select("protein_id", "description"), "protein_id", "left")
    return described.join(terms, key, "left").select(
        *key, "gene", "log2fc", "description", *[F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in lists]
    )
