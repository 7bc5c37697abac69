"""Declared schemas of the input tables.

Sources are read with these schemas rather than inferred ones, so a file with
an unexpected type fails early instead of producing silently wrong columns.
Abundance sample cells are declared as text: export files carry junk there,
and coercion is an explicit, auditable step (see ``functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import types as T

SAMPLE_COLUMNS = ("s1", "s2", "s3", "r1", "r2", "r3")

ABUNDANCE_RAW = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("protein_id", T.StringType()),
        T.StructField("gene", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in SAMPLE_COLUMNS],
        T.StructField("source_file", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STUDIES = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("lab", T.StringType()),
        T.StructField("control_label", T.StringType()),
        T.StructField("treated_label", T.StringType()),
        T.StructField("replicates", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

PROTEINS = T.StructType(
    [
        T.StructField("protein_id", T.StringType()),
        T.StructField("gene", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("taxon_id", T.IntegerType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Interaction lines in the network service's layout; tscore is the last field.
PROTEIN_LINKS = T.StructType(
    [
        T.StructField("string_id_a", T.StringType()),
        T.StructField("string_id_b", T.StringType()),
        T.StructField("name_a", T.StringType()),
        T.StructField("name_b", T.StringType()),
        T.StructField("taxon_id", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("nscore", T.DoubleType()),
        T.StructField("fscore", T.DoubleType()),
        T.StructField("pscore", T.DoubleType()),
        T.StructField("ascore", T.DoubleType()),
        T.StructField("escore", T.DoubleType()),
        T.StructField("dscore", T.DoubleType()),
        T.StructField("tscore", T.DoubleType()),
    ]
)

PATHWAYS = T.StructType(
    [
        T.StructField("library", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("genes", T.ArrayType(T.StringType())),
    ]
)

TERM_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("study_id", T.LongType()),
        T.StructField("library", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("overlap", T.StringType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("adjusted_p_value", T.DoubleType()),
        T.StructField("odds_ratio", T.DoubleType()),
        T.StructField("combined_score", T.DoubleType()),
        T.StructField("genes", T.StringType()),
    ]
)

# Imported results that carry the term names of the gene-set tables; a term may be imported again.
SERVICE_RESULTS = T.StructType(
    [T.StructField("result_id", T.LongType()), *TERM_REPORTS.fields[1:], T.StructField("imported_at", T.TimestampType())]
)

TABLE_SCHEMAS = {
    "abundance": ABUNDANCE_RAW,
    "studies": STUDIES,
    "proteins": PROTEINS,
    "protein_links": PROTEIN_LINKS,
    "pathways": PATHWAYS,
    "term_reports": TERM_REPORTS,
    "service_results": SERVICE_RESULTS,
}
