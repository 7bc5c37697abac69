"""Export vetting: coercion failures, repeats and missing values.

These jobs read raw exports before any analysis so a data team can reject a
bad file. Each is a single scan with one aggregation (or none), so they cost
about as much as reading the columns they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proteodelta.functions.genes import clean_symbols
from proteodelta.functions.numeric import coerce_double, is_number_text
from proteodelta.sources.schemas import SAMPLE_COLUMNS


def unparsable_cells(raw: DataFrame, columns=SAMPLE_COLUMNS) -> DataFrame:
    """Every non-NULL sample cell whose text is not a number, one row per cell."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("sample_column"), F.col(c).alias("raw")) for c in columns]
    )
    long = raw.select("study_id", "protein_id", "source_file", F.inline(cells))
    return long.where(F.col("raw").isNotNull() & ~is_number_text(F.col("raw")))


def export_validation_report(raw: DataFrame, columns=SAMPLE_COLUMNS) -> DataFrame:
    """Per (study, export file): rows, repeats, keys, missing genes and bad cells.

    Three partial aggregations instead of distinct counts: exact repeats are
    collapsed first (keeping their multiplicity), then rows are summed per
    key, then per file, so no stage duplicates rows.
    """
    missing_cells = sum(F.when(coerce_double(F.col(c)).isNull(), 1).otherwise(0) for c in columns)
    zero_cells = sum(F.when(coerce_double(F.col(c)) == 0, 1).otherwise(0) for c in columns)
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    weighted = distinct_rows.select(
        "study_id",
        "source_file",
        "protein_id",
        "exported_at",
        "loaded_at",
        "_n",
        (F.when(F.size(clean_symbols(F.col("gene"))) == 0, F.col("_n")).otherwise(0)).alias("_no_gene"),
        (missing_cells * F.col("_n")).alias("_missing"),
        (zero_cells * F.col("_n")).alias("_zero"),
    )
    per_key = weighted.groupBy("study_id", "source_file", "protein_id").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum("_no_gene").alias("_no_gene"),
        F.sum("_missing").alias("_missing"),
        F.sum("_zero").alias("_zero"),
        F.min("exported_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    return per_key.groupBy("study_id", "source_file").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_distinct").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum("_no_gene").cast("long").alias("missing_gene"),
        F.sum("_missing").cast("long").alias("missing_cells"),
        F.sum("_zero").cast("long").alias("zero_cells"),
        F.min("_first").alias("first_exported_at"),
        F.max("_last").alias("last_loaded_at"),
    )


def missing_value_counts(current: DataFrame, columns=SAMPLE_COLUMNS) -> DataFrame:
    """Per study and sample column: current rows whose coerced value is missing."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("sample_column"), F.col(c).isNull().alias("is_missing")) for c in columns]
    )
    long = current.select("study_id", F.inline(cells))
    return long.groupBy("study_id", "sample_column").agg(
        F.count_if("is_missing").alias("missing"), F.count(F.lit(1)).alias("rows")
    )
