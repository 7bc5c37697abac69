"""Gene-symbol cleaning.

A gene cell may hold several symbols separated by ``;`` with stray spaces,
tabs, lower case, empty text or the literal ``nan``. Clean symbols are the
pieces trimmed of white space and upper-cased, with empty pieces and ``NAN``
dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proteodelta.functions.numeric import strip_space

# Gene-cell separator and the text that marks a missing symbol.
SYMBOL_SEPARATOR = ";"
MISSING_SYMBOL = "NAN"


def clean_symbol(col: Column) -> Column:
    """One symbol trimmed of white space and upper-cased."""
    return F.upper(strip_space(col))


def clean_symbols(col: Column) -> Column:
    """Distinct clean symbols of a gene cell as an array (empty for NULL)."""
    pieces = F.transform(F.split(F.coalesce(col, F.lit("")), SYMBOL_SEPARATOR), clean_symbol)
    kept = F.filter(pieces, lambda s: (s != "") & (s != MISSING_SYMBOL))
    return F.array_distinct(kept)


def explode_symbols(df: DataFrame, gene_col: str = "gene", out_col: str = "symbol") -> DataFrame:
    """One row per clean symbol of ``gene_col``; rows without symbols vanish."""
    return df.withColumn(out_col, F.explode(clean_symbols(F.col(gene_col))))


def display_label(gene: Column, protein_id: Column) -> Column:
    """Row label: the gene text unless it is NULL, blank or 'nan', else the protein id."""
    g = strip_space(gene)
    missing = gene.isNull() | (g == "") | (F.upper(g) == MISSING_SYMBOL)
    return F.when(missing, protein_id).otherwise(gene)
