"""Readers for text files of the tools around an analysis: interaction lines and gene-set lines.

Both are tab-separated lines of varying length, so they are read as text and
split here; large files are still read in parts by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines with fewer fields are messages or cut off, not interactions.
MIN_INTERACTION_FIELDS = 11


def _fields(spark: SparkSession, path: str) -> DataFrame:
    # Files written on other systems may end lines with a carriage return.
    fields = F.split(F.regexp_replace("value", r"\r$", ""), "\t", -1)
    # As a generated row, a line is split once and not again for every use of a field.
    return spark.read.text(path).select(F.explode(F.array(fields)).alias("f"))


def read_interaction_lines(spark: SparkSession, path: str, score_field: int = -1) -> DataFrame:
    """(name_a, name_b, score) of headed interaction lines at ``path``.

    Names are the third and fourth field; the score is the last one, or the one at
    ``score_field`` (from 1). The first line is the header, in every file of a folder.
    A score that is not a number is NULL; a file without lines gives no rows.
    """
    lines = _fields(spark, path)
    header = lines.head()
    if header is not None:
        lines = lines.where(F.col("f") != F.array(*map(F.lit, header["f"])))
    return lines.where(F.size("f") >= MIN_INTERACTION_FIELDS).select(
        F.col("f")[2].alias("name_a"), F.col("f")[3].alias("name_b"),
        F.try_element_at("f", F.lit(score_field)).try_cast("double").alias("score"),
    )


def read_gene_set_lines(spark: SparkSession, path: str, library: str) -> DataFrame:
    """(library, term, description, genes) of lines that hold a term, its description and its members.

    Blank lines are skipped; a term without members has an empty list. There is no header.
    """
    lines = _fields(spark, path).where(F.trim(F.col("f")[0]) != "")
    return lines.select(
        F.lit(library).alias("library"), F.col("f")[0].alias("term"), F.get("f", F.lit(1)).alias("description"),
        F.slice("f", 3, F.greatest(F.size("f") - 2, F.lit(0))).alias("genes"),
    )
