"""Ranks within large groups, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proteodelta.sources.storage import materialize

# Parts that a group's range of values is cut into.
PARTS = 4096


def rank_by_size(df: DataFrame, by: Sequence[str], value: str, tie: str, out: str = "rank") -> DataFrame:
    """Add ``out``: 1 for the greatest |value| of each ``by`` group, ties by ``tie`` (text) ascending.

    A group's values are cut into even parts between 0 and its greatest; ranks start
    after the rows of all greater parts. Zeros, which may be many, are cut by the
    beginning of their ``tie`` instead. ``df`` is read three times, so it should be
    stored; its values must not be NULL or NaN.
    """
    by = list(by)
    size = F.abs(F.col(value))
    greatest = df.groupBy(*by).agg(F.max(size).alias("_greatest"))
    part = F.when(size == 0, F.lit(-1)).otherwise(F.floor(size / F.col("_greatest") * PARTS)).alias("_part")
    start = F.when(size == 0, F.substring(tie, 1, 9)).otherwise(F.lit("")).alias("_start")
    cut = materialize(df.join(greatest, by).select(*df.columns, part, start))
    counts = cut.groupBy(*by, "_part", "_start").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*by).orderBy(F.desc("_part"), "_start")
    before = counts.select(*by, "_part", "_start", (F.sum("_n").over(order) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*by, "_part", "_start").orderBy(F.abs(F.col(value)).desc(), tie))
    ranked = cut.withColumn("_within", within).join(before, [*by, "_part", "_start"])
    return ranked.select(*df.columns, (F.col("_before") + F.col("_within")).alias(out))
