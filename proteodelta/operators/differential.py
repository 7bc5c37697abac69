"""Differential expression between paired control and treated replicates.

All statistics are row-local column arithmetic, unrolled over the design's
sample columns so that they stay inside whole-stage code generation: no
shuffle, no Python worker. Only the final tables that group by study shuffle,
and those aggregate with map-side partial aggregation.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proteodelta.design import DEFAULT_DESIGN, FC_THRESHOLD, P_THRESHOLD, Design
from proteodelta.functions.numeric import neg_log10
from proteodelta.functions.stats import t_two_sided_p

DE_COLUMNS = (
    "study_id", "protein_id", "gene", "s1", "s2", "s3", "r1", "r2", "r3",
    "mean_s", "mean_r", "log2fc", "p_value",
)

CATEGORY_UP = "Upregulated"
CATEGORY_DOWN = "Downregulated"
CATEGORY_NONE = "Nonsignificant"


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def _present(c: Column) -> Column:
    return F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))


def row_mean(cols: list[str]) -> Column:
    """Mean of the non-NULL values among ``cols``; NULL when all are NULL."""
    n = _sum([_present(F.col(c)) for c in cols])
    total = _sum([F.coalesce(F.col(c), F.lit(0.0)) for c in cols])
    return F.when(n > 0, total / n)


def row_sample_variance(cols: list[str]) -> tuple[Column, Column, Column]:
    """(count, mean, sample variance) of the non-NULL values among ``cols``."""
    n = _sum([_present(F.col(c)) for c in cols])
    mean = row_mean(cols)
    ss = _sum([F.when(F.col(c).isNotNull(), (F.col(c) - mean) * (F.col(c) - mean)).otherwise(F.lit(0.0)) for c in cols])
    var = F.when(n > 1, ss / (n - 1))
    # Equal values have no spread; their computed deviation may differ from 0 by rounding.
    return n, mean, F.when((n > 1) & _all_equal([F.col(c) for c in cols]), F.lit(0.0)).otherwise(var)


def _all_equal(values: list[Column]) -> Column:
    """True when all values that are present are the same."""
    return F.greatest(*values) == F.least(*values)


def condition_means(df: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Add ``mean_s`` and ``mean_r``: per-row means over the non-NULL replicates."""
    return df.withColumns({"mean_s": row_mean(list(design.control)), "mean_r": row_mean(list(design.treated))})


def paired_statistics(df: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Add n_pairs, mean_diff, t, df and p_value of the paired t-test of treated vs control.

    Only pairs with both values present count. t is NULL below two pairs or
    when every difference is 0, and infinite when the differences are equal
    and non-zero.
    """
    diffs = [F.col(r) - F.col(s) for s, r in design.pairs]
    n = _sum([_present(d) for d in diffs])
    mean = F.when(n > 0, _sum([F.coalesce(d, F.lit(0.0)) for d in diffs]) / n)
    df1 = df.withColumns({"n_pairs": n.cast("int"), "mean_diff": mean})
    dev = [F.when(d.isNotNull(), (d - F.col("mean_diff")) * (d - F.col("mean_diff"))).otherwise(F.lit(0.0)) for d in diffs]
    diff = F.greatest(*diffs)
    sd = F.sqrt(_sum(dev) / (F.col("n_pairs") - 1))
    t = (
        F.when(F.col("n_pairs") < 2, F.lit(None).cast("double"))
        .when(_all_equal(diffs) & (diff == 0), F.lit(None).cast("double"))
        .when(_all_equal(diffs), F.signum(diff) * F.lit(float("inf")))
        .otherwise(F.col("mean_diff") / (sd / F.sqrt(F.col("n_pairs").cast("double"))))
    )
    dof = F.when(F.col("n_pairs") >= 2, F.col("n_pairs") - 1)
    out = df1.withColumns({"t": t, "df": dof.cast("int")})
    return out.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))


def differential_expression(current: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Condition means, log2 fold change (treated minus control) and paired-test p-value per row."""
    stats = paired_statistics(condition_means(current, design), design)
    return stats.withColumn("log2fc", F.col("mean_r") - F.col("mean_s")).select(*DE_COLUMNS)


def paired_t_table(current: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    return paired_statistics(current, design).select(
        "study_id", "protein_id", "n_pairs", "mean_diff", "t", "df", "p_value"
    )


def welch_ttest(current: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Unpaired unequal-variance t-test of treated against control per row."""
    n1, m1, v1 = row_sample_variance(list(design.control))
    n2, m2, v2 = row_sample_variance(list(design.treated))
    df = current.withColumns({"_n1": n1, "_m1": m1, "_v1": v1, "_n2": n2, "_m2": m2, "_v2": v2})
    a = F.col("_v1") / F.col("_n1")
    b = F.col("_v2") / F.col("_n2")
    valid = (F.col("_n1") >= 2) & (F.col("_n2") >= 2) & ~((F.col("_v1") == 0) & (F.col("_v2") == 0))
    t = F.when(valid, (F.col("_m2") - F.col("_m1")) / F.sqrt(a + b))
    dof = F.when(
        valid, (a + b) * (a + b) / (a * a / (F.col("_n1") - 1) + b * b / (F.col("_n2") - 1))
    )
    out = df.withColumns({"welch_t": t, "welch_df": dof})
    return out.withColumn("welch_p", t_two_sided_p(F.col("welch_t"), F.col("welch_df"))).select(
        "study_id", "protein_id", "welch_t", "welch_df", "welch_p"
    )


def ratio_fold_change(de: DataFrame, clip_low: float = 1e-10, clip_high: float = 1e10) -> DataFrame:
    """log2(mean_s / mean_r) with the ratio clipped; NULL for a zero, missing or negative ratio."""
    ratio = F.col("mean_s") / F.col("mean_r")
    valid = (
        F.col("mean_s").isNotNull() & F.col("mean_r").isNotNull() & (F.col("mean_s") != 0) & (F.col("mean_r") != 0)
    )
    clipped = F.least(F.greatest(ratio, F.lit(clip_low)), F.lit(clip_high))
    value = F.when(valid & (ratio >= 0), F.log2(clipped))
    return de.select("study_id", "protein_id", "mean_s", "mean_r", value.alias("ratio_log2fc"))


def is_significant(p: Column, fc: Column, p_threshold: float = P_THRESHOLD, fc_threshold: float = FC_THRESHOLD) -> Column:
    """p below the threshold and |fc| at least the fold threshold; NULL inputs never qualify."""
    return F.coalesce((p < p_threshold) & (F.abs(fc) >= fc_threshold), F.lit(False))


def significant(
    de: DataFrame,
    p_threshold: float = P_THRESHOLD,
    fc_threshold: float = FC_THRESHOLD,
    p_col: str = "p_value",
) -> DataFrame:
    """Rows passing the significance filter on ``p_col`` (raw by default, or ``p_adj``)."""
    return de.where(is_significant(F.col(p_col), F.col("log2fc"), p_threshold, fc_threshold))


def category(p: Column, fc: Column, p_threshold: float = P_THRESHOLD, fc_threshold: float = FC_THRESHOLD) -> Column:
    return (
        F.when((p < p_threshold) & (fc >= fc_threshold), F.lit(CATEGORY_UP))
        .when((p < p_threshold) & (fc <= -fc_threshold), F.lit(CATEGORY_DOWN))
        .otherwise(F.lit(CATEGORY_NONE))
    )


def classify(de: DataFrame, p_threshold: float = P_THRESHOLD, fc_threshold: float = FC_THRESHOLD) -> DataFrame:
    """Label every row Upregulated, Downregulated or Nonsignificant."""
    return de.withColumn("category", category(F.col("p_value"), F.col("log2fc"), p_threshold, fc_threshold))


def category_counts(categories: DataFrame) -> DataFrame:
    return categories.groupBy("study_id", "category").agg(F.count(F.lit(1)).alias("proteins"))


def de_summary(de: DataFrame, p_threshold: float = P_THRESHOLD, fc_threshold: float = FC_THRESHOLD) -> DataFrame:
    """Per study: rows tested, significant, up and down -- one aggregation pass."""
    sig = is_significant(F.col("p_value"), F.col("log2fc"), p_threshold, fc_threshold)
    return de.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(sig).alias("significant"),
        F.count_if(sig & (F.col("log2fc") > 0)).alias("up"),
        F.count_if(sig & (F.col("log2fc") < 0)).alias("down"),
    )


def volcano_points(categories: DataFrame, p_threshold: float = P_THRESHOLD, fc_threshold: float = FC_THRESHOLD) -> DataFrame:
    return categories.select(
        "study_id",
        "protein_id",
        "log2fc",
        neg_log10(F.col("p_value")).alias("neg_log10_p"),
        "category",
        F.lit(-math.log10(p_threshold)).alias("p_line"),
        F.lit(fc_threshold).alias("fc_line"),
    )


def result_profile(de: DataFrame) -> DataFrame:
    return de.groupBy("study_id").agg(
        F.count("log2fc").alias("fc_count"),
        F.min("log2fc").alias("fc_min"),
        F.max("log2fc").alias("fc_max"),
        F.stddev_samp("log2fc").alias("fc_sd"),
        F.count_if(F.col("p_value").isNotNull() & ((F.col("p_value") <= 0) | (F.col("p_value") > 1))).alias(
            "p_outside"
        ),
    )


def correction_impact(first: DataFrame, latest: DataFrame, exports: DataFrame) -> DataFrame:
    """Results of re-exported proteins before and after: ``exports`` counts them per key, above 1 only."""

    def results(rows: DataFrame, suffix: str) -> DataFrame:
        return classify(differential_expression(rows)).select(
            "study_id", "protein_id", *[F.col(c).alias(f"{c}_{suffix}") for c in ("log2fc", "p_value", "category")]
        )

    key = ["study_id", "protein_id"]
    return exports.join(results(first, "before"), key).join(results(latest, "after"), key).select(
        *key, "exports", "log2fc_before", "log2fc_after", "p_value_before", "p_value_after", "category_before", "category_after",
        (F.col("category_before") != F.col("category_after")).alias("changed"),
    )
