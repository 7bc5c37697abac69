"""Plan shape: row-local statistics stay in the JVM without shuffles; top-k is partial."""

from __future__ import annotations

from proteodelta.operators import differential as de_ops
from proteodelta.operators import matrix

SCHEMA = "study_id long, protein_id string, gene string, s1 double, s2 double, s3 double, r1 double, r2 double, r3 double"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_differential_chain_has_no_shuffle_or_python(spark):
    df = spark.createDataFrame([(1, "a", "G", 1.0, 2.0, 3.0, 2.0, 3.0, 5.0)], SCHEMA)
    plan = plan_of(de_ops.classify(de_ops.differential_expression(df)))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEval" not in plan


def test_top_effect_limits_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, "a", "G", 1.0, 2.0, 3.0, 2.0, 3.0, 5.0)], SCHEMA).withColumn("log2fc", df_col())
    plan = plan_of(matrix.top_effect_proteins(df))
    assert "WindowGroupLimit" in plan


def df_col():
    from pyspark.sql import functions as F

    return F.col("r1") - F.col("s1")
