"""Validation, the current-row merge and its streaming form."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from proteodelta.functions.numeric import coerce_double
from proteodelta.sources import storage
from proteodelta.sources.current import current_rows, read_current_table, upsert_current
from proteodelta.sources.tables import InputValidationError, read_abundance
from proteodelta.streaming import exports

T0 = dt.datetime(2025, 1, 1, 0, 0)


def raw_rows():
    day = dt.timedelta(days=1)
    return [
        (1, "P1", "G1", "1", "2", "3", "4", "5", "6", "f1.csv", T0, T0 + day),
        (1, "P1", "G1", "1", "2", "3", "4", "5", "6", "f1.csv", T0, T0 + day),  # exact repeat
        (1, "P1", "G1", "9", "9", "9", "9", "9", "9", "f2.csv", T0 + day, T0 + 40 * day),  # late correction
        (1, "P2", None, "NaN", " 2 ", "x", "0", None, "", "f1.csv", T0, T0 + day),
        (2, "P1", "g2", "1", "1", "1", "2", "2", "2", "f3.csv", T0 + 2 * day, T0 + 3 * day),
    ]


COLUMNS = "study_id long, protein_id string, gene string, s1 string, s2 string, s3 string, r1 string, r2 string, r3 string, source_file string, exported_at timestamp, loaded_at timestamp"


def test_validation_rejects_bad_inputs(spark):
    folder = tempfile.mkdtemp(prefix="abundance-test-")
    spark.createDataFrame(raw_rows(), COLUMNS).drop("s2").write.mode("overwrite").parquet(f"{folder}/missing")
    with pytest.raises(InputValidationError):
        read_abundance(spark, f"{folder}/missing")
    spark.createDataFrame([], COLUMNS).write.mode("overwrite").parquet(f"{folder}/empty")
    with pytest.raises(InputValidationError):
        read_abundance(spark, f"{folder}/empty")
    spark.createDataFrame(raw_rows(), COLUMNS).withColumnRenamed("gene", " gene ").write.mode("overwrite").parquet(f"{folder}/padded")
    assert read_abundance(spark, f"{folder}/padded").count() == 5


def test_current_rows_latest_wins(spark):
    cur = {(r["study_id"], r["protein_id"]): r for r in current_rows(spark.createDataFrame(raw_rows(), COLUMNS)).collect()}
    assert len(cur) == 3
    assert cur[(1, "P1")]["s1"] == 9.0 and cur[(1, "P1")]["source_file"] == "f2.csv"
    assert (cur[(1, "P2")]["s1"], cur[(1, "P2")]["s2"], cur[(1, "P2")]["s3"], cur[(1, "P2")]["r1"], cur[(1, "P2")]["r3"]) == (None, 2.0, None, 0.0, None)


def test_cells_become_numbers_with_one_search_each(spark):
    cells = [" 1.5", "\t\x0b2\f\r\n", ".5", "1.", "-3e2", "1,234", "1.5d", "NaN", "inf", "", " ", "1 2", "0x1p3", "1\u00a0", None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string").withColumn("v", coerce_double(F.col("c")))
    assert [r["v"] for r in df.orderBy("i").collect()] == [1.5, 2.0, 0.5, 1.0, -300.0] + [None] * 10
    plan = df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("rlike") == 1 and "regexp_replace" not in plan


def test_upsert_is_idempotent_and_order_free(spark):
    rows = raw_rows()
    table = tempfile.mkdtemp(prefix="current-test-") + "/current"
    upsert_current(spark, table, spark.createDataFrame(rows[2:], COLUMNS), buckets=4)
    upsert_current(spark, table, spark.createDataFrame(rows[:2], COLUMNS), buckets=4)
    upsert_current(spark, table, spark.createDataFrame(rows[:2], COLUMNS), buckets=4)
    merged = sorted(tuple(r) for r in read_current_table(spark, table).collect())
    batch = sorted(tuple(r) for r in current_rows(spark.createDataFrame(rows, COLUMNS)).select(
        *[F.col(c) for c in read_current_table(spark, table).columns]).collect())
    assert len(merged) == len(batch) == 3
    assert all(name.endswith(".zstd.parquet") for name in map(str, Path(table).glob("bucket=*/part-*")))
    assert [r[:3] for r in merged] == [r[:3] for r in batch]


def test_stream_restart_loses_and_doubles_nothing(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    rows = raw_rows()
    spark.createDataFrame(rows[:3], COLUMNS).coalesce(1).write.mode("append").parquet(f"{work}/in")
    exports.stream_current_upsert(spark, f"{work}/in", f"{work}/current", f"{work}/ckpt", buckets=4)
    exports.stream_daily_counts(spark, f"{work}/in", f"{work}/counts", f"{work}/ckpt2")
    # More exports arrive after a stop; the restarted jobs pick up only those.
    spark.createDataFrame(rows[3:], COLUMNS).coalesce(1).write.mode("append").parquet(f"{work}/in")
    exports.stream_current_upsert(spark, f"{work}/in", f"{work}/current", f"{work}/ckpt", buckets=4)
    exports.stream_daily_counts(spark, f"{work}/in", f"{work}/counts", f"{work}/ckpt2")
    got = {(r["study_id"], r["protein_id"]): r["source_file"] for r in read_current_table(spark, f"{work}/current").collect()}
    assert got == {(1, "P1"): "f2.csv", (1, "P2"): "f1.csv", (2, "P1"): "f3.csv"}
    counts = {(r["study_id"], r["day"].isoformat()): r["rows"] for r in exports.read_table(spark, f"{work}/counts").collect()}
    assert counts == {(1, "2025-01-01"): 3, (1, "2025-01-02"): 1, (2, "2025-01-03"): 1}


@pytest.mark.parametrize("step", ["write_text", "delete_tree"])
def test_stopped_merge_is_replayed_and_a_new_checkpoint_keeps_all_keys(spark, monkeypatch, step):
    work = tempfile.mkdtemp(prefix="stream-stop-test-")
    rows = raw_rows()

    def stop(*args):
        raise RuntimeError("stopped")

    spark.createDataFrame(rows[:3], COLUMNS).coalesce(1).write.parquet(f"{work}/first")
    with monkeypatch.context() as patch:
        patch.setattr(storage, step, stop)
        with pytest.raises(Exception, match="stopped"):
            exports.stream_current_upsert(spark, f"{work}/first", f"{work}/current", f"{work}/ckpt", buckets=4)
    exports.stream_current_upsert(spark, f"{work}/first", f"{work}/current", f"{work}/ckpt", buckets=4)
    spark.createDataFrame(rows[3:], COLUMNS).coalesce(1).write.parquet(f"{work}/second")
    exports.stream_current_upsert(spark, f"{work}/second", f"{work}/current", f"{work}/new-ckpt", buckets=4)
    got = {(r["study_id"], r["protein_id"]): r["source_file"] for r in read_current_table(spark, f"{work}/current").collect()}
    assert got == {(1, "P1"): "f2.csv", (1, "P2"): "f1.csv", (2, "P1"): "f3.csv"}
