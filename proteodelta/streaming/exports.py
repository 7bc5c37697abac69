"""Structured Streaming jobs over arriving abundance exports.

Exports land as Parquet files in a folder; a stream picks them up in arrival
order (oldest file first). All jobs checkpoint their progress, so a stopped
job restarts where it left off:

* :func:`stream_current_upsert` keeps the current table (one row per study
  and protein, latest export winning) up to date. Each micro-batch is merged
  with :func:`proteodelta.sources.current.upsert_current` under the batch's
  epoch id; the merge is idempotent, so a batch replayed after a failure
  changes nothing, and it is order-free, so late rows are simply absorbed.
* :func:`stream_de_results` additionally recomputes the differential
  statistics of the keys a batch touched and merges them into a results table.
* :func:`stream_daily_counts` counts rows per study and UTC day of export with
  Spark's stateful aggregation (no watermark: late rows of any age update
  their day) and writes every updated count into a keyed table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proteodelta.operators.differential import differential_expression
from proteodelta.sources import storage
from proteodelta.sources.current import KEY, RAW_COLUMNS, upsert_current
from proteodelta.sources.merge import (
    DEFAULT_BUCKETS,
    bucket_of,
    latest_by_key,
    merge_into,
    read_merged,
    replace_by_key,
)
from proteodelta.sources.schemas import ABUNDANCE_RAW
from proteodelta.sources.tables import coerce_samples


def export_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Arriving export files as a stream with the declared raw schema, oldest file first."""
    reader = spark.readStream.schema(ABUNDANCE_RAW).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(query_writer, available_now: bool, timeout_s: float | None):
    if available_now:
        query = query_writer.trigger(availableNow=True).start()
    else:
        query = query_writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


def batch_tag(spark: SparkSession, checkpoint_path: str, epoch_id: int) -> str:
    """A name for one batch of one stream, the same when the batch is replayed.

    The stream's id lies in its checkpoint, so a stream with a new checkpoint
    never takes up what another one left.
    """
    stream = json.loads(storage.read_text(spark, f"{checkpoint_path.rstrip('/')}/metadata"))["id"]
    return f"{stream}-epoch-{epoch_id}"


def stream_current_upsert(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    buckets: int = DEFAULT_BUCKETS,
    timeout_s: float | None = None,
):
    """Merge every arriving export batch into the current table at ``table_path``."""

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        upsert_current(spark, table_path, batch, tag=batch_tag(spark, checkpoint_path, epoch_id), buckets=buckets)

    writer = (
        export_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return _run(writer, available_now, timeout_s)


DE_KEY = list(KEY)


def stream_de_results(
    spark: SparkSession,
    source_dir: str,
    current_path: str,
    results_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    buckets: int = DEFAULT_BUCKETS,
    timeout_s: float | None = None,
):
    """Keep per-protein differential results current while exports stream in.

    After merging a batch into the current table, the batch's keys are looked
    up in it and their statistics recomputed and merged into the results table.
    """

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        tag = batch_tag(spark, checkpoint_path, epoch_id)
        upsert_current(spark, current_path, batch, tag=tag, buckets=buckets)
        keys = batch.select(*DE_KEY).distinct().withColumn("bucket", bucket_of(DE_KEY, buckets))
        # Bucket numbers are few; as a plain filter they keep the other partitions from being read.
        numbers = [row[0] for row in keys.select("bucket").distinct().collect()]
        touched = spark.read.parquet(current_path).where(F.col("bucket").isin(numbers)).join(keys.drop("bucket"), DE_KEY, "left_semi")
        # The current table has one row for each key, so there is nothing left to merge.
        results = differential_expression(coerce_samples(touched.select(*RAW_COLUMNS)))
        # A key's statistics are a function of its current row, so replacing
        # the stored ones by the recomputed ones is idempotent.
        merge_into(spark, results_path, results, DE_KEY, replace_by_key(DE_KEY), tag, buckets)

    writer = (
        export_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return _run(writer, available_now, timeout_s)


COUNT_KEY = ["study_id", "day"]
_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def stream_daily_counts(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    buckets: int = 8,
    timeout_s: float | None = None,
):
    """Rows per study and UTC day of export, updated as late rows arrive."""
    counts = (
        export_stream(spark, source_dir, max_files_per_trigger)
        .groupBy("study_id", utc_day(F.col("exported_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at"))
    )
    # Updated counts only grow, so keeping the greatest per key is idempotent.
    resolve = latest_by_key(COUNT_KEY, ["rows", "last_loaded_at"])

    def write_updates(batch: DataFrame, epoch_id: int) -> None:
        merge_into(spark, table_path, batch, COUNT_KEY, resolve, batch_tag(spark, checkpoint_path, epoch_id), buckets)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint_path)
    )
    return _run(writer, available_now, timeout_s)


def read_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """A table maintained by one of the streaming jobs (without its bucket column)."""
    return read_merged(spark, table_path)
