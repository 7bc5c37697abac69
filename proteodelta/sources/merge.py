"""Key-based merge (upsert) into a bucketed Parquet table.

A merged table is partitioned by ``bucket = pmod(xxhash64(key), buckets)``.
Merging a batch rewrites only the buckets the batch touches:

1. the touched buckets' existing rows (read with partition pruning) are
   combined with the batch by ``resolve`` -- a function of the union that
   returns one row per key;
2. the result is written to a staging folder named by the batch's tag;
3. the touched buckets are replaced from the staging copy with dynamic
   partition overwrite.

If a run stops after step 2, re-running the same tag reuses the complete
staging copy, so the old rows it already absorbed are never lost; with an
idempotent ``resolve`` (a maximum, a replacement by a newer value) re-running
any step changes nothing. A batch's cost is proportional to the buckets it
touches, not to the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proteodelta.sources import storage

BUCKET = "bucket"
# Marks rows of the batch being merged (True) against rows already stored.
INCOMING = "_incoming"
DEFAULT_BUCKETS = 64
# Written after each successful merge; names the last merged batch.
COMMIT_MARKER = "_COMMITTED"
# Rows are written again with every merge that touches their bucket, so small files count for more than quick packing.
COMPRESSION = "zstd"


def bucket_of(key: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def _committed(spark: SparkSession, table_path: str) -> bool:
    return storage.path_exists(spark, f"{table_path.rstrip('/')}/{COMMIT_MARKER}")


def read_merged(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The merged table without its bucket column, or None before the first merge."""
    if not _committed(spark, table_path):
        return None
    return spark.read.parquet(table_path).drop(BUCKET)


def merge_into(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    key: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    tag: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge ``batch`` into the table at ``table_path``; ``tag`` names this batch's staging copy."""
    staging = f"{table_path.rstrip('/')}/_staging/{tag}"
    columns = batch.columns
    made_staging = not storage.is_complete(spark, staging)
    if made_staging:
        rows = batch.withColumn(BUCKET, bucket_of(key, buckets)).withColumn(INCOMING, F.lit(True))
        existing = None
        if _committed(spark, table_path):
            existing = spark.read.parquet(table_path)
            # A few numbers at most, so that only those partitions are read.
            touched = [row[0] for row in rows.select(BUCKET).distinct().collect()]
            existing = existing.where(F.col(BUCKET).isin(touched)).select(*columns, BUCKET).withColumn(INCOMING, F.lit(False))
        union = rows if existing is None else existing.unionByName(rows)
        merged = resolve(union.drop(BUCKET)).select(*columns)
        merged.withColumn(BUCKET, bucket_of(key, buckets)).write.mode("overwrite").partitionBy(BUCKET).parquet(staging, compression=COMPRESSION)
    staged = spark.read.parquet(staging)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(table_path, compression=COMPRESSION)
    )
    storage.write_text(spark, f"{table_path.rstrip('/')}/{COMMIT_MARKER}", tag)
    if made_staging:
        # Only a staging copy written by this call is removed; one left by a
        # stopped earlier run is kept.
        storage.delete_tree(spark, staging)


def latest_by_key(key: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A resolver keeping, per key, the row greatest by ``order`` (NULL lowest)."""

    def resolve(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in key and c not in order and c != INCOMING]
        ordered = [*order, *others]
        winner = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_w")
        return df.groupBy(*key).agg(winner).select(*key, *[F.col(f"_w.{c}").alias(c) for c in ordered])

    return resolve


def replace_by_key(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A resolver in which an incoming row replaces the stored row of its key."""

    def resolve(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in key and c != INCOMING]
        winner = F.max(F.struct(F.col(INCOMING), *[F.col(c) for c in others])).alias("_w")
        return df.groupBy(*key).agg(winner).select(*key, *[F.col(f"_w.{c}").alias(c) for c in others])

    return resolve
