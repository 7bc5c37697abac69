"""Current rows: one row per (study, protein), the latest export winning.

Exports are re-sent: files are loaded twice (exact repeats) and corrections
arrive later with new values for the same key. The winner of a key is the
greatest row by ``exported_at``, then ``loaded_at``, then ``source_file``,
then the gene and the six raw sample texts, NULL lowest. Because the winner is
a maximum, the merge is associative, commutative and idempotent: the result
does not depend on row order, on batching, or on merging a batch twice.

At scale the merge is one hash aggregation on the key with map-side partial
aggregation; a study holding a third of all rows is spread over many keys, so
no task sees more than its share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from proteodelta.sources.merge import DEFAULT_BUCKETS, latest_by_key, merge_into, read_merged
from proteodelta.sources.schemas import ABUNDANCE_RAW, SAMPLE_COLUMNS
from proteodelta.sources.tables import coerce_samples

KEY = ("study_id", "protein_id")
# Order in which a key's rows are compared; the greatest wins.
WINNER_ORDER = ("exported_at", "loaded_at", "source_file", "gene", *SAMPLE_COLUMNS)
RAW_COLUMNS = tuple(f.name for f in ABUNDANCE_RAW.fields)


def latest_raw(raw: DataFrame) -> DataFrame:
    """Winning raw row (sample cells still text) per (study_id, protein_id)."""
    winner = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER])).alias("w")
    # Rows are grouped by sorting them; with a hash in front, one number tells most keys apart.
    merged = raw.groupBy(F.xxhash64(*KEY).alias("_hash"), *KEY).agg(winner)
    return merged.select(*KEY, *[F.col(f"w.{c}").alias(c) for c in WINNER_ORDER]).select(*RAW_COLUMNS)


def current_rows(raw: DataFrame) -> DataFrame:
    """Current rows with the sample cells coerced to double."""
    return coerce_samples(latest_raw(raw))


def upsert_current(spark: SparkSession, table_path: str, batch: DataFrame, tag: str | None = None,
                   buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge a batch of raw export rows into the current table at ``table_path``.

    The table keeps the raw sample texts, so later merges compare the same
    values the winner rule compares. Merging is idempotent and order-free.
    ``tag`` names the batch (e.g. a stream epoch); by default a fresh one.
    """
    rows = batch.select(*RAW_COLUMNS)
    merge_into(spark, table_path, rows, KEY, latest_by_key(KEY, WINNER_ORDER), tag or f"batch-{uuid.uuid4().hex[:12]}", buckets)


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Raw current rows of a table maintained by :func:`upsert_current`."""
    table = read_merged(spark, table_path)
    return None if table is None else table.select(*RAW_COLUMNS)


def current_from_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Current rows, coerced, from a maintained current table."""
    table = read_current_table(spark, table_path)
    return None if table is None else coerce_samples(table)
