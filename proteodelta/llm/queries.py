"""Ready-made jobs on the tables of a data folder, one function per question.

Each takes a Spark session and the folder, and applies an operator of this
package to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proteodelta.llm import contexttree, decontaminate, divergence, licenses, mixing, secrets, simhash, substrings, tokenfiles, topk, toxicity
from proteodelta.sources.storage import scratch_path

#: Sources take these weights in turn.
MIX_WEIGHTS = (5, 2, 1)
FOLDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(id_col: str = "doc_id") -> Column:
    """Column: the document's fold, 0 to 4, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of sources takes from each document."""
    mixed = mixing.mix_copies(_table(spark, folder, "documents"), MIX_WEIGHTS, ratio=1.5, max_copies=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials or other random strings."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, secrets.KINDS),
        F.sha2(secrets.span_list("spans", secrets.KINDS[:3]), 256).alias("base_sha256"),
        secrets.span_list().alias("spans"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, with the share of the template they cover."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being toxic; documents of fold 0 are held out from learning."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn(docs, _table(spark, folder, "labels").where(fold() != 0))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth vector."""
    vectors = topk.quantised(_table(spark, folder, "embeddings"), "vec_id", "embedding", scale=256)
    found = topk.search(vectors.where(F.col("id") % 50 == 0), vectors, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", simhash.fingerprint_hex().alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of benchmark items, and how many of their words those cover."""
    found = decontaminate.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    left = substrings.remove_repeats(_table(spark, folder, "documents"), min_words=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a byte model and a word-frequency baseline; fold 1 is held out."""
    scored = contexttree.score_texts(_table(spark, folder, "documents"), fold() != 1)
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in wording, and the ten terms that mark each."""
    return divergence.source_divergence(_table(spark, folder, "documents"), min_docs=10, top=10)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as searchable token files and read each document's place, length and checksum back."""
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenfiles.write_tokens(_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    found = tokenfiles.read_tokens(spark, path).select("id", "shard", "place", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
    start = (F.col("start") + F.col("place")).alias("start")
    return found.join(tokenfiles.shard_starts(spark, path), "shard").select(F.col("id").alias("doc_id"), start, "n_tokens", "ids_crc32")
