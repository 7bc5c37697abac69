"""Remove passages that occur more than once in a corpus, word for word.

Seed and extend: every text is winnowed to a few anchors, hashes of ``SEED_WORDS``
consecutive words chosen by content, so that equal passages of ``min_words`` words
share an anchor at the same place. Anchors are joined across the corpus. Where
one occurs again, the match is extended both ways, to every run of ``min_words``
words around it, and the extended runs are joined in turn. Words under a run
that has an equal elsewhere are removed; neighbouring runs add up to the maximal
repeats.

Exact copies of a whole text are found by the text's hash and take part in the
joins once. Anchors and runs are compared by 64-bit hashes. No step lists pairs:
a passage that many documents share costs one row for each of its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proteodelta.llm.tokens import Words, gram_hashes, slices, split_words

SEED_WORDS = 8


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest of every ``width`` consecutive values."""
    n = 1
    while n < width:
        step = min(n, width - n)
        values = pick(values[:-step], values[step:])
        n += step
    return values


def anchors(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place) of the winnowed anchors of a text, given its word hashes.

    An anchor is the least hash among the seeds of some run of ``min_words``
    words, so every run has one and equal runs have it at the same place.
    """
    if len(words) < min_words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    seeds = gram_hashes(words, min(SEED_WORDS, min_words))
    width = min_words - min(SEED_WORDS, min_words) + 1
    least = _sliding(np.minimum, seeds, width)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), width) == seeds)
    return seeds[chosen], chosen


def _rows(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    keys = np.repeat(np.array([k for k, _, _ in parts], np.int64), [len(h) for _, h, _ in parts])
    hashes = np.concatenate([np.empty(0, np.uint64), *[h for _, h, _ in parts]]).view(np.int64)
    places = np.concatenate([np.empty(0, np.int64), *[p for _, _, p in parts]]).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(keys), pa.array(places)], ["hash", "key", "at"])


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """(row, word hashes) of each text."""
    words: Words = split_words(batch.column("text"))
    hashes = words.hashes()[words.codes] if len(words.codes) else np.empty(0, np.uint64)
    for i in range(batch.num_rows):
        yield i, hashes[words.starts[i] : words.starts[i + 1]]


def _repeated(places: DataFrame) -> DataFrame:
    """The rows (hash, key, at) whose hash occurs at another place, too."""
    place = F.xxhash64("key", "at")
    again = places.groupBy("hash").agg(F.min(place).alias("least"), F.max(place).alias("most"))
    return places.join(again.where(F.col("least") != F.col("most")).select("hash"), "hash")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 35) -> DataFrame:
    """(id, n_words, n_removed, kept_text): one row per row of ``docs``.

    A word goes if it lies in a run of ``min_words`` words that also starts
    anywhere else in the corpus, be it in the same text. All occurrences go, and
    runs are judged on the texts as given. ``kept_text`` has the other words with
    one space between them. Null and empty texts have no words. Repeated rows are
    copies of each other. Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    ).withColumn("key", F.xxhash64("text"))

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys = batch.column("key").to_pylist()
            yield _rows([(keys[i], *anchors(words, min_words)) for i, words in _texts(batch)])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in slices(batches, "text"):
            keys = batch.column("key").to_pylist()
            # Copies of a text follow each other, and one speaks for all.
            new = [k != before for k, before in zip(keys, [last, *keys], strict=False)]
            last = keys[-1]
            batch = batch.filter(pa.array(new))
            keys, seeds = batch.column("key").to_pylist(), batch.column("seeds")
            parts = []
            for i, words in _texts(batch):
                at = seeds[i].values.to_numpy()
                runs = gram_hashes(words, min_words)
                # A run covers a seed if it starts up to ``before`` words ahead of it.
                before = min_words - min(SEED_WORDS, min_words)
                edges = np.zeros(len(runs) + 1, np.int64)
                np.add.at(edges, np.maximum(at - before, 0), 1)
                np.add.at(edges, np.minimum(at + 1, len(runs)), -1)
                near = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                parts.append((keys[i], runs[near], near))
            yield _rows(parts)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            distinct = words.distinct.to_numpy(zero_copy_only=False)
            starts, copied = batch.column("starts"), batch.column("copied").to_pylist()
            sizes, gone, kept = np.diff(words.starts), [], []
            for i, size in enumerate(sizes.tolist()):
                edges = np.zeros(size + 1, np.int64)
                if starts[i].is_valid:
                    at = starts[i].values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + min_words, -1)
                stay = np.cumsum(edges[:-1]) == 0
                if copied[i] and size >= min_words:
                    stay[:] = False
                own = words.codes[words.starts[i] : words.starts[i + 1]][stay]
                gone.append(size - len(own))
                kept.append(b" ".join(distinct[own].tolist()).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )

    places = "hash long, key long, at int"
    seeds = _repeated(texts.select("key", "text").mapInArrow(seed, places))
    by_text = seeds.groupBy("key").agg(F.collect_set("at").alias("seeds"))
    # Both joins with the texts use the same columns, so the texts are shuffled once.
    around = texts.join(by_text, "key").select("id", "key", "text", "seeds")
    runs = _repeated(around.mapInArrow(extend, places))
    starts = runs.groupBy("key").agg(F.collect_set("at").alias("starts"))
    copies = texts.groupBy("key").count().where(F.col("count") > 1).select("key", F.lit(True).alias("copied"))
    marked = texts.join(starts, "key", "left").join(copies, "key", "left")
    marked = marked.select("id", "text", "starts", F.coalesce("copied", F.lit(False)).alias("copied"))
    result = marked.mapInArrow(remove, f"id {kind}, n_words long, n_removed long, kept_text string")
    return result.withColumnRenamed("id", id_col)
