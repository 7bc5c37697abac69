"""Score documents for toxicity with two Kneser-Ney language models.

One bigram model is counted on texts labelled toxic and one on ordinary texts.
A text's score compares the log-likelihoods that both give it, per word: over the
whole text and over its most toxic passage, so that a few words in a long text
still show. Both models count the different contexts of an expression, not its
occurrences, so copies of a text weigh no more than the text. They back off to
counts shared by the classes, and expressions with fewer than ``RARE`` contexts
rely on those alone; being rare then speaks for neither class. A logistic curve turns the two differences
into a probability; it is fitted on labelled texts that the models did not see.

The models are learnt from a bounded sample of labelled texts and broadcast.
Every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proteodelta.llm.tokens import mix64, slices, split_words

#: Labelled texts of each class that the models are learnt from, about.
SAMPLE_PER_CLASS = 6000
#: Expressions with fewer contexts in the sample rely on shared counts.
RARE = 8
DISCOUNT = 0.75
#: Contexts that the shared counts lend to each expression in either class.
SHARED = 2.0
#: Words in a passage: a single expression, and a sentence or two.
PASSAGES = (2, 32)
#: One of so many sampled texts serves to fit the logistic curve.
CURVE_SHARE = 4


class Model(NamedTuple):
    """Differences of log-probability, toxic less ordinary, by sorted hashes."""

    words: np.ndarray
    word_gain: np.ndarray
    backoff_gain: np.ndarray
    pairs: np.ndarray
    pair_gain: np.ndarray
    curve: np.ndarray


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(starts, word hashes) of the texts, A-Z in lower case, punctuation apart from words kept."""
    words = split_words(texts)
    if not len(words.codes):
        return words.starts, np.empty(0, np.uint64)
    return words.starts, words.hashes(lower=True)[words.codes]


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``known``, whether it is there) of each wanted hash."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def features(model: Model, texts: pa.Array) -> np.ndarray:
    """Per text: 1, gain per word, and gain per word of its most toxic passage of each length."""
    words = split_words(texts)
    out = np.zeros((len(texts), 2 + len(PASSAGES)))
    out[:, 0] = 1
    if not len(words.codes):
        return out
    hashes = words.hashes(lower=True)
    at, known = _find(model.words, hashes)
    gain = np.where(known, model.word_gain[at] if len(model.words) else 0, 0)[words.codes]
    backoff = np.where(known, model.backoff_gain[at] if len(model.words) else 0, 0)[words.codes]
    codes, frequent = words.codes, known[words.codes]
    gain[1:] += backoff[:-1]
    # Only two frequent words can form a frequent pair.
    both = np.flatnonzero(frequent[1:] & frequent[:-1])
    pairs, place = np.unique(codes[both] * len(hashes) + codes[both + 1], return_inverse=True)
    at, there = _find(model.pairs, _pair(hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]))
    if there.any():
        hit = there[place]
        gain[both[hit] + 1] = model.pair_gain[at[place[hit]]]
    total = np.concatenate([[0.0], np.cumsum(gain)])
    for i, (lo, hi) in enumerate(zip(words.starts[:-1], words.starts[1:], strict=True)):
        if hi > lo:
            out[i, 1] = (total[hi] - total[lo]) / (hi - lo)
            for k, length in enumerate(PASSAGES):
                wide = min(length, hi - lo)
                out[i, 2 + k] = (total[lo + wide : hi + 1] - total[lo : hi - wide + 1]).max() / length
    return out


def _probability(model: Model, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ model.curve, -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a slight ridge."""
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [1e-2] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge @ w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(bend, slope)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return w


def _kneser_ney(pairs: DataFrame) -> tuple[np.ndarray, ...]:
    """Model arrays from (first, second, toxic, ordinary): contexts in which word pairs occur."""
    count = F.col("toxic") + F.col("ordinary")
    spread = F.col("toxic_kinds") + F.col("ordinary_kinds") >= RARE
    kinds = [F.sum(F.when(F.col(c) > 0, 1).otherwise(0)).alias(f"{c}_kinds") for c in ("toxic", "ordinary")]
    sums = [F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")]
    total = pairs.agg(*kinds).first()
    second = pairs.groupBy("second").agg(*kinds).where(spread).toPandas()
    first = pairs.groupBy("first").agg(*kinds, *sums).where(spread).toPandas()
    known = pairs.where(count >= RARE).toPandas()
    second["hash"], first["hash"] = (d.pop(c).to_numpy().view(np.uint64) for d, c in ((second, "second"), (first, "first")))
    second, first = second.sort_values("hash"), first.sort_values("hash")
    words = second["hash"].to_numpy()
    everything = max(1, (total[0] or 0) + (total[1] or 0))
    at, there = _find(first["hash"].to_numpy(), words)
    word, spare = {}, {}
    for c, kinds_all in (("toxic", total[0] or 0), ("ordinary", total[1] or 0)):
        seen = second[f"{c}_kinds"].to_numpy()
        lent = (SHARED + DISCOUNT * (seen > 0)) * max(1, kinds_all) / everything
        word[c] = (np.maximum(seen - DISCOUNT, 0) + lent) / max(1, kinds_all)
        after = first[c].to_numpy()
        free = (SHARED + DISCOUNT * first[f"{c}_kinds"].to_numpy()) / (SHARED + after)
        spare[c] = np.where(there, free[at] if len(free) else 1.0, 1.0)
    ends = {n: known[n].to_numpy().view(np.uint64) for n in ("first", "second")}
    (a, there_a), (b, there_b) = _find(words, ends["first"]), _find(words, ends["second"])
    ok = there_a & there_b
    a, b, known = a[ok], b[ok], known[ok]
    at_first, _ = _find(first["hash"].to_numpy(), ends["first"][ok])
    gain = 0.0
    for c, sign in (("toxic", 1), ("ordinary", -1)):
        after = SHARED + first[c].to_numpy()[at_first] if len(first) else np.ones(0)
        gain = gain + sign * np.log(np.maximum(known[c].to_numpy() - DISCOUNT, 0) / after + spare[c][a] * word[c][b])
    pairs_hash = _pair(ends["first"][ok], ends["second"][ok])
    order = np.argsort(pairs_hash)
    return (
        words,
        np.log(word["toxic"] / word["ordinary"]).astype(np.float32),
        np.log(spare["toxic"] / spare["ordinary"]).astype(np.float32),
        pairs_hash[order],
        np.asarray(gain, np.float32)[order] if len(order) else np.empty(0, np.float32),
    )


def learn(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> Model:
    """Fit the models on texts whose label is 1 (toxic) or 0 (ordinary).

    At most about ``SAMPLE_PER_CLASS`` texts of each class are used, chosen by a
    hash of the id. Other labels, labels without a text and ids with both labels
    are left out. Without labels of both classes every text scores 0.5 or the
    share of the only class.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    marks = marks.groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("most")).where("label = most").drop("most")
    sizes = dict(map(tuple, marks.groupBy("label").count().collect()))
    share = F.create_map(*[F.lit(x) for k in (0, 1) for x in (k, min(1.0, SAMPLE_PER_CLASS / max(1, sizes.get(k, 0))))])
    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    sample = marks.where(place < F.element_at(share, F.col("label")))
    # The sample's size is bounded, so it goes to the texts and not the texts to it.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), "id")
    for_curve = F.pmod(F.xxhash64("id", F.lit("curve")), F.lit(CURVE_SHARE)) == 0

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            starts, hashes = _hashed(batch.column("text"))
            toxic = np.repeat(batch.column("label").to_numpy(), np.diff(starts))
            before = [np.concatenate([np.zeros(k, np.uint64), hashes])[: len(hashes)] for k in (1, 2)]
            for k, shifted in enumerate(before):
                for i in range(k + 1):
                    edge = starts[:-1] + i
                    shifted[edge[edge < starts[1:]]] = 0
            columns = [x.view(np.int64) for x in (before[1], before[0], hashes)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(toxic, pa.int32())], ["before", "first", "second", "toxic"])

    # Each context counts once, however many copies of a text repeat it.
    rows = texts.where(~for_curve).select("text", "label").mapInArrow(contexts, "before long, first long, second long, toxic int").distinct()
    pairs = rows.groupBy("first", "second").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).persist()
    model = Model(*_kneser_ney(pairs), np.zeros(2 + len(PASSAGES)))
    pairs.unpersist()
    given = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = features(given.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, x.T)], ["label", *names])

    names = [f"x{i}" for i in range(2 + len(PASSAGES))]
    schema = "label int, " + ", ".join(f"{name} double" for name in names)
    seen = texts.where(for_curve).select("text", "label").mapInArrow(measure, schema).toPandas()
    seen = seen.sort_values(["label", *names])
    y = seen.label.to_numpy().astype(float)
    # The sample holds more toxic texts than there are; weights restore their share.
    weight = np.where(y == 1, *(sizes.get(k, 0) / max(1, (y == k).sum()) for k in (1, 0)))
    curve = _fit_curve(seen[names].to_numpy(), y, weight / max(1e-9, weight.mean())) if len(y) else np.zeros(2 + len(PASSAGES))
    return model._replace(curve=curve)


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: the probability (0 to 1) that a text is toxic.

    Null and empty texts get the score of a text that speaks for neither class. A
    column of that name is replaced; all others pass through.
    """
    given = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c != score_col]
    schema = docs.select(columns).schema.add(score_col, "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            values = _probability(given.value, features(given.value, batch.column(text_col)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*columns, score_col])

    return docs.select(columns).mapInArrow(score, schema)
