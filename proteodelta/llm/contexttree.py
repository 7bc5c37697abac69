"""Score texts with a byte-level language model by context-tree weighting.

A text is read as lower-case words with a space behind each, and one more space
at its end. Every byte is eight binary decisions. For each decision the tree
holds Krichevsky-Trofimov estimates in the context of the last 0 to ``DEPTH``
bytes, and context-tree weighting mixes them across all depths by how well each
has coded the corpus. The result is a proper probability, given as log10 and as
code length per byte.

The tree keeps every context of the training texts, so it grows with the corpus
and is never gathered in one place. Texts are gathered into chunks, and each chunk
counts its distinct grams: a byte with its context. The last ``BRANCH`` bytes of a
context place a gram in one of ``CELLS`` cells. A chunk sends each cell one row with
its grams, packed to about a byte each. A cell adds them up as they stream by,
weights its branches of the tree, and sends each chunk the scores of the grams it
has. Only the levels above the branches go through the driver: at most 2 ** 24
decisions, and some hundred thousand in prose. Counts of words take the same way
and give a word-frequency baseline for comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proteodelta.llm.tokens import mix64, slices, split_words
from proteodelta.sources.storage import materialize, scratch_path

DEPTH = 6
#: Depth from which the tree is split into branches.
BRANCH = 3
#: Cells that the grams are dealt to, and as many for the words.
CELLS = 1024
#: Bytes of text in a chunk, about.
CHUNK_BYTES = 16 << 20
#: Bytes whose grams are in memory at a time.
BLOCK_BYTES = 1 << 20
#: Bytes of packed grams whose branches are weighted at a time, or one cell.
BRANCH_BYTES = 1 << 19
#: Scores travel as whole numbers of this part of a decimal digit.
UNIT = 2.0**-24
#: Estimates for counts below this come from a table.
SMALL = 1 << 12
#: Stands for the end of a text among the words.
END = np.uint64(xxhash.xxh3_64_intdigest(b" end "))


class Bytes(NamedTuple):
    """Texts as the bytes that are coded: text i ends before ends[i], where the next one starts."""

    data: np.ndarray
    ends: np.ndarray


class Nodes(NamedTuple):
    """The decisions of one depth on one bit: counts, log estimate, and where they hang."""

    of_gram: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    first: np.ndarray

    @property
    def one(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)


class Top(NamedTuple):
    """What the upper levels give each decision below them, by its number in order.

    ``fixed`` is their share in the chance of a one, ``left`` the weight of deeper
    levels, and ``alone`` the chance where the deeper levels know nothing.
    """

    upper: np.ndarray
    fixed: np.ndarray
    left: np.ndarray
    alone: np.ndarray


def coded_bytes(texts: pa.Array) -> Bytes:
    """Bytes of the texts in lower case, one space behind each word and one more behind each text."""
    if not len(texts):
        return Bytes(np.empty(0, np.uint8), np.empty(0, np.int64))
    empty, spaces = (pa.scalar(x, pa.large_binary()) for x in (b"", b"  "))
    padded = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), empty), empty, spaces)
    offsets = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset : padded.offset + len(padded) + 1]
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A") : ord("Z") + 1] += 32
    lower[9:14] = 32
    data = lower[np.frombuffer(padded.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    kept = data != 32
    kept[1:] |= kept[:-1].copy()
    starts = offsets[:-1] - offsets[0]
    kept[offsets[1:] - offsets[0] - 1] = True
    return Bytes(data[kept], np.cumsum(np.add.reduceat(kept, starts, dtype=np.int64)))


def gram_blocks(text: Bytes) -> Iterator[tuple[int, np.ndarray]]:
    """(place of the first byte, gram of each byte), block by block.

    A gram is the byte below its DEPTH predecessors, the latest on top, with zeros
    before the start of the text.
    """
    for at in range(0, len(text.data), BLOCK_BYTES):
        start = max(0, at - DEPTH)
        data = text.data[start : at + BLOCK_BYTES].astype(np.uint64)
        place = np.arange(len(data))
        oldest = np.zeros(len(data), np.int64)
        begins = text.ends[np.searchsorted(text.ends, start) : np.searchsorted(text.ends, start + len(data))] - start
        oldest[begins] = begins
        reach = place - np.maximum.accumulate(oldest)
        grams = data.copy()
        for k in range(1, DEPTH + 1):
            grams[k:] |= np.where(reach[k:] >= k, data[:-k], np.uint64(0)) << np.uint64(8 * (DEPTH + 1 - k))
        yield at, grams[at - start :]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _added(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts in order and the sums of their counts; few parts are in memory at a time."""
    waiting, held, size = [(np.empty(0, np.uint64), np.empty(0, np.int64))], 0, 0
    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size > held + BLOCK_BYTES:
            waiting = [_summed(*map(np.concatenate, zip(*waiting, strict=True)))]
            held = size = len(waiting[0][0])
    return _summed(*map(np.concatenate, zip(*waiting, strict=True)))


def count_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of the texts, in order, and how often each occurs."""
    return _added(np.unique(grams, return_counts=True) for _, grams in gram_blocks(coded_bytes(texts)))


def text_scores(texts: pa.Array, known: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log10 probability, bytes) of each text, from the scores of all its grams in order."""
    text = coded_bytes(texts)
    total, begins = np.zeros(len(texts)), np.concatenate([[0], text.ends])
    for at, grams in gram_blocks(text):
        order = np.argsort(grams)  # Sorted lookups stay in the processor's cache.
        each = np.empty(len(grams))
        each[order] = scores[np.searchsorted(known, grams[order])]
        inside = slice(np.searchsorted(text.ends, at, "right"), np.searchsorted(text.ends, at + len(grams)) + 1)
        total[inside] += np.add.reduceat(each, np.maximum(begins[inside] - at, 0))
    return total, np.diff(begins)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving x up by 8."""
    shift = np.ones_like(x)
    for k in range(8):
        shift *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


_LOG_GAMMA = {above: _log_gamma(np.arange(SMALL) + above) for above in (0.5, 1.0)}


def _log_gamma_above(counts: np.ndarray, above: float) -> np.ndarray:
    """Log of gamma(count + above); ``above`` is 0.5 or 1."""
    out = _LOG_GAMMA[above][np.minimum(counts, SMALL - 1).astype(np.int64)]
    large = np.flatnonzero(counts >= SMALL)
    out[large] = _log_gamma(counts[large] + above)
    return out


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma_above(zeros, 0.5) + _log_gamma_above(ones, 0.5) - _log_gamma_above(zeros + ones, 1.0) - math.log(math.pi)


def _weighted(own: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log probability of both halves, share of the own estimate in it)."""
    return np.logaddexp(own, deeper) - math.log(2), 1 / (1 + np.exp(np.clip(deeper - own, -700, 700)))


class Branches:
    """The levels from BRANCH down of the contexts whose grams are given, each gram once."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        #: Per depth, the deepest first: grams cut to the depth, their counts, and where the level before hangs.
        self.levels = [(grams[order], counts[order].astype(float), np.empty(0, np.int64))]
        for depth in range(DEPTH - 1, BRANCH - 1, -1):
            below, n, _ = self.levels[-1]
            mask = np.uint64((1 << 8 * (DEPTH + 1)) - (1 << 8 * (DEPTH + 1 - depth)) | 255)
            cut, up = np.unique(below & mask, return_inverse=True)
            self.levels.append((cut, np.bincount(up, n, len(cut)), up))
        self.order = order

    def weigh(self, bit: int) -> tuple[list[Nodes], list[np.ndarray], np.ndarray, np.ndarray]:
        """(nodes per depth, own shares per depth, log probability and upper decision of the last depth's nodes)."""
        nodes, shares, coded = [], [], np.empty(0)
        for grams, counts, up in self.levels:
            # Sorted grams with equal context and equal leading bits of the byte stand together.
            decision = grams >> np.uint64(8 - bit)
            new = np.concatenate([[True], decision[1:] != decision[:-1]])
            of_gram = np.cumsum(new) - 1
            is_one = (grams >> np.uint64(7 - bit) & np.uint64(1)).astype(float)
            total, ones = np.bincount(of_gram, counts), np.bincount(of_gram, counts * is_one)
            level = Nodes(of_gram, total - ones, ones, np.flatnonzero(new))
            own = _log_estimate(level.zeros, level.ones)
            if nodes:
                parents = of_gram[up[nodes[-1].first]]
                coded, share = _weighted(own, np.bincount(parents, coded, len(own)))
            else:
                coded, share = own, np.ones(len(own))
            nodes.append(level)
            shares.append(share)
        return nodes, shares, coded, upper_decision(self.levels[-1][0][nodes[-1].first], bit)

    def summary(self) -> tuple[np.ndarray, ...]:
        """(upper decision, log probability below it, zeros, ones)."""
        parts = []
        for bit in range(8):
            nodes, _, coded, upper = self.weigh(bit)
            keys, place = np.unique(upper, return_inverse=True)
            parts.append((keys, *(np.bincount(place, x) for x in (coded, nodes[-1].zeros, nodes[-1].ones))))
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    def scores(self, top: Top) -> np.ndarray:
        """log10 probability of each given gram's byte after its context."""
        grams = self.levels[0][0]
        out = np.zeros(len(grams))
        for bit in range(8):
            nodes, shares, _, upper = self.weigh(bit)
            at = np.searchsorted(top.upper, upper)
            fixed, left, alone = (x[at] for x in top[1:])
            for i in range(len(nodes) - 1, -1, -1):
                level = nodes[i]
                # A context that the training texts lack leaves the decision to the next shorter one.
                alone = np.where(level.zeros + level.ones > 0, fixed + left * level.one, alone)
                fixed, left = fixed + left * shares[i] * level.one, left * (1 - shares[i])
                if i:
                    hang = level.of_gram[self.levels[i][2][nodes[i - 1].first]]
                    fixed, left, alone = fixed[hang], left[hang], alone[hang]
            chance = alone[nodes[0].of_gram]
            out += np.log10(np.where(grams >> np.uint64(7 - bit) & np.uint64(1) == 1, chance, 1 - chance))
        given = np.empty(len(out))
        given[self.order] = out
        return given


def upper_decision(grams: np.ndarray, bit: int) -> np.ndarray:
    """The last BRANCH - 1 bytes of the context, and the byte's leading bits behind a one."""
    byte = grams & np.uint64(255) | np.uint64(256)
    return (grams >> np.uint64(8 * (DEPTH + 2 - BRANCH)) << np.uint64(8) | byte >> np.uint64(8 - bit)).astype(np.int64)


def weigh_top(upper: np.ndarray, deeper: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> Top:
    """Weight the levels above the branches, from the sums of ``Branches.summary``."""
    numbers, place = np.unique(upper, return_inverse=True)
    keys, levels = numbers, []
    deeper, zeros, ones = (np.bincount(place, x, len(keys)) for x in (deeper, zeros, ones))
    for _ in range(BRANCH):
        coded, share = _weighted(_log_estimate(zeros, ones), deeper)
        # The byte above the leading bits is the oldest of the context.
        keys, up = np.unique(keys >> 16 << 8 | keys & 255, return_inverse=True)
        levels.append((zeros, ones, share, up))
        deeper, zeros, ones = (np.bincount(up, x, len(keys)) for x in (coded, zeros, ones))
    fixed, left, alone = np.zeros(len(keys)), np.ones(len(keys)), np.full(len(keys), 0.5)
    for zeros, ones, share, up in reversed(levels):
        fixed, left, alone = fixed[up], left[up], alone[up]
        one = (ones + 0.5) / (zeros + ones + 1)
        alone = np.where(zeros + ones > 0, fixed + left * one, alone)
        fixed, left = fixed + left * share * one, left * (1 - share)
    return Top(numbers, fixed, left, alone)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes; equal places of all numbers stand together."""
    return pa.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int, kind: type = np.int64) -> np.ndarray:
    """The ``size`` numbers that ``pack`` was given."""
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Keys in order, as their packed differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpack(packed, size, np.uint64), dtype=np.uint64)


#: A cell's keys in order and a number for each; ``size`` is how many.
PACKED = "cell int, size int, keys binary, numbers binary"


def deal(keys: np.ndarray, numbers: np.ndarray, cells: np.ndarray) -> pa.Table:
    """Rows as in PACKED from keys in order, their numbers and their cells."""
    order = np.argsort(cells, kind="stable")
    held, starts = np.unique(cells[order], return_index=True)
    parts = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)], strict=True)]
    columns = {
        "cell": pa.array(held, pa.int32()),
        "size": pa.array([len(part) for part in parts], pa.int32()),
        "keys": pa.array([pack_keys(keys[part]) for part in parts], pa.binary()),
        "numbers": pa.array([pack(numbers[part]) for part in parts], pa.binary()),
    }
    return pa.table(columns)


def gram_cells(grams: np.ndarray) -> np.ndarray:
    """The cell of each gram: one for all that share the last BRANCH bytes of context."""
    return (mix64(grams >> np.uint64(8 * (DEPTH + 1 - BRANCH))) % np.uint64(CELLS)).astype(np.uint16)


def word_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(CELLS) + np.uint64(CELLS)).astype(np.uint16)


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each cell, from rows in order of cells. Only the sums of a cell are in memory."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for cell, own in groupby(rows, lambda row: row["cell"]):
        keys, numbers = _added((unpack_keys(row["keys"], row["size"]), unpack(row["numbers"], row["size"])) for row in own)
        yield deal(keys, numbers, np.full(len(keys), cell)).combine_chunks().to_batches()[0]


def _branches(rows: pa.RecordBatch) -> Branches:
    sizes = rows.column("size").to_pylist()
    keys = map(unpack_keys, rows.column("keys").to_pylist(), sizes)
    return Branches(np.concatenate(list(keys)), np.concatenate(list(map(unpack, rows.column("numbers").to_pylist(), sizes))))


def gram_scores(grams: DataFrame) -> DataFrame:
    """Rows as in PACKED, with the score of each gram's byte in its context for the count of the gram.

    Each cell is one row. A score is a log10 probability without its sign, in
    units of UNIT. Counts may be 0, for grams that the training texts lack.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "keys", BRANCH_BYTES):
            yield pa.RecordBatch.from_arrays([*map(pa.array, _branches(rows).summary())], ["upper", "deeper", "zeros", "ones"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "keys", BRANCH_BYTES):
            scores = np.rint(_branches(rows).scores(top.value) / -UNIT).astype(np.int64)
            ends = np.cumsum(rows.column("size").to_numpy())
            numbers = pa.array([pack(part) for part in np.split(scores, ends[:-1])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("cell", "size", "keys")), numbers], ["cell", "size", "keys", "numbers"])

    below = grams.mapInArrow(summarise, "upper long, deeper double, zeros double, ones double")
    sums = below.groupBy("upper").agg(*(F.sum(c).alias(c) for c in ("deeper", "zeros", "ones"))).toArrow()
    top = grams.sparkSession.sparkContext.broadcast(weigh_top(*(sums[c].to_numpy() for c in ("upper", "deeper", "zeros", "ones"))))
    return grams.mapInArrow(score, PACKED)


def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of chunks with the numbers that their cell has for their keys.

    Rows come in order of cells; the first of a cell has no chunk and holds its numbers.
    """
    known, numbers = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        given = []
        for row in batch.to_pylist():
            keys = unpack_keys(row["keys"], row["size"])
            if row["chunk"] is None:
                known, numbers = keys, unpack(row["numbers"], row["size"])
            else:
                given.append(pack(numbers[np.searchsorted(known, keys)]))
        asked = batch.filter(batch.column("chunk").is_valid())
        yield pa.RecordBatch.from_arrays([*(asked.column(c) for c in ("chunk", "cell", "size", "keys")), pa.array(given, pa.binary())], ["chunk", "cell", "size", "keys", "numbers"])


def _sorted_numbers(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the rows in order, and their numbers."""
    sizes = rows.column("size").to_pylist()
    keys = np.concatenate([np.empty(0, np.uint64), *map(unpack_keys, rows.column("keys").to_pylist(), sizes)])
    numbers = np.concatenate([np.empty(0, np.int64), *map(unpack, rows.column("numbers").to_pylist(), sizes)])
    order = np.argsort(keys)
    return keys[order], numbers[order]


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, training, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) per row.

    ``training`` says which rows the models learn from (null: not). ``score`` is
    the tree's log10 probability of the text, ``bits_per_byte`` its code length
    over the bytes that are coded. ``base_score`` is that of word
    frequencies with half a count added; tokens are the words and one end, and
    known tokens occur in training. Null and empty texts are an end only.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(max(1, math.ceil(total / CHUNK_BYTES)))))

    def count(chunk: pa.Table) -> pa.Table:
        texts, learnt = pa.concat_arrays(chunk.column("text").chunks), chunk.column("training").to_numpy()
        words = split_words(texts)
        times = np.bincount(words.codes, np.repeat(learnt, np.diff(words.starts)), len(words.distinct))
        hashes, times = _summed(np.append(words.hashes(lower=True), END), np.append(times, learnt.sum()).astype(np.int64))
        seen, often = count_grams(texts.filter(pa.array(learnt)))
        others, _ = count_grams(texts.filter(pa.array(~learnt)))
        grams, often = _summed(np.concatenate([seen, others]), np.concatenate([often, np.zeros(len(others), np.int64)]))
        dealt = pa.concat_tables([deal(grams, often, gram_cells(grams)), deal(hashes, times, word_cells(hashes))])
        return dealt.add_column(0, "chunk", pa.array(np.full(len(dealt), chunk.column("chunk")[0].as_py())))

    path = scratch_path(spark, "grams-and-words")
    chunked.select("chunk", "text", "training").groupBy("chunk").applyInArrow(count, f"chunk long, {PACKED}").write.parquet(path)
    seen = spark.read.parquet(path)
    sums = materialize(seen.drop("chunk").repartition("cell").sortWithinPartitions("cell").mapInArrow(add_up, PACKED))
    grams, words = sums.where(F.col("cell") < CELLS), sums.where(F.col("cell") >= CELLS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = list(map(unpack, batch.column("numbers").to_pylist(), batch.column("size").to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array([int(f(x)) for x in times], pa.int64()) for f in (np.count_nonzero, np.sum)], ["kinds", "tokens"])

    measured = words.mapInArrow(measure, "kinds long, tokens long")
    vocabulary, tokens = measured.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("kinds", "tokens"))).first()
    known = gram_scores(grams).union(words).select(F.lit(None).cast("long").alias("chunk"), "*")
    # Nulls come first, so each cell's own row stands before those of the chunks.
    asked = known.union(seen.select(known.columns)).repartition("cell").sortWithinPartitions("cell", "chunk")
    answers = asked.mapInArrow(answer, f"chunk long, {PACKED}")

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        texts, is_gram = pa.concat_arrays(chunk.column("text").chunks), pc.less(answers.column("cell"), CELLS)
        grams, scores = _sorted_numbers(answers.filter(is_gram))
        tree_score, n_bytes = text_scores(texts, grams, scores * -UNIT)
        split = split_words(texts)
        hashes, often = _sorted_numbers(answers.filter(pc.invert(is_gram)))
        many = often[np.searchsorted(hashes, np.append(split.hashes(lower=True), END))]
        # Sums over the words of a text as differences, since a text may have none.
        per_word = np.log10(many + 0.5)[split.codes], (many > 0)[split.codes]
        logs, n_known = (np.diff(np.concatenate([[0], np.cumsum(x, dtype=float)])[split.starts]) for x in per_word)
        columns = {
            "n_tokens": np.diff(split.starts) + 1,
            "n_known": n_known.astype(np.int64) + int(many[-1] > 0),
            "log_counts": logs + np.log10(many[-1] + 0.5),
            "score": tree_score,
            "n_bytes": n_bytes,
        }
        return pa.table({"id": chunk.column("id"), "training": chunk.column("training"), **columns})

    result = f"id {kind}, training boolean, n_tokens long, n_known long, log_counts double, score double, n_bytes long"
    scored = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, result)
    base = F.col("log_counts") - F.col("n_tokens") * math.log10(tokens + 0.5 * (vocabulary + 1))
    return scored.select(
        F.col("id").alias(id_col),
        "training",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )
