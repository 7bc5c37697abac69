"""Token ids of a corpus in compressed files that are searched as they are.

Documents are put in the order of their ids, encoded, and cut into shards of a few
million tokens. Each shard is one Parquet file with one row, which holds its ids as a
wavelet matrix: a bitmap for each binary digit of the ids, from the highest down, where
each digit's zeros go before its ones in the next bitmap. Counts of ones on the way lead
from a place in the text to its id, and from an id to its number of uses and their places,
without unpacking the rest.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proteodelta.llm.tokens import slices

#: A shard ends with the document that takes it to this many tokens.
SHARD_TOKENS = 1 << 22
#: Distinct pieces of text whose ids a worker remembers before it starts anew.
KNOWN_PIECES = 1 << 20
#: Bytes of ids in a batch of documents that are read back, or of one document.
BATCH_BYTES = 16 << 20


class WaveletMatrix:
    """Whole numbers of at least 0, as one bitmap for each binary digit.

    ``planes[d]`` has digit d (the highest first) as 64-bit words, with one word to
    spare. Places and results are NumPy arrays, so one call answers many questions.
    """

    def __init__(self, size: int, planes: np.ndarray):
        self.size, self.planes = size, planes
        counts = np.bitwise_count(planes).astype(np.int64)
        self.before = np.cumsum(counts, axis=1) - counts
        self.zeros = size - counts.sum(axis=1)

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max(initial=0)).bit_length())
        planes = np.zeros((digits, len(ids) // 64 + 1), np.uint64)
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for d in range(digits):
            ones = (ids & (1 << (digits - 1 - d))).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[d].view(np.uint8)[: len(packed)] = packed
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    @classmethod
    def from_bytes(cls, size: int, planes: list[bytes]) -> WaveletMatrix:
        return cls(size, np.stack([np.frombuffer(p, np.uint64) for p in planes]))

    def to_bytes(self) -> list[bytes]:
        return [p.tobytes() for p in self.planes]

    def ones_before(self, d: int, places: np.ndarray) -> np.ndarray:
        """Ones of plane ``d`` before each place, which may be the size."""
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        below = self.planes[d][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[d][word] + np.bitwise_count(below)

    def place_of(self, d: int, one: bool, numbers: np.ndarray) -> np.ndarray:
        """Where plane ``d`` has its ones, or zeros, of these numbers (from 0)."""
        before = self.before[d] if one else np.arange(self.planes.shape[1]) * 64 - self.before[d]
        word = np.searchsorted(before, numbers, "right") - 1
        bits = np.unpackbits(self.planes[d][word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == one
        return word * 64 + np.argmax(np.cumsum(bits, axis=1) > (numbers - before[word])[:, None], axis=1)

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at these places."""
        found = np.zeros(len(places), np.int64)
        for d in range(len(self.planes)):
            ones = self.ones_before(d, places)
            one = self.ones_before(d, places + 1) > ones
            found = found << 1 | one
            places = np.where(one, self.zeros[d] + ones, places - ones)
        return found

    def _range(self, wanted: int, start: int, stop: int) -> tuple[int, int]:
        """Where the uses of ``wanted`` between two places stand after the last digit."""
        if wanted < 0 or wanted >> len(self.planes):
            return 0, 0
        ends = np.array([start, stop])
        for d in range(len(self.planes)):
            ones = self.ones_before(d, ends)
            ends = self.zeros[d] + ones if wanted >> (len(self.planes) - 1 - d) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, wanted: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from ``start`` to before ``stop``."""
        first, end = self._range(wanted, start, self.size if stop is None else stop)
        return end - first

    def find(self, wanted: int) -> np.ndarray:
        """All places of an id, in order."""
        places = np.arange(*self._range(wanted, 0, self.size))
        for d in reversed(range(len(self.planes))) if len(places) else ():
            one = bool(wanted >> (len(self.planes) - 1 - d) & 1)
            places = self.place_of(d, one, places - self.zeros[d] * one)
        return places

    def all(self) -> np.ndarray:
        """Every id, in order: the digits' sortings undone from the last to the first."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for d in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[d].view(np.uint8), count=self.size, bitorder="little").astype(bool)
            mixed = np.empty_like(ids)
            mixed[~ones] = ids[: self.zeros[d]]
            mixed[ones] = ids[self.zeros[d] :] | ids.dtype.type(1 << (len(self.planes) - 1 - d))
            ids = mixed
        return ids.astype(np.uint32)


def _bytes_in(**kinds: str) -> np.ndarray:
    """For each byte, the sum of what the groups with its character stand for."""
    found = np.zeros(256, np.uint8)
    for bit, characters in enumerate(kinds.values()):
        found[list(characters.encode())] |= 1 << bit
    return found


_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A piece begins with white space after any visible character, and with a mark after a letter.
_BEGINS = _bytes_in(space=" \n", mark=",.;:!?")
_BEFORE = _bytes_in(space="".join(map(chr, range(0x21, 0x7F))), mark=_LETTERS)


class Encoder:
    """Token ids of many texts, by the tokenizer of a file; no special tokens are added.

    A byte-level tokenizer never joins a word to the white space or mark after it. Its
    texts are cut there, and each distinct piece is encoded once: pieces are put in a row,
    as ordinary text, and the lengths of the tokens tell where each ends. Texts that hold
    the name of a special token, and those of other tokenizers, are encoded whole.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        text = Path(file).read_text(encoding="utf-8")
        setup = json.loads(text)
        self.tokenizer = Tokenizer.from_str(text)
        splitter = setup.get("pre_tokenizer") or {}
        self.in_pieces = (
            splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
            and not setup.get("normalizer") and not setup.get("truncation") and not setup.get("padding")
        )
        self.special = [t["content"] for t in setup.get("added_tokens") or []]
        self.widths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.widths[i] = len(token)
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids_of(self, known: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces ``known[used]`` in a row, and where each starts."""
        sizes = (self.starts[known + 1] - self.starts[known]).astype(np.int32)[used]
        done = np.concatenate([[0], np.cumsum(sizes)])
        # A piece's ids stand together where it was learnt: steps of one, and a leap at each new piece.
        kind = np.int32 if max(len(self.ids), done[-1]) < 1 << 31 else np.int64
        places = np.repeat(self.starts[known].astype(kind)[used] - done[:-1].astype(kind), sizes)
        places += np.arange(done[-1], dtype=kind)
        return self.ids[places], done

    def _forget_others(self, pieces: list[str]) -> None:
        """Make room: of what is known, only these pieces stay."""
        stay = [p for p in pieces if p in self.known]
        numbers = np.fromiter(map(self.known.__getitem__, stay), np.int64, len(stay))
        self.ids, self.starts = self._ids_of(numbers, np.arange(len(stay)))
        self.known = dict(zip(stay, range(len(stay)), strict=True))

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids."""
        in_row = [p for p in pieces if p[0] in " \n" and "!" <= p[-1] <= "~"]
        rows = [in_row[i : i + 1000] for i in range(0, len(in_row), 1000)]
        ids, sizes = self.whole(["".join(r) for r in rows]), []
        for row, found in zip(rows, ids, strict=True):
            ends = np.cumsum([len(p.encode()) for p in row])
            sizes.append(np.diff(np.searchsorted(np.cumsum(self.widths[found]), ends), prepend=-1))
        rest = sorted(set(pieces).difference(in_row))
        alone = self.whole(rest)
        sizes.append(np.array([len(x) for x in alone], np.int64))
        self.known.update(zip([*in_row, *rest], range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.ids = np.concatenate([self.ids, *ids, *alone])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, starts): text i has ids[starts[i]:starts[i + 1]]; a null text has none."""
        texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
        odd = np.full(len(texts), not self.in_pieces)
        for name in self.special:
            odd |= np.asarray(pc.match_substring(texts, name))
        if odd.any():
            return self._mixed(texts, odd)
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if ends[0] == ends[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[: ends[-1]]
        cut = np.zeros(len(data) + 1, bool)
        np.not_equal(_BEGINS[data[1:]] & _BEFORE[data[:-1]], 0, out=cut[1:-1])
        cut[: ends[0]] = False
        cut[ends] = True
        starts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), texts.buffers()[2]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) + len(distinct) > KNOWN_PIECES:
            self._forget_others(distinct)
        if new := [p for p in distinct if p not in self.known]:
            self._learn(new)
        known = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        ids, done = self._ids_of(known, np.asarray(pieces.indices))
        return ids, done[np.searchsorted(starts, ends)]

    def _mixed(self, texts: pa.Array, odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = dict(zip(np.flatnonzero(odd).tolist(), self.whole(texts.filter(pa.array(odd)).to_pylist()), strict=True))
        if not odd.all():
            ids, starts = self.encode(texts.filter(pa.array(~odd)))
            found |= zip(np.flatnonzero(~odd).tolist(), np.split(ids, starts[1:-1]), strict=True)
        parts = [found[i] for i in range(len(texts))]
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


@functools.lru_cache(maxsize=2)
def encoder(file: str) -> Encoder:
    """One for each tokenizer and worker, so that tasks share what it has learnt."""
    return Encoder(file)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, each followed by ``end_id``, into files under a new folder ``path``.

    Documents stand in the order of their ids, those without id first and equal ids by a
    hash of their text; repeated rows all stay. Null and empty texts have the end id only.
    An empty table gives a folder without shards. Other columns are not read.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(tokenizer_file).encode, TaskContext.get().partitionId() << 32
        names, ids, sizes, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            keys, tokens = pa.concat_arrays(names), np.concatenate(ids)
            planes = WaveletMatrix.of(tokens).to_bytes()
            columns = [pa.array([x]) for x in (number, len(tokens))]
            columns += [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), x) for x in (keys, pa.array(np.concatenate(sizes)))]
            return pa.RecordBatch.from_arrays([*columns, pa.array([planes], pa.list_(pa.binary()))], ["shard", "n_tokens", "ids", "sizes", "planes"])

        for batch in slices(batches, "text"):
            found, starts = encode(batch.column("text"))
            found = np.insert(found, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
            at = 0
            while at < batch.num_rows:
                stop = min(batch.num_rows, max(at + 1, int(np.searchsorted(starts, starts[at] + SHARD_TOKENS - held))))
                names.append(batch.column("id").slice(at, stop - at))
                ids.append(found[starts[at] : starts[stop]])
                sizes.append(np.diff(starts[at : stop + 1]))
                held += len(ids[-1])
                at = stop
                if held >= SHARD_TOKENS:
                    yield shard()
                    names, ids, sizes, held, number = [], [], [], 0, number + 1
        if names:
            yield shard()

    kind = docs.schema[id_col].dataType.simpleString()
    order = ["id", F.xxhash64("text")]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    files = rows.mapInArrow(shards, f"shard long, n_tokens long, ids array<{kind}>, sizes array<long>, planes array<binary>")
    files.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """(shard, start): how many tokens all shards before hold. There is one row for each file."""
    sizes = spark.read.parquet(path).select("shard", "n_tokens")
    return sizes.select("shard", (F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")).alias("start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, shard, place, n_tokens, tokens binary): each document as written, end id included.

    ``place`` counts from the start of the shard; tokens are unsigned 32-bit numbers, least byte first.
    """
    files = spark.read.parquet(path).select("shard", "n_tokens", "ids", "sizes", "planes")
    kind = files.schema["ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, size, planes = (batch.column(c)[i].as_py() for c in ("shard", "n_tokens", "planes"))
                data = WaveletMatrix.from_bytes(size, planes).all().view(np.uint8)
                names, sizes = batch.column("ids")[i].values, np.asarray(batch.column("sizes")[i].values)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                at = 0
                while at < len(sizes):
                    stop = max(at + 1, int(np.searchsorted(ends, ends[at] + BATCH_BYTES // 4, "right")) - 1)
                    offsets = pa.array(((ends[at : stop + 1] - ends[at]) * 4).astype(np.int32))
                    tokens = pa.BinaryArray.from_buffers(pa.binary(), stop - at, [None, offsets.buffers()[1], pa.py_buffer(data[ends[at] * 4 : ends[stop] * 4])])
                    columns = [names.slice(at, stop - at), pa.array(np.full(stop - at, shard)), pa.array(ends[at:stop]), pa.array(sizes[at:stop]), tokens]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "shard", "place", "n_tokens", "tokens"])
                    at = stop

    return files.mapInArrow(documents, f"id {kind}, shard long, place long, n_tokens long, tokens binary")


def find_tokens(spark: SparkSession, path: str, wanted: int) -> DataFrame:
    """(id, place): every use of a token, with its place in its document, found in the bitmaps."""
    files = spark.read.parquet(path).select("n_tokens", "ids", "sizes", "planes")
    kind = files.schema["ids"].dataType.elementType.simpleString()

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                places = WaveletMatrix.from_bytes(batch.column("n_tokens")[i].as_py(), batch.column("planes")[i].as_py()).find(wanted)
                ends = np.cumsum(np.asarray(batch.column("sizes")[i].values))
                doc = np.searchsorted(ends, places, "right")
                starts = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values.take(pa.array(doc)), pa.array(places - starts[doc])], ["id", "place"])

    return files.mapInArrow(uses, f"id {kind}, place long")
