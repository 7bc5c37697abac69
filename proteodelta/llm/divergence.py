"""How much the wording of sources differs within a language, and by which terms.

Terms that occur in enough documents of a language are kept, sorted, and cut into blocks.
Each block becomes a minimal acyclic transducer: common beginnings and ends of terms share
states, and the numbers passed on the way to a term add up to its place in the sorted
block. The words of all texts are then streamed through the transducers to be counted;
words that are not kept end nowhere. Shares are whole numbers of a billionth, so results do
not depend on the order in which tasks add up.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proteodelta.llm.tokens import slices, split_words
from proteodelta.sources.storage import materialize

#: Terms of one transducer at most.
BLOCK_TERMS = 1 << 14
#: Bytes of text that a task takes apart at a time.
SLICE_BYTES = 1 << 20
#: Rows of counted words that a task holds before it passes them on.
HELD_ROWS = 1 << 18
#: Cells of the table of sources by terms that are compared at a time.
CELLS = 1 << 20
BILLION = 1_000_000_000

#: Letters A-Z become lower case and other ASCII characters than letters become spaces; all else is part of a term.
_FOLD = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


class Transducer:
    """Sorted terms as a minimal acyclic automaton that gives each its place.

    An edge is known by its state times 256 plus its byte. States are numbered so that
    these numbers ascend; the start is the last state.
    """

    def __init__(self, edges: np.ndarray, targets: np.ndarray, passed: np.ndarray, final: np.ndarray):
        self.edges, self.targets, self.passed, self.final = edges, targets, passed, final

    @classmethod
    def of(cls, terms: list[bytes]) -> Transducer:
        """``terms`` ascend without repeats."""
        known: dict[tuple, int] = {}
        edges, targets, passed, final, sizes = [], [], [], [], []
        open_states: list[tuple[list, list]] = [([], [])]

        def close(depth: int) -> None:
            """Replace the open states below ``depth`` by known states that accept the same endings."""
            while len(open_states) > depth:
                ends, out = open_states.pop()
                key = (bool(ends), *out)
                if key not in known:
                    known[key] = state = len(final)
                    final.append(bool(ends))
                    size = len(ends)
                    for byte, target in out:
                        edges.append(state << 8 | byte)
                        targets.append(target)
                        passed.append(size)
                        size += sizes[target]
                    sizes.append(size)
                if open_states:
                    open_states[-1][1].append((last[len(open_states) - 1], known[key]))

        last = b""
        for term in terms:
            same = next((i for i, (a, b) in enumerate(zip(last, term, strict=False)) if a != b), min(len(last), len(term)))
            close(same + 1)
            open_states += [([], []) for _ in term[same:]]
            open_states[-1][0].append(True)
            last = term
        close(0)
        return cls(np.array(edges, np.int64), np.array(targets, np.int64), np.array(passed, np.int64), np.array(final, bool))

    def to_bytes(self) -> bytes:
        return b"".join(x.tobytes() for x in (np.array([len(self.edges)]), self.edges, self.targets, self.passed, self.final))

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        n = int(np.frombuffer(data, np.int64, 1)[0])
        return cls(*np.frombuffer(data, np.int64, 3 * n, 8).reshape(3, n), np.frombuffer(data, bool, -1, 8 + 24 * n))

    def places(self, words: pa.Array) -> np.ndarray:
        """Each word's place among the terms, or -1. All words take their next byte together."""
        words = words.cast(pa.large_binary())
        starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        found, state, place = np.full(len(words), -1), np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        if not len(self.edges) or not starts[-1]:
            return found
        data = np.frombuffer(words.buffers()[2], np.uint8)
        at, ends, walking = starts[:-1].copy(), starts[1:], np.arange(len(words))
        while len(walking):
            done = at[walking] == ends[walking]
            over = walking[done]
            found[over] = np.where(self.final[state[over]], place[over], -1)
            walking = walking[~done]
            wanted = state[walking] << 8 | data[at[walking]]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            there = self.edges[edge] == wanted
            walking, edge = walking[there], edge[there]
            state[walking] = self.targets[edge]
            place[walking] += self.passed[edge]
            at[walking] += 1
        return found

    def term(self, place: int) -> bytes:
        """The term at a place."""
        state, out = len(self.final) - 1, bytearray()
        while place or not self.final[state]:
            first, end = np.searchsorted(self.edges, [state << 8, (state + 1) << 8])
            edge = first + np.searchsorted(self.passed[first:end], place, "right") - 1
            out.append(int(self.edges[edge]) & 255)
            place -= int(self.passed[edge])
            state = int(self.targets[edge])
        return bytes(out)


def _terms(texts: pa.Array):
    """The words of texts after ``_FOLD``."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    if not pc.sum(pc.binary_length(texts)).as_py():
        return split_words(texts)
    folded = _FOLD[np.frombuffer(texts.buffers()[2], np.uint8)]
    return split_words(pa.LargeStringArray.from_buffers(len(texts), texts.buffers()[1], pa.py_buffer(folded)))


def _term_counter(by: list[str], once: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's step from (by..., text) to (by..., term, n): occurrences of terms, or documents with them if ``once``.

    It adds up counts as far as they fit, so a term may come more than once.
    """
    schema = pa.schema([*((c, pa.string()) for c in by), ("term", pa.binary()), ("n", pa.int64())])

    def added(held: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(held).group_by([*by, "term"], use_threads=False).aggregate([("n", "sum")]).rename_columns([*by, "term", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in slices(batches, "text", SLICE_BYTES):
            words = _terms(batch.column("text"))
            if not len(words.codes):
                continue
            ids = np.zeros(batch.num_rows, np.int64)
            for column in by:
                encoded = batch.column(column).dictionary_encode()
                ids = ids * len(encoded.dictionary) + np.asarray(encoded.indices)
            _, firsts, ids = np.unique(ids, return_index=True, return_inverse=True)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(words.starts))
            width = len(words.distinct)
            codes, numbers = words.codes, None
            if once:
                pairs = np.unique(doc * width + codes)
                doc, codes = np.divmod(pairs, width)
            keys, numbers = np.unique(ids[doc] * width + codes, return_counts=True)
            group, code = np.divmod(keys, width)
            terms = words.distinct.take(pa.array(code)).cast(pa.binary())
            groups = pa.Table.from_batches([batch.select(by)]).take(pa.array(firsts[group]))
            table = groups.append_column("term", terms).append_column("n", pa.array(numbers))
            held.append(table.cast(schema))
            rows += table.num_rows
            if rows > HELD_ROWS:
                held = [added(held).cast(schema)]
                rows = held[0].num_rows
                if rows > HELD_ROWS // 2:
                    yield from held[0].combine_chunks().to_batches()
                    held, rows = [], 0
        if held:
            yield from added(held).cast(schema).combine_chunks().to_batches()

    return count


def vocabulary(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, block, first, n_terms, automaton): transducers of terms in at least ``min_docs`` documents of a language.

    Blocks ascend with their terms; ``docs`` is (lang, source, text) without nulls.
    """
    counted = docs.select("lang", "text").mapInArrow(_term_counter(["lang"], once=True), "lang string, term binary, n long")
    counted = counted.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    kept = materialize(counted.where(F.col("n") >= min_docs).select("lang", "term"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        rows = ((lang, term) for b in batches for lang, term in zip(b.column("lang").to_pylist(), b.column("term").to_pylist(), strict=True))
        for lang, terms in groupby(rows, lambda r: r[0]):
            for _, part in groupby(enumerate(terms), lambda r: r[0] // BLOCK_TERMS):
                part = [term for _, (_, term) in part]
                row = {"lang": lang, "block": block, "first": part[0], "n_terms": len(part), "automaton": Transducer.of(part).to_bytes()}
                yield pa.RecordBatch.from_pylist([row])
                block += 1

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = kept.repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term")
    return materialize(ordered.mapInArrow(build, "lang string, block long, first binary, n_terms long, automaton binary"))


def _beginnings(words: pa.Array) -> np.ndarray:
    """The first eight bytes of each word as a number that sorts like them."""
    starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data, found = np.frombuffer(words.buffers()[2], np.uint8), np.zeros(len(words), np.uint64)
    for i in range(8):
        at = starts[:-1] + i
        found = found << np.uint64(8) | np.where(at < starts[1:], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint64)
    return found


def recount(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """(block, source, places array<int>, counts array<long>): occurrences of kept terms in each source of a block's language.

    Words go to the block whose terms they lie among. What every task knows of the
    blocks is the first term of each, which is one for thousands of terms.
    """
    firsts: dict[str, list[tuple[bytes, int]]] = {}
    for r in blocks.select("lang", "first", "block").orderBy("block").collect():
        firsts.setdefault(r["lang"], []).append((bytes(r["first"]), r["block"]))

    count_terms = _term_counter(["lang", "source"], once=False)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin = {lang: _beginnings(pa.array([f for f, _ in x], pa.large_binary())) for lang, x in firsts.items()}
        for batch in count_terms(batches):
            langs = batch.column("lang").dictionary_encode()
            terms = batch.column("term").cast(pa.large_binary())
            key, block = _beginnings(terms) if len(terms) else np.zeros(0, np.uint64), np.full(len(terms), -1)
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                if lang not in firsts:
                    continue
                rows = np.flatnonzero(np.asarray(langs.indices) == code)
                low, high = (np.searchsorted(begin[lang], key[rows], side) for side in ("left", "right"))
                for i in np.flatnonzero(low != high):
                    high[i] = bisect_right(firsts[lang], terms[int(rows[i])].as_py(), int(low[i]), int(high[i]), key=lambda x: x[0])
                block[rows] = np.array([-1, *(b for _, b in firsts[lang])])[high]
            sources = batch.column("source").dictionary_encode()
            # One row for each block and source, with its words in a string: no term holds a space.
            order = np.lexsort((np.asarray(sources.indices), block))[np.count_nonzero(block < 0) :]
            block, source, numbers = block[order], np.asarray(sources.indices)[order], np.asarray(batch.column("n"))[order]
            starts = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(source, prepend=-1) != 0))
            ends = np.append(starts, len(order)).astype(np.int32)
            words = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), batch.column("term").take(pa.array(order))), b" ")
            counted = [numbers[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            columns = [pa.array(block[starts]), sources.dictionary.take(pa.array(source[starts])), words, pa.array(counted, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "source", "words", "numbers"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, automaton, found, size = -1, None, {}, 0

        def counted() -> pa.RecordBatch:
            some = [(source, np.flatnonzero(n), n) for source, n in found.items() if n.any()]
            rows = [{"block": block, "source": source, "places": at.astype(np.int32), "counts": n[at]} for source, at, n in some]
            schema = pa.schema([("block", pa.int64()), ("source", pa.string()), ("places", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            numbers = np.asarray(batch.column("block"))
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(start, stop - start)
                if stop > start and numbers[start] != block:
                    yield counted()
                    # The transducer's own row comes before the words of its block.
                    block, found, size = int(numbers[start]), {}, part.column("n_terms")[0].as_py()
                    automaton = Transducer.from_bytes(part.column("automaton")[0].as_py())
                    part = part.slice(1)
                for source, words, n in zip(*(part.column(c) for c in ("source", "words", "numbers")), strict=True):
                    places = automaton.places(pc.split_pattern(words.cast(pa.large_string()), " ").values)
                    own = found.setdefault(source.as_py(), np.zeros(size, np.int64))
                    np.add.at(own, places[places >= 0], np.frombuffer(n.as_buffer(), np.int64)[places >= 0])
        yield counted()

    words = docs.mapInArrow(send, "block long, source string, words binary, numbers binary")
    both = words.unionByName(blocks.select("block", "n_terms", "automaton"), allowMissingColumns=True)
    dealt = both.repartition("block").sortWithinPartitions("block", F.desc_nulls_last("n_terms"))
    return dealt.mapInArrow(count, "block long, source string, places array<int>, counts array<long>")


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(a billion * counts / total), digit by digit so that no step exceeds 64 bits."""
    found, rest = np.divmod(counts, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + digits
    return found + 1


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): the distance of sources in wording, and the terms that set each apart.

    A term's share in a source or language is p = 1 + floor(10^9 (count + 2) / (N + 2 V)),
    with N occurrences of V kept terms; two shares lie floor((p - q)^2 / (p + q)) apart.
    Part ``pair`` ranks the other sources of the language by the sum over all kept terms;
    part ``term`` ranks the ``top`` terms that a source uses more than its language. Equal
    values follow the order of items. Null text, lang and source count as empty; repeated
    documents all count; a language without kept terms has pairs of value 0, and a source
    alone in its language no pairs. Other columns are not read.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    blocks = vocabulary(docs, min_docs)
    counts = materialize(recount(docs, blocks))
    lang_of = blocks.select("block", "lang")
    used = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    totals = counts.join(lang_of, "block").groupBy("lang", "source").agg(F.sum(used).alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    sizes = blocks.groupBy("lang").agg(F.sum("n_terms").alias("kept"))
    of_lang = F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources")
    sources = materialize(groups.groupBy("lang").agg(of_lang).join(sizes, "lang", "left"))

    def compare(table: pa.Table) -> pa.Table:
        head = table.filter(pc.is_valid(table["sources"])).to_pylist()[0]
        names, n = [s["source"] for s in head["sources"]], np.array([s["total"] for s in head["sources"]])
        rows = table.filter(pc.is_null(table["sources"]))
        given = {s: (np.asarray(p.values), np.asarray(c.values)) for s, p, c in zip(rows["source"].to_pylist(), rows["places"], rows["counts"], strict=True)}
        automaton, apart, best = Transducer.from_bytes(head["automaton"]), np.zeros((len(names), len(names)), np.int64), [[] for _ in names]
        width = max(1, CELLS // len(names))
        for at in range(0, head["n_terms"], width):
            table = np.zeros((len(names), min(width, head["n_terms"] - at)), np.int64)
            for row, name in enumerate(names):
                if name in given:
                    places, found = given[name]
                    first, end = np.searchsorted(places, [at, at + width])
                    table[row, places[first:end] - at] = found[first:end]
            own = shares(table + 2, n[:, None] + 2 * head["kept"])
            whole = shares(table.sum(axis=0) + 2, n.sum() + 2 * head["kept"])
            for row, p in enumerate(own):
                apart[row] += ((own - p) ** 2 // (own + p)).sum(axis=1)
                more = np.flatnonzero((table[row] > 0) & (p > whole))
                value = (p[more] - whole[more]) ** 2 // (p[more] + whole[more])
                chosen = np.argsort(-value, kind="stable")[:top]
                best[row] += zip((-value[chosen]).tolist(), (more[chosen] + at).tolist(), strict=True)
        found = [(names[a], "pair", names[b], int(apart[a, b]), None) for a in range(len(names)) for b in range(len(names)) if a != b]
        found += [(names[a], "term", automaton.term(i).decode(), -v, head["block"] * BLOCK_TERMS + i) for a, x in enumerate(best) for v, i in sorted(x)[:top]]
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
        columns = [pa.array([r[i] for r in found], kind) for i, kind in enumerate(kinds)]
        return pa.Table.from_arrays([pa.array([head["lang"]] * len(found), pa.string()), *columns], ["lang", "source", "part", "item", "value", "place"])

    heads = blocks.join(sources, "lang").select("block", "lang", "n_terms", "kept", "automaton", "sources")
    by_block = heads.unionByName(counts, allowMissingColumns=True).groupBy("block")
    found = materialize(by_block.applyInArrow(compare, "lang string, source string, part string, item string, value long, place long"))
    # A language without kept terms has no block, so its pairs are set to 0 here.
    zero = F.lit(0).cast("long")
    bare = sources.where("kept is null").select("lang", "sources", F.explode("sources.source").alias("source"))
    bare = bare.select("lang", "source", F.explode("sources.source").alias("item"), zero.alias("value")).where("source != item")
    pairs = found.where("part = 'pair'").select("lang", "source", "item", "value").unionByName(bare)
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumns({"part": F.lit("pair"), "place": zero})
    of_group = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "place", "item")
    ranked = found.where("part = 'term'").unionByName(pairs).withColumn("rank", F.row_number().over(of_group))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top)).drop("place")
