"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits; a bit is set when it is set in more than half of the
XXH64 hashes of the document's word shingles. Two documents are linked when
their fingerprints differ in at most ``max_distance`` bits, and the groups are
the connected components of these links.

The self-join walks a binary trie of the fingerprints from the root with pairs
of nodes, adds up the bits in which a pair differs, and leaves a pair as soon as
the sum exceeds the allowed distance. To spread it over tasks, the trie is
entered below its first levels: if the bits are cut into ``max_distance + 1``
blocks, two linked fingerprints agree in at least one whole block. So each
fingerprint enters one trie per block, with that block's bits first, and every
distinct value of the block is a subtree that is joined alone. A subtree with
more than ``SUBTREE`` fingerprints is cut again in the same way by its other
bits, so no task receives an unbounded group and no link is lost.

Equal fingerprints are one row here; within a subtree only a spanning forest of
the links is returned, as the components need no more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proteodelta.llm.tokens import slices
from proteodelta.operators.graph import connected_components
from proteodelta.sources.storage import materialize

BITS = 64
SEED = 42
#: A subtree with more fingerprints is divided once more.
SUBTREE = 2048
#: Shingle hashes whose bits are counted at a time.
HASHES = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text, as an unsigned integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    first = [0, *ends[: max(0, len(words) - shingle_words)].tolist()]
    last = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last, strict=True)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES):
        part = hashes[at : at + HASHES].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint long) of every row; the long holds the 64 bits, sign included."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = map(fingerprint, batch.column("text").to_pylist(), repeat(shingle_words))
            bits = np.fromiter(values, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits)], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, fingerprint long")


def _rotate(code, bits: int, by: int):
    """Column: the low ``bits`` bits of ``code`` rotated left by ``by``; higher bits stay."""
    if by == 0:
        return code
    mask = (1 << bits) - 1
    low = code.bitwiseAND(F.lit(mask if bits < BITS else -1))
    turned = F.shiftleft(low, by).bitwiseAND(F.lit(mask if bits < BITS else -1)).bitwiseOR(
        F.shiftrightunsigned(low, bits - by)
    )
    return turned if bits == BITS else code.bitwiseAND(F.lit(~mask)).bitwiseOR(turned)


def _enter(rows: DataFrame, free: int, max_distance: int) -> list[tuple[DataFrame, int]]:
    """Rows once per block of their ``free`` low bits, that block's bits first.

    Returns (rows, bits still free) per block; ``path`` names the order of the bits.
    """
    blocks = max_distance + 1
    cuts = [free * i // blocks for i in range(blocks + 1)]
    out = []
    for i in range(blocks):
        turned = rows.select(
            "fingerprint",
            F.concat("path", F.lit(f"{i}.")).alias("path"),
            _rotate(F.col("code"), free, cuts[i]).alias("code"),
        )
        out.append((turned, free - (cuts[i + 1] - cuts[i])))
    return out


def trie_links(codes: np.ndarray, groups: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of one group whose codes differ in at most ``max_distance`` bits.

    ``codes`` are distinct and ascending within each group, and groups are
    contiguous. A trie node is a range of rows that share their first bits.
    """
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    ends = np.append(starts[1:], len(codes))
    lone = (starts, ends)  # nodes paired with themselves
    a0 = a1 = b0 = b1 = differ = np.empty(0, np.int64)  # pairs of distinct nodes
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for bit in range(BITS - 1, -1, -1):
        ones = np.concatenate([[0], np.cumsum(codes >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])

        def cut(lo: np.ndarray, hi: np.ndarray, ones: np.ndarray = ones) -> np.ndarray:
            return hi - (ones[hi] - ones[lo])

        lo, hi = lone
        wide = hi - lo > 1
        lo, hi = lo[wide], hi[wide]
        mid, am, bm = cut(lo, hi), cut(a0, a1), cut(b0, b1)
        lone = np.concatenate([lo, mid]), np.concatenate([mid, hi])
        a0, a1, b0, b1, differ = (
            np.concatenate(x)
            for x in (
                (a0, am, a0, am, lo),
                (am, a1, am, a1, mid),
                (b0, bm, bm, b0, mid),
                (bm, b1, b1, bm, hi),
                (differ, differ, differ + 1, differ + 1, np.ones(len(lo), np.int64)),
            )
        )
        keep = (a1 > a0) & (b1 > b0) & (differ <= max_distance)
        a0, a1, b0, b1, differ = (x[keep] for x in (a0, a1, b0, b1, differ))
        # Two nodes of one row each need no further steps: count all their bits.
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        near = single.copy()
        near[single] = np.bitwise_count(codes[a0[single]] ^ codes[b0[single]]) <= max_distance
        found.append((a0[near], b0[near]))
        a0, a1, b0, b1, differ = (x[~single] for x in (a0, a1, b0, b1, differ))
        if not len(a0) and not len(lone[0]):
            break
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def least_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the least row that the links (i, j) connect it with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        for ends in (root[i], root[j], i, j):
            np.minimum.at(new, ends, least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _join_subtrees(rows: DataFrame, max_distance: int) -> DataFrame:
    """(node1, node2): a spanning forest of the links within each (path, subtree)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
            group = table.column("subtree").to_numpy()
            code = table.column("code").to_numpy().view(np.uint64)
            path = table.column("path").combine_chunks().dictionary_encode()
            path = (path.combine_chunks() if isinstance(path, pa.ChunkedArray) else path).indices.to_numpy()
            change = np.concatenate([[True], (group[1:] != group[:-1]) | (path[1:] != path[:-1])])
            starts = np.flatnonzero(change)
            sizes = np.diff(np.append(starts, len(code)))
            # Pieces of whole subtrees with a bounded number of possible pairs.
            piece = np.cumsum(sizes**2) // (2 * SUBTREE**2)
            own = table.column("fingerprint").to_numpy()
            for p in np.unique(piece):
                at = starts[piece == p]
                lo, hi = at[0], at[-1] + sizes[piece == p][-1]
                names = np.cumsum(change[lo:hi])
                order = np.lexsort((code[lo:hi], names))
                i, j = trie_links(code[lo:hi][order], names[order], max_distance)
                ids = own[lo:hi][order]
                root = least_linked(len(ids), i, j)
                leaf = root != np.arange(len(ids))
                if leaf.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[root[leaf]]), pa.array(ids[leaf])], ["node1", "node2"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if not held.num_rows:
                continue
            # The last subtree may go on in the next batch.
            same = (held.column("subtree").to_numpy() == held.column("subtree")[-1].as_py()) & (
                np.asarray(held.column("path").to_pylist()) == held.column("path")[-1].as_py()
            )
            done = held.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0
            if done:
                yield from links(held.slice(0, done))
                held = held.slice(done)
        if held is not None and held.num_rows:
            yield from links(held)

    keyed = rows.repartition("path", "subtree").sortWithinPartitions("path", "subtree")
    return keyed.select("path", "subtree", "code", "fingerprint").mapInArrow(run, "node1 long, node2 long")


def near_links(codes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (node1, node2) that connect all of ``fingerprint`` within ``max_distance`` bits.

    ``codes`` holds distinct fingerprints. The links are a spanning forest per
    subtree, not all pairs; their connected components are those of all pairs.
    """
    start = codes.select("fingerprint", F.lit("").alias("path"), F.col("fingerprint").alias("code"))
    todo, done = _enter(start, BITS, max_distance), []
    while todo:
        parts = [rows.withColumn("subtree", F.shiftrightunsigned("code", free)).withColumn("free", F.lit(free)) for rows, free in todo]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        # With few bits left a subtree cannot exceed the bound and is not divided.
        open_bits = sorted({free for _, free in todo if 1 << free > SUBTREE})
        sizes = rows.where(F.col("free").isin(open_bits)).groupBy("path", "subtree").count() if open_bits else None
        large = materialize(sizes.where(F.col("count") > SUBTREE).select("path", "subtree")) if open_bits else None
        if large is None or large.isEmpty():
            done.append(_join_subtrees(rows, max_distance))
            break
        done.append(_join_subtrees(rows.join(large, ["path", "subtree"], "left_anti"), max_distance))
        hot = materialize(rows.join(large, ["path", "subtree"], "left_semi"))
        todo = [
            part
            for free in open_bits
            for part in _enter(hot.where(F.col("free") == free), free, max_distance)
        ]
    links = done[0]
    for more in done[1:]:
        links = links.unionByName(more)
    return links


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """(id, fingerprint long, component_id): one row per row of ``docs``.

    ``component_id`` is the least id that a document reaches over links of at
    most ``max_distance`` differing bits. Null and empty texts have fingerprint
    zero and are linked like any other. Repeated rows each get their row. A null
    id gets the least id of its group, which is null only if no id is known.
    Other columns of ``docs`` are not read.
    """
    marks = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = marks.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = connected_components(near_links(nodes.select("fingerprint"), max_distance))
    groups = materialize(groups.select(F.col("node").alias("fingerprint"), "component"))
    named = nodes.join(groups, "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_mark = named.join(least, "component").select("fingerprint", "component_id")
    return marks.join(by_mark, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` with one document of each group: the one with the least id.

    Rows are told apart by id and text together, so ids may be missing or repeated.
    A row without an id is kept only if its whole group has none.
    """
    text = F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)
    keyed = docs.withColumn("_row", F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), text.alias("text")))
    groups = near_duplicate_groups(keyed, "_row", text_col, **how)
    first = groups.where(F.col("_row") == F.col("component_id")).select("_row")
    # Copies go before the join, so that many of them do not meet in one task.
    return keyed.dropDuplicates(["_row"]).join(first, "_row", "left_semi").select(docs.columns)


def fingerprint_hex(column: str = "fingerprint"):
    """Column: a fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))
