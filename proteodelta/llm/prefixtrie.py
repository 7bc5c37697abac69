"""The tree of common beginnings of conversations, with what serving or training could save by sharing them.

Conversations are put in blocks by id. In a block, each (position, turn) has a bitmap of
the conversations with that turn there. From the root down, a node's bitmap is intersected
with those of the next position: every intersection that is not empty is a child, its bits
are the members, and members without a next turn end there. Blocks are merged by a hash
of the turns on the way to a node. Long conversations are cut into spans of turns that are
searched side by side, each starting from the hash of all turns before.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proteodelta.sources.storage import materialize

#: Turns of a conversation that one block holds at most.
SPAN = 1024
#: Conversations of a block, and turns after which no more are added to it.
BLOCK_CONVERSATIONS = 4096
BLOCK_TURNS = 1 << 17
#: Stands for a null turn number, so that such turns come first.
_FIRST = -(1 << 62)


class Trie(NamedTuple):
    """``nodes`` (node, parent, conv_id, depth, words, n_convs): conv_id is the least member, words those of the last turn.
    ``ends`` (node, first, conv_ids): ids, ascending, of a block's members that end at a node.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, role, text, position, size): turns numbered from 1 within their conversation, which has ``size``.

    Turns stand in the order of their number, null first, then of role and text; a null role or
    text is empty, repeated rows all count, and rows without conv_id belong to no conversation.
    Only turns whose numbers lie close together are sorted in one group, so a conversation may be of any length.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(_FIRST)).alias("turn")
    rows = turns.where("conv_id is not null").select("conv_id", number, *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("near", F.expr(f"turn div {SPAN}"))
    counts = rows.groupBy("conv_id", "near").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("conv_id")
    before = F.sum("n").over(whole.orderBy("near")) - F.col("n")
    counts = counts.select("conv_id", "near", before.alias("before"), F.sum("n").over(whole).alias("size"))
    place = F.row_number().over(Window.partitionBy("conv_id", "near").orderBy("turn", "role", "text"))
    position = (F.col("before") + F.col("place")).alias("position")
    return rows.withColumn("place", place).join(counts, ["conv_id", "near"]).select("conv_id", "role", "text", position, "size")


def _key(a: int, b: int) -> bytes:
    return (a % (1 << 64) << 64 | b % (1 << 64)).to_bytes(16)


def _grow(ids: list[int], turns: list[list[tuple[int, int, int]]], roots: dict[tuple[int, int], int], depth: int, ends: list[bool]) -> Iterator[tuple]:
    """Nodes below the ``roots`` (hash to bitmap): (hash, parent's hash, members, depth, words, members that end there).

    Conversation i of the block has the id ``ids[i]`` and, after ``depth`` turns, ``turns[i]``: two hashes and the number of words.
    """
    postings: dict[tuple, int] = defaultdict(int)
    stops: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        for place, turn in enumerate(own):
            postings[place, turn] |= 1 << i
        stops[len(own)] |= 1 << i
    over = sum(1 << i for i, end in enumerate(ends) if end)
    open_nodes = [(root, members, 0) for root, members in roots.items()]
    while open_nodes:
        at, members, place = open_nodes.pop()
        rest = members & ~stops[place]
        while rest:
            turn = turns[(rest & -rest).bit_length() - 1][place]
            child = members & postings[place, turn]
            rest &= ~child
            key = at[0] ^ turn[0], at[1] ^ turn[1]
            yield key, at, child, depth + place + 1, turn[2], child & stops[place + 1] & over
            open_nodes.append((key, child, place + 1))


def _members(bits: int, ids: list[int]) -> list[int]:
    found = []
    while bits:
        found.append(ids[(bits & -bits).bit_length() - 1])
        bits &= bits - 1
    return found


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of (conv_id, turn, role, text), which are read as ``number_turns`` says.

    ``conversations`` may name further ids, of conversations without turns; these end at the root.
    An empty table has no nodes. Ids are whole numbers.
    """
    numbered = number_turns(turns)
    place = [F.col("position"), F.col("role"), F.col("text")]
    marked = numbered.select(
        F.col("conv_id").cast("long"), "position", "size", F.expr(f"(position - 1) div {SPAN}").alias("span"),
        F.xxhash64(F.lit(1), *place).alias("a"), F.xxhash64(F.lit(2), *place).alias("b"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    pieces = marked.groupBy("conv_id", "span", "size").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sort_array(F.collect_list(F.struct("position", "a", "b", "words"))).alias("turns")
    )
    before = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("conv_id", "span", "size", "turns", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0).cast("long")).alias(c) for c in "ab"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        silent = ids.join(marked.select("conv_id").distinct(), "conv_id", "left_anti")
        nothing = {c: F.lit(0).cast("long") for c in ("span", "size", "a", "b")}
        pieces = pieces.unionByName(silent.withColumns(nothing | {"turns": F.array().cast(pieces.schema["turns"].dataType)}))
    pieces = materialize(pieces)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for span, own in groupby(rows, lambda r: r["span"]):
            held, n = [], 0
            for row in own:
                held.append(row)
                n += len(row["turns"])
                if len(held) >= BLOCK_CONVERSATIONS or n >= BLOCK_TURNS:
                    yield from nodes_of(span, held)
                    held, n = [], 0
            if held:
                yield from nodes_of(span, held)

    def nodes_of(span: int, held: list[dict]) -> Iterator[pa.RecordBatch]:
        ids = [r["conv_id"] for r in held]
        turns = [[(t["a"], t["b"], t["words"]) for t in r["turns"]] for r in held]
        over = [r["size"] <= (span + 1) * SPAN for r in held]
        roots: dict[tuple[int, int], int] = defaultdict(int)
        for i, r in enumerate(held):
            roots[r["a"], r["b"]] |= 1 << i
        found = []
        if span == 0:
            found.append((_key(0, 0), None, ids[0], 0, 0, len(held), _members(sum(1 << i for i, t in enumerate(turns) if not t), ids)))
        for key, parent, members, depth, words, ended in _grow(ids, turns, roots, span * SPAN, over):
            least = ids[(members & -members).bit_length() - 1]
            found.append((_key(*key), _key(*parent), least, depth, words, members.bit_count(), _members(ended, ids)))
        kinds = (pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
        columns = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["node", "parent", "conv_id", "depth", "words", "n_convs", "ended"])

    dealt = pieces.repartitionByRange("span", "conv_id").sortWithinPartitions("span", "conv_id")
    parts = materialize(dealt.mapInArrow(grow, "node binary, parent binary, conv_id long, depth long, words long, n_convs long, ended array<long>"))
    nodes = parts.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return Trie(materialize(nodes), parts.where(F.size("ended") > 0).select("node", F.col("ended")[0].alias("first"), F.col("ended").alias("conv_ids")))


def _subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, values...): sums over each subtree. ``nodes`` also has ``parent``.

    Each round adds what lies up to twice as deep, so a tree takes as many rounds as its depth has binary digits.
    """
    state = materialize(nodes.select("node", F.col("parent").alias("up"), *values))
    while not (linked := state.where("up is not null")).isEmpty():
        below = linked.groupBy(F.col("up").alias("node")).agg(*(F.sum(v).alias(f"more_{v}") for v in values))
        above = linked.select(F.col("node").alias("up"), F.col("up").alias("next"))
        further = linked.select("node", "up").join(above, "up").select("node", "next")
        sums = [(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]
        state = materialize(state.drop("up").join(below, "node", "left").join(further, "node", "left").select("node", F.col("next").alias("up"), *sums))
    return state.drop("up")


def describe_nodes(trie: Trie) -> DataFrame:
    """(node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_words), one row per node.

    ``n_leaves`` and ``saved_words`` cover the node's subtree: nodes without children, and the
    words that need no second reading when members share their common turns.
    """
    nodes = trie.nodes
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone")
    )
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children", "lone"]))
    # Below a node with one member there is a single line of turns, which ends in one leaf and shares nothing.
    leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("lone")).alias("n_leaves")
    shared = nodes.where("n_convs > 1").select("node", "parent", leaves, ((F.col("n_convs") - 1) * F.col("words")).alias("saved_words"))
    sums = _subtree_sums(shared, ["n_leaves", "saved_words"])
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, "parent", "left").join(sums, "node", "left").fillna({"n_leaves": 1, "saved_words": 0})
    return found.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words")


def ends_digest(trie: Trie) -> DataFrame:
    """(node, digest): SHA-256, in hex, of the ids that end at a node: decimal, ascending, joined by commas.

    Nodes where none ends are left out. A block's ids are hashed as they stream by, so any number may end at one node.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("conv_ids").to_pylist(), strict=True):
                if key != node:
                    if node is not None:
                        found.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids)).encode())
            yield rows(found)
        yield rows([] if node is None else [(node, state.hexdigest())])

    def rows(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.binary()), pa.array([d for _, d in found], pa.string())], ["node", "digest"])

    return trie.ends.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, digest string")
