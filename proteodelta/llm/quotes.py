"""Build conversations from messages that quote each other.

Messages of mailing lists and forums quote what they answer with ``>`` before
each line, once per level. Taking one ``>`` off a quoted passage gives what stood
in the message it came from. Replies often quote a part only, so messages are
compared by pieces: runs of lines of one level, such runs together with the
passages before them, and whole texts. Pieces are hashed, runs of lines from the
hashes of their lines, so a long message costs little more than its length. The longest piece that
a reply shares with another message gives its parent. Conversations are the trees
of these links, and quotes are dropped from their texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proteodelta.llm.tokens import slices
from proteodelta.sources.storage import materialize

_MARKS = re.compile(r"[\s>]*")
#: Numbers of passages before one that are hashed along with it, to tell apart equal short answers.
CONTEXTS = (1, 2, 4)
#: Texts are hashed as the number that their bytes write, modulo this prime.
PRIME = (1 << 128) - 159
#: Bytes of messages whose pieces are in memory at a time, or one message.
SLICE_BYTES = 1 << 20

#: A quote level and the lines of a passage, in lower case and without white space.
Passage = tuple[int, list[str]]
#: The hash of a piece and its length in bytes.
Piece = tuple[bytes, int]


def _written(passages: list[Passage]) -> str:
    return "\n".join(">" * level + "".join(lines) for level, lines in passages)


def _hashed(text: str) -> Piece:
    data = text.encode()
    return xxhash.xxh3_128_digest(data), len(data)


@lru_cache(1 << 16)
def _power(size: int) -> int:
    return pow(256, size, PRIME)


def runs_of_lines(level: int, lines: list[str]) -> Iterator[Piece]:
    """All runs of 1, 2, 4, ... lines, and of all lines; line breaks do not count.

    Any run of lines holds one of these that is more than half as long.
    """
    marks = int.from_bytes(b"\1" + b">" * level) % PRIME
    heads, ends = [0], [0]
    for line in lines:
        data = line.encode()
        heads.append(((heads[-1] << 8 * len(data)) + int.from_bytes(data)) % PRIME)
        ends.append(ends[-1] + len(data))
    for n in {len(lines), *(1 << k for k in range(len(lines).bit_length()))}:
        for at in range(len(lines) - n + 1):
            size = ends[at + n] - ends[at]
            # What stands before the run gives way to the quote marks.
            number = (heads[at + n] + (marks - heads[at]) * _power(size)) % PRIME
            yield number.to_bytes(16), level + size


def _pieces(passages: list[Passage]) -> Iterator[Piece]:
    """Parts by which a text can be known: of its least quoted passages, with and without what precedes."""
    least = min(level for level, _ in passages)
    for i, (level, lines) in enumerate(passages):
        if level == least:
            yield from runs_of_lines(level, lines)
            yield from (_hashed(_written(passages[i - n : i + 1])) for n in CONTEXTS if n <= i)


def read_message(text: str | None) -> tuple[str, Piece, set[Piece], set[Piece]]:
    """(own text, whole text, own pieces, quoted pieces) of a message.

    A whole text starts with a line break, which tells it from a piece of a longer one.
    """
    lines = [(line, _MARKS.match(line).end()) for line in (text or "").split("\n")]
    levels = [(line[:end].count(">"), "".join(line[end:].lower().split())) for line, end in lines]
    own_text = "\n".join(line for (line, _), (level, _) in zip(lines, levels, strict=True) if not level).strip(" ")
    passages = [(level, [line for _, line in run]) for level, run in groupby((x for x in levels if x[1]), lambda x: x[0])]
    if not passages:
        return own_text, _hashed(""), set(), set()
    whole = _hashed("\n" + _written(passages))
    quoted = set()
    for is_quote, block in groupby(passages, lambda x: x[0] > 0):
        if is_quote:
            block = [(level - 1, lines) for level, lines in block]
            quoted.update(_pieces(block))
            if least := min(level for level, _ in block):
                # The answered text itself was cut out: what it answered is the nearest message known.
                quoted.update(_pieces([(level - least, lines) for level, lines in block]))
    if inner := [(level - 1, lines) for level, lines in passages if level]:
        merged = [(level, [line for _, lines in run for line in lines]) for level, run in groupby(inner, lambda x: x[0])]
        quoted.add(_hashed("\n" + _written(merged)))
    # What a message quotes as well does not come from it.
    return own_text, whole, {whole, *_pieces(passages)} - quoted, quoted


def _read(messages: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, whole, own, quoted): own text, and hashes of the whole text and of pieces."""
    kind = messages.schema[id_col].dataType.simpleString()
    quote = pa.list_(pa.struct([("piece", pa.binary()), ("size", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            texts, wholes, own, quoted = zip(*map(read_message, batch.column("text").to_pylist()), strict=True)
            columns = [
                pa.array(texts, pa.string()),
                pa.array([piece for piece, _ in wholes], pa.binary()),
                pa.array([[piece for piece, _ in pieces] for pieces in own], pa.list_(pa.binary())),
                pa.array(list(map(list, quoted)), quote),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "text", "whole", "own", "quoted"])

    rows = messages.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, f"id {kind}, text string, whole binary, own array<binary>, quoted array<struct<piece: binary, size: int>>")


def _climb(parents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``parents`` without links that close a circle, and (id, root, depth) of each id in it.

    Of each circle the least id loses its parent.
    """
    # Each round doubles the distance that every message looks up its tree.
    up = parents.select("id", F.col("parent").alias("root"), F.lit(1).alias("depth"), F.col("parent").alias("least"))
    while True:
        above = up.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("least").alias("lower"))
        moved = materialize(up.join(above, "root", "left"))
        up = moved.select(
            "id",
            F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.least("least", "lower").alias("least"),
        )
        going, circling = moved.agg(F.max(F.col("next").isNotNull()), F.max(F.least("least", "lower") == F.col("id"))).first()
        if circling:
            return _climb(materialize(parents.join(up.where(F.col("least") == F.col("id")), "id", "left_anti")))
        if not going:
            return parents, up.select("id", "root", "depth")


def link_quotes(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """(id, parent, conversation, depth, text): one row per row of ``messages``.

    ``parent`` is the message that holds the longest of the quoted pieces; of
    copies the one with the least id. Pieces that stand in messages of different
    text, such as greetings, do not count. Ids need not follow time.
    ``conversation`` is the id at the root and ``depth`` the number of replies from
    there, so that ordering by (conversation, depth, id) puts each reply behind what
    it answers. ``text`` has no quoted lines. Null and empty texts have no parent and
    cannot be one. Repeated rows stay; other columns are not read.
    """
    parsed = materialize(_read(messages, id_col, text_col))
    holders = parsed.select("id", "whole", F.explode("own").alias("piece")).groupBy("piece")
    origin = holders.agg(F.min("id").alias("parent"), F.min("whole").alias("one"), F.max("whole").alias("other")).where("one = other")
    shared = parsed.select("id", F.inline("quoted")).join(origin, "piece").where(F.col("parent") != F.col("id"))
    best = F.min(F.struct((-F.col("size")).alias("size"), "parent"))
    parents, up = _climb(materialize(shared.groupBy("id").agg(best.alias("best")).select("id", "best.parent")))
    placed = parsed.select("id", "text").join(parents, "id", "left").join(up, "id", "left")
    return placed.select(
        F.col("id").alias(id_col), "parent", F.coalesce("root", "id").alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"), "text"
    )
