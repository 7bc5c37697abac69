"""Find credentials and other random strings in texts.

Known forms are matched by pattern: assignments to names such as ``password`` or
``api_key``, cloud access keys, and long runs of hex digits. On top, any other
long run of letters, digits and symbols is put through a byte-pair vocabulary:
words and names take few tokens, random strings take one for every two
characters or less. Digests of usual lengths, UUIDs, numbers, embedded files and
biological sequences are excluded first, as they look random but are no secret.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proteodelta.llm.tokens import slices

#: Kinds of span, in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind: string, start: int, end: int>>"

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Any run with a letter, however long; without one it is a number or a line.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
#: MD5, SHA-1, SHA-2 digests and UUIDs.
_DIGEST = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})")
#: Base64 of files, by their first bytes: PNG, JPEG, GIF, RIFF, PDF, ZIP, gzip, WOFF and OpenType fonts.
_FILE = re.compile(r"iVBORw0KGgo|/9j/|R0lGOD|UklGR|JVBERi0|UEsDB|H4sI|d09GM|T1RUTw|AAEAAAA")
#: Sequences of amino acids or bases.
_SEQUENCE = re.compile(r"[ACDEFGHIKLMNPQRSTVWY]+")

#: How the vocabulary's texts were split before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings with fewer characters per token count as random.
CHARS_PER_TOKEN = 2.2
#: The same for what is written like a word, as rare and foreign words come close to random letters.
WORD_CHARS_PER_TOKEN = 2.0
_WORD = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")
#: Characters put through the vocabulary at a time, as merging takes time with the square of a run of letters.
BLOCK = 1000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=_SPLIT, mergeable_ranks=merges, special_tokens={})


def _is_random(run: str, encoding: tiktoken.Encoding, chars_per_token: float) -> bool:
    if _DIGEST.fullmatch(run) or _FILE.match(run) or _SEQUENCE.fullmatch(run):
        return False
    if _WORD.fullmatch(run):
        chars_per_token = min(chars_per_token, WORD_CHARS_PER_TOKEN)
    return len(run) < chars_per_token * sum(len(encoding.encode_ordinary(run[at : at + BLOCK])) for at in range(0, len(run), BLOCK))


def spans_of(text: str | None, encoding: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all findings by start and kind; offsets in code points."""
    text = text or ""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    starts = sorted(start for _, start, _ in found)
    ends = list(accumulate((end for _, _, end in sorted(found, key=lambda x: x[1])), max))
    for m in _CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        inside = before > 0 and m.start() < ends[before - 1]
        if not inside and _is_random(m[0], encoding, chars_per_token):
            found.append(("random", *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _vocabulary(path: str | None) -> bytes:
    """The rank file's bytes, read once by the caller and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        return ranks.read()


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    spans_col: str = "spans",
    vocabulary: str | None = None,
    chars_per_token: float = CHARS_PER_TOKEN,
) -> DataFrame:
    """``docs`` with ``spans_col``: all findings of each whole text, in order.

    ``vocabulary`` is the path of a tiktoken rank file; by default the one in the
    folder that TOKENIZER_DIR names. Null and empty texts have no findings. A
    column of that name is replaced; all others pass through.
    """
    given = docs.sparkSession.sparkContext.broadcast(_vocabulary(vocabulary))
    columns = [c for c in docs.columns if c != spans_col]
    schema = docs.select(columns).schema.add(spans_col, docs.select(F.lit(None).cast(SPANS)).schema[0].dataType)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(given.value)
        for batch in slices(batches, text_col):
            spans = [
                [dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans_of(text, encoding, chars_per_token)]
                for text in batch.column(text_col).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*columns, spans_col])

    return docs.select(columns).mapInArrow(scan, schema)


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]", **how) -> DataFrame:
    """``docs`` with each finding, or several that overlap, replaced by ``mask``."""
    found = find_secrets(docs, text_col, "_spans", **how)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("upto"))

    def cut(done, span):
        gap = F.substr(F.col(text_col), done["upto"] + 1, F.greatest(span["start"] - done["upto"], F.lit(0)))
        text = F.when(span["start"] >= done["upto"], F.concat(done["text"], gap, F.lit(mask))).otherwise(done["text"])
        return F.struct(text.alias("text"), F.greatest(done["upto"], span["end"]).alias("upto"))

    def finish(done):
        return F.concat(done["text"], F.substr(F.col(text_col), done["upto"] + 1))

    clean = F.when(F.size("_spans") > 0, F.aggregate("_spans", start, cut, finish)).otherwise(F.col(text_col))
    return found.withColumn(text_col, clean).select(docs.columns)


def span_list(column: str = "spans", kinds: tuple[str, ...] = KINDS):
    """Column: the spans of these kinds as ``kind:start:end``, comma-joined."""
    wanted = F.filter(column, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
