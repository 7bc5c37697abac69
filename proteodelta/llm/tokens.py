"""Whole texts to word codes, batch by batch, for operators that run inside tasks.

A word is a run of characters other than space and the ASCII controls tab to
carriage return. Splitting and numbering the words happen in
Arrow's native code; operators then work on integer arrays and touch
each distinct word of a batch once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that are taken apart at a time; one longer text is taken alone.
SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """Words of a batch of texts: text i holds codes[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each distinct word, if asked with A-Z in lower case."""
        digest = xxhash.xxh3_64_intdigest
        words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(digest, map(bytes.lower, words) if lower else words), np.uint64, len(words))


def split_words(texts: pa.Array) -> Words:
    """Words of every text, as bytes; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()).cast(pa.large_string()), "")
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    full = np.asarray(pc.binary_length(flat)) > 0
    # White space at either end of a text leaves an empty part, which is no word.
    before = np.concatenate([[0], np.cumsum(full)])
    starts = before[np.asarray(parts.offsets) - parts.offsets[0].as_py()]
    encoded = flat.filter(pa.array(full)).dictionary_encode()
    return Words(starts, np.asarray(encoded.indices).astype(np.int64), encoded.dictionary.cast(pa.large_binary()))


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)).astype(np.int64)
        ends = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes.

    Runs are doubled in length while that fits; a last pair of overlapping runs
    makes up the rest, so the cost grows with the logarithm of the length.
    """
    if len(words) < length:
        return np.empty(0, np.uint64)
    h, n = mix64(words), 1
    while n < length:
        step = min(n, length - n)
        h = mix64(h[: len(h) - step] * np.uint64(0x9E3779B97F4A7C15) + h[step:])
        n += step
    return h
