"""Find license notices in texts by patience alignment with templates.

A text and a template are aligned on the words that each of them has exactly
once: the longest series of such words in the same order is fixed, and the gaps
between them are aligned in the same way. The share of the template's words that
find a partner is its coverage, so a notice is still found when a few of its
words were changed, added or left out.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proteodelta.llm.license_texts import TEXTS
from proteodelta.llm.tokens import slices

#: Notices by which texts declare their license.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "all-rights-reserved": "All rights reserved",
    **TEXTS,
}
COVERAGE = 0.8

_WORD = re.compile(r"\w+")


def _increasing(places: list[int]) -> list[int]:
    """Indices of a longest increasing subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before = []
    for i, place in enumerate(places):
        pile = bisect_left(tails, place)
        tails[pile : pile + 1] = [place]
        ends[pile : pile + 1] = [i]
        before.append(ends[pile - 1] if pile else -1)
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs (place in text, place in template) of aligned words, ascending in both."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        once = [{w: i for i, w in enumerate(words) if n[w] == 1} for words in (text[a:b], template[c:d]) for n in [Counter(words)]]
        shared = [(i + c, once[0][w] + a) for w, i in once[1].items() if w in once[0]]
        anchors = [shared[i] for i in _increasing([place for _, place in shared])]
        if anchors:
            pairs += [(there, here) for here, there in anchors]
            edges = [(c - 1, a - 1), *anchors, (d, b)]
            gaps += [(t + 1, u, h + 1, i) for (h, t), (i, u) in zip(edges[:-1], edges[1:], strict=True)]
    return sorted(pairs)


def _places(words: list[str], count: Counter, template: list[str], coverage: float) -> list[tuple[int, int, int]]:
    """(first, last, aligned words) of each notice of one template; none overlap."""
    size = len(template)
    # Where the template would start by its rarest words in the text; all but one of them may be changed.
    rare = sorted((w for w in set(template) if count[w]), key=lambda w: (count[w], w))[: size - int(coverage * size) + 1]
    at = {w: [i for i, x in enumerate(template) if x == w] for w in rare}
    starts = Counter(i - k for i, w in enumerate(words) if w in at for k in at[w])
    found: list[tuple[int, int, int]] = []
    for start, _ in sorted(starts.items(), key=lambda x: (-x[1], x[0])):
        # Unchanged notices come first and bound the search for others beside them.
        next_one = bisect_left(found, (start + size // 2 + 1,))
        low, high = found[next_one - 1][1] + 1 if next_one else 0, found[next_one][0] if next_one < len(found) else len(words)
        if low > start + size // 2:
            continue
        best = None
        # A wide window finds notices with many added words, but in it the words of repeated notices are not unique.
        for margins in ((0, size // 4), (size,)):
            for margin in margins:
                first = max(low, start - margin)
                pairs = align(words[first : min(high, start + size + margin)], template)
                if pairs and len(pairs) >= coverage * size and pairs[-1][0] - pairs[0][0] < 2 * size:
                    place = first + pairs[0][0], first + pairs[-1][0], len(pairs)
                    best = max(best or place, place, key=lambda x: (x[2], x[0] - x[1]))
                if best and best[2] == size:
                    break
            if best:
                insort(found, best)
                break
    return found


def notices(text: str | None, templates: Mapping[str, list[str]], coverage: float) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, end) of each notice; offsets in code points.

    Of notices that lie in one another, such as one license's first sentence in its
    text or two versions of a header, the one with most aligned words counts. What
    follows a ``#`` in a template's name is left out.
    """
    matches = list(_WORD.finditer(text or ""))
    words = [m[0].lower() for m in matches]
    count = Counter(words)
    found = []
    for name, template in templates.items():
        # Most texts lack too many of the words, which their set tells at once.
        allowed = len(template) - coverage * len(template)
        if sum(w not in count for w in set(template)) <= allowed and sum((Counter(template) - count).values()) <= allowed:
            places = _places(words, count, template, coverage)
            found += [(n, n / len(template), first, last, name.partition("#")[0]) for first, last, n in places]
    kept: list[tuple[int, int, str, float]] = []
    for _, share, first, last, name in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[4])):
        at = bisect_left(kept, (first + 1,))
        beside = kept[max(0, at - 1) : at + 1]
        if all(2 * (min(last, end) - max(first, start) + 1) <= last - first + 1 for start, end, *_ in beside):
            insort(kept, (first, last, name, share))
    return [(name, share, matches[first].start(), matches[last].end()) for first, last, name, share in kept]


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Mapping[str, str] = TEMPLATES,
    coverage: float = COVERAGE,
) -> DataFrame:
    """(id, license, coverage, start, end): one row per notice in a text.

    ``coverage`` is the least share of a template's words that must align. Null
    and empty texts have no notices. Repeated rows each give theirs. Other columns
    are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    words = {name: _WORD.findall(text.lower()) for name, text in templates.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [(i, *x) for i, text in enumerate(batch.column("text").to_pylist()) for x in notices(text, words, coverage)]
            rows, *columns = zip(*found, strict=True) if found else [[]] * 5
            kinds = pa.string(), pa.float64(), pa.int32(), pa.int32()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)], ["id", "license", "coverage", "start", "end"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, f"id {kind}, license string, coverage double, start int, end int").withColumnRenamed("id", id_col)
