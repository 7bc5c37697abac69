"""Wording of sources against a plain count, and transducers against sorted lists."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from proteodelta.llm import divergence


def test_transducer_numbers_terms_like_a_sorted_list(monkeypatch):
    rng = random.Random(1)
    terms = sorted({"".join(rng.choices("abcdé", k=rng.randint(1, 7))).encode() for _ in range(900)})
    built = divergence.Transducer.from_bytes(divergence.Transducer.of(terms).to_bytes())
    others = [t + b"x" for t in terms[:50]] + [t[:-1] for t in terms if t[:-1] not in terms] + [b""]
    assert built.places(pa.array([b"skipped", *terms, *others]).slice(1)).tolist() == [*range(len(terms)), *[-1] * len(others)]
    assert [built.term(i) for i in range(len(terms))] == terms
    # Endings are shared, so there are far fewer states than beginnings.
    assert len(built.final) < len({t[:i] for t in terms for i in range(len(t) + 1)}) / 2


def test_shares_are_exact():
    counts, total = [0, 1, 7, 10**13, 3 * 10**15 - 1], 3 * 10**15
    assert divergence.shares(np.array(counts), total).tolist() == [1 + 10**9 * c // total for c in counts]


def plain_divergence(rows, min_docs):
    docs, found, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang].update(set(terms))
        found[lang, source].update(terms)
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            n = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (n + 2 * len(kept)) for t in kept}

        whole = shares(sum((found[lang, s] for s in sources), Counter()))
        own = {s: shares(found[lang, s]) for s in sources}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-apart(own[s][t], whole[t]), t.encode()) for t in kept if found[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, s, part, i.decode(), -v, rank) for rank, (v, i) in enumerate(items, 1)}
    return out


def test_divergence_matches_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_ROWS", 500)
    rng = random.Random(2)
    words = ["The", "tHé", "naïve", "日本", "under_score", "x1y", "don't", "extraordinary", "extraordinarily"] + ["".join(rng.choices("abc", k=4)) for _ in range(60)]
    rows = [(rng.choice(["en", "fr", None]), f"s{int(rng.random() ** 2 * 6)}", " ".join(rng.choices(words, k=rng.randint(0, 60)))) for _ in range(300)]
    # Odd rows: nulls, empty texts, a language with too few documents, a source alone in its language.
    rows += [("en", None, None), ("xx", "a", "rare words"), ("xx", "b", ""), ("yy", "a", "alone"), ("en", "s9", "1 2 3"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, block int, n int").repartition(4)
    found = divergence.source_divergence(docs)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == plain_divergence(rows, 10)
    assert divergence.source_divergence(docs.where("false")).count() == 0
