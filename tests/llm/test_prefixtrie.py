"""The trie of conversations against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from proteodelta.llm import prefixtrie


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    out = set()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(all(q[:-1] != p for q in below if q) for p in below)
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in own if len(talks[c]) == len(path))
        digest = hashlib.sha256(ends.encode()).hexdigest() if ends else None
        out.add((own[0], len(path), members[path[:-1]][0] if path else None, len(own), len(children), leaves, saved, digest))
    return out


def found_trie(turns, conversations=None) -> set[tuple]:
    trie = prefixtrie.build_trie(turns, conversations)
    return {tuple(r)[1:] for r in prefixtrie.describe_nodes(trie).join(prefixtrie.ends_digest(trie), "node", "left").collect()}


def test_trie_matches_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefixtrie, "BLOCK_CONVERSATIONS", 7)
    monkeypatch.setattr(prefixtrie, "SPAN", 4)
    rng = random.Random(4)
    # Made-up turns: few texts, so that many conversations begin alike; copies; a long one twice; null and repeated turns.
    talks = {c: [(rng.choice("ua"), rng.choice(["hi", "go on", "why is\x0bthat  so?"])) for _ in range(rng.randint(1, 9))] for c in range(0, 180, 2)}
    talks |= {c: talks[20] for c in range(1, 60, 2)}
    talks |= {200: [("u", f"{i}") for i in range(60)]}
    talks |= {201: talks[200] + [("a", "end")]}
    rows = [(c, i, r, t, "x") for c, own in talks.items() for i, (r, t) in enumerate(own)]
    rows += [(300, None, "b", None, "x"), (300, None, None, "a", "x"), (300, 5, "u", "same", "x"), (300, 5, "u", "same", "x"), (None, 1, "u", "lost", "x")]
    talks |= {300: [("", "a"), ("b", ""), ("u", "same"), ("u", "same")], 400: [], 401: []}
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*talks, None, 400]], "conv_id long")
    assert found_trie(turns, ids) == plain_trie(talks)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert found_trie(none) == set()
    only_ids = spark.createDataFrame([(3,), (2,)], "conv_id long")
    assert found_trie(none, only_ids) == plain_trie({2: [], 3: []})
