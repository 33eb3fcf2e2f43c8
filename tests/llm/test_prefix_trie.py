"""The prefix tree against a dictionary of all openings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from ticklake.llm import prefix_trie

KIND = "conv_id long, turns array<struct<role: string, text: string>>, path string, n int"


def brute_force(conversations):
    members = {}
    for conv_id, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or ())
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((conv_id, len(path)))
    out = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c, n in sorted(own) if n == len(path))
        out.append((min(c for c, _ in own), len(path), min(c for c, _ in members[path[:-1]]) if path else None, len(own),
                    sum(len(p) == len(path) + 1 for p in below), sum(not any(q[:-1] == p and q for q in members) for p in below),
                    sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def check(spark, rows):
    got = prefix_trie.prefix_tree(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], KIND)).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows)


def test_tree_matches_all_openings(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN_IDS", 7)
    draw = random.Random(4)
    said = [("user", "hi there"), ("assistant", "a b  c"), (None, "x"), ("user", None), ("user", "x")]
    rows = [(k, [draw.choice(said) for _ in range(draw.randrange(6))]) for k in range(150)]
    rows += [(1000 + k, [said[0], said[1], said[1], said[0]]) for k in range(60)] + [(2000, None), (2001, []), (5, [said[0]] * 40), (5, [said[0]] * 40)]
    draw.shuffle(rows)
    check(spark, rows)


def test_alone_equal_and_none(spark):
    check(spark, [(7, [("user", "one two")])])
    check(spark, [(k, [("user", "one"), ("assistant", "two three")]) for k in range(20)])
    check(spark, [(3, []), (4, None)])
    empty = spark.createDataFrame([(None, [("user", "x")], "", 1)], KIND)
    assert prefix_trie.prefix_tree(empty).count() == prefix_trie.prefix_tree(empty.limit(0)).count() == 0
