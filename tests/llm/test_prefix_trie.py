"""The tree of conversation beginnings against a dictionary of all of them."""

import hashlib
import random
from collections import defaultdict

import pytest

from fxlake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node_a int"


def expected(rows, conversations):
    held = defaultdict(list, {c: [] for c in conversations if c is not None})
    for conv, turn, role, text in rows:
        if conv is not None:
            held[conv].append((turn is not None, turn or 0, role or "", text or ""))
    held = {c: [t[2:] for t in sorted(turns)] for c, turns in held.items()}
    members = defaultdict(list)
    for conv, turns in held.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = []
    for top, convs in members.items():
        below = {n: c for n, c in members.items() if n[:len(top)] == top}
        continued = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if len(held[c]) == len(top))
        out.append((
            min(convs), len(top), min(members[top[:-1]]) if top else None, len(convs),
            sum(len(n) == len(top) + 1 for n in below), sum(n not in continued for n in below),
            sum((len(c) - 1) * len(n[-1][1]) for n, c in below.items() if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def found(spark, rows, conversations=None, **more):
    turns = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    known = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefix_trie.prefix_trie(turns, "conv_id", "turn", "role", "text", known, **more)
    return sorted(map(tuple, trie.collect()), key=lambda r: r[:2])


@pytest.fixture(scope="module")
def rows():
    """Made-up chats of few different turns, with copies, missing values and a long one."""
    rng = random.Random(5)
    out = []
    for conv in range(60):
        out += [(conv, turn, rng.choice(["user", "assistant"]) if turn > 1 else "user", rng.choice(["hi", "héllo", "", None]))
                for turn in range(rng.randint(1, 5))]
    out += [(c, t, "user", f"same {t}") for c in range(100, 130) for t in range(4)]
    out += [(200, t, "user", "long") for t in range(60)] + [(201, t, "user", "long") for t in range(45)]
    return out + [(210, None, None, None), (210, 0, "user", "x"), (None, 0, "user", "x")]


def test_every_node_equals_the_plain_tree(spark, rows):
    conversations = [*{r[0] for r in rows}, 300, 301]
    assert found(spark, rows, conversations) == expected(rows, conversations)


def test_a_crowded_sketch_changes_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SPAN", 7)
    assert found(spark, rows, cells=64) == expected(rows, [])


def test_few_or_no_conversations(spark):
    assert found(spark, []) == []
    assert found(spark, [(4, 0, "user", "x")]) == expected([(4, 0, "user", "x")], [])
    assert found(spark, [], [9]) == expected([], [9])
