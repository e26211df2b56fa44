"""Tries against one that is built turn by turn in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from ledgerwatch.llm import prefix_trie as module
from ledgerwatch.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth int"


def expected(turns, others=()):
    talks = {i: [] for i in others}
    for i, turn, role, text, *_ in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if i is not None:
            talks.setdefault(i, []).append((role or "", text or ""))
    members, ends = {}, {}
    for i, talk in talks.items():
        ends.setdefault(tuple(talk), []).append(i)
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(i)
    children, leaves, saved = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves.get(path, 0) or 1
        saved[path] = saved.get(path, 0) + ((len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0)
        if path:
            up = path[:-1]
            children[up] = children.get(up, 0) + 1
            leaves[up] = leaves.get(up, 0) + leaves[path]
            saved[up] = saved.get(up, 0) + saved[path]
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children.get(p, 0), leaves[p], saved[p],
                   sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest()) for p, m in members.items())


def built(spark, turns, others=None):
    others = None if others is None else spark.createDataFrame([(i,) for i in others], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(turns, SCHEMA).repartition(3), others).collect()
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found)


def made_up_talks(seed, count, longest):
    """Invented turns, many of which open several conversations."""
    pick = random.Random(seed)
    rows = []
    for i in range(count):
        talk = [(pick.choice(["user", None]), pick.choice(["hi", "é", None, "why"])) for _ in range(pick.randrange(1, 6))]
        talk += [("user", "go on")] * pick.choice([0, 0, 0, longest])
        rows += [(i * 3000, k if k else None, role, text, "x", 7) for k, (role, text) in enumerate(talk)]
    return rows


@pytest.mark.parametrize(("band", "stretch"), [(32, 12), (2, 2), (4, 3)])
def test_matches_a_trie_built_turn_by_turn(spark, monkeypatch, band, stretch):
    monkeypatch.setattr(module, "BAND", band)  # small bands need several rounds
    monkeypatch.setattr(module, "STRETCH_BITS", stretch)
    rows = [*made_up_talks(5, 60, 70), (None, 1, "user", "nobody's", "x", 7)]
    others = [0, 1, 2, 3000]  # 1 and 2 have no turns
    assert built(spark, rows, others) == expected(rows, others)


def test_repeated_rows_are_turns(spark):
    rows = [(1, 0, "user", "a", "x", 7), (1, 0, "user", "a", "x", 7), (2, 0, "user", "a", "x", 7)]
    assert built(spark, rows) == expected(rows)


def test_conversations_without_turns_and_none_at_all(spark):
    assert built(spark, [], [4, 2, 2]) == expected([], [4, 2])
    assert built(spark, []) == []
