"""Groups against an all-pairs comparison in plain Python."""

from __future__ import annotations

import os
import random
import re

from ledgerwatch.llm import near_duplicates as module
from ledgerwatch.llm.near_duplicates import near_duplicate_groups, near_duplicates


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets = [(i, shingles(text)) for i, text in rows]
    group = list(range(len(sets)))
    for a, (_, left) in enumerate(sets):
        for b, (_, right) in enumerate(sets[:a]):
            if left and right and 100 * len(left & right) >= 85 * len(left | right):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(sets, group, strict=True):
        least[g] = min(least.get(g, i), i)
    return sorted((i, len(s), least[g], i == least[g]) for (i, s), g in zip(sets, group, strict=True))


def test_matches_all_pairs_on_made_up_texts(spark, documents):
    base = [f"w{k % 97}x{k}" for k in range(120)]
    rows = [(9, " ".join(base)), (4, " ".join(base).upper()), (5, " ".join(base[:-6])), (6, " ".join(base[:-12])),
            (7, " ".join(base[:-40])), (8, " ".join(base) + "\n"), (1, None), (2, ""), (3, " \t\n"),
            (10, "one two"), (11, "One  two"), (12, "one two three"), (13, "ÉTÉ one two three four five"),
            (14, "été one two three four five"), (15, "a b c d e f a b c d e f a b c d e f"), (16, "a b c d e f a b c d"),
            (17, "long " * 30000)]
    got = sorted(tuple(r) for r in near_duplicate_groups(documents(rows)).collect())
    assert got == expected_groups(rows)


def test_rows_without_id_and_empty_table(spark, documents):
    out = near_duplicate_groups(documents([(None, "a b c"), (None, "d"), (3, "a b c")])).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in out} == {(3, 3, True), (None, 3, False), (None, None, True)}
    assert near_duplicate_groups(documents([])).count() == 0


def test_matches_all_pairs_on_stored_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
            .select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in near_duplicates(spark, small_dir).collect()) == expected_groups(rows)


def test_finds_all_links_among_many_versions_of_one_text(spark, documents, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_WEIGHT", 1 << 16)  # several blocks for a band
    pick = random.Random(5)
    rows = [(i, " ".join(f"new{pick.random()}" if pick.random() < 0.02 else f"w{k}" for k in range(300)))
            for i in range(700)]
    got = sorted(tuple(r) for r in near_duplicate_groups(documents(rows)).collect())
    assert got == expected_groups(rows)
