"""Removed bytes against a search of all strings in plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

from ledgerwatch.llm import repeated_text
from ledgerwatch.llm.repeated_text import LENGTH, document_repeats, remove_repeated_text


def expected(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + LENGTH] for _, t in texts for k in range(len(t) - LENGTH + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - LENGTH + 1):
            if seen[t[k:k + LENGTH]] > 1:
                gone[k:k + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out.append((i, len(t), sum(gone), spans, sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_matches_plain_search_on_made_up_texts(spark, documents):
    draw = random.Random(8)
    piece = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    shared, other = piece(700), piece(199)
    rows = [(1, piece(300) + shared + piece(50)), (2, shared[100:400] + piece(90)), (3, piece(9) + shared[350:] + piece(400)),
            (4, other + piece(300)), (5, piece(10) + other), (6, None), (7, ""), (8, "line of text\n" * 60), (9, "z" * 201),
            (10, "y" * 200), (11, shared), (11, shared), (None, piece(250)), (12, shared[:230] + "-" + shared[230:460]),
            (13, "x" * 150), (13, "x" * 150)]
    rows += [(100 + k, piece(60) + shared[k * 7:k * 7 + 195 + k] + piece(60)) for k in range(20)]
    got = sorted((tuple(r)[:5] for r in remove_repeated_text(documents(rows)).collect()), key=str)
    assert got == expected(rows)
    assert remove_repeated_text(documents([])).count() == 0


def test_large_buckets_give_the_same(spark, documents, monkeypatch):
    monkeypatch.setattr(repeated_text, "LARGE_BUCKET", 3)
    draw = random.Random(9)
    piece = lambda n: "".join(draw.choice("abcd") for _ in range(n))
    shared = piece(500)
    rows = [(k, piece(40) + shared[k * 9:k * 9 + 190 + 3 * k] + piece(40)) for k in range(30)]
    assert sorted((tuple(r)[:5] for r in remove_repeated_text(documents(rows)).collect()), key=str) == expected(rows)


def test_matches_plain_search_on_stored_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in document_repeats(spark, small_dir).collect()), key=str) == expected(rows)


def test_long_text_in_parts(spark, documents):
    draw = random.Random(2)
    long = "".join(draw.choice("abcdefgh") for _ in range(2_300_000))
    rows = [(1, long), (2, long[1_048_000:1_049_500]), (3, long[:5000])]
    out = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_text(documents(rows)).collect()}
    assert out == {1: (2_300_000, 6500, 2), 2: (1500, 1500, 1), 3: (5000, 5000, 1)}
