"""Planted benchmark passages, reworded copies, and the SVD against NumPy's."""

from __future__ import annotations

import os
import random
import re

import numpy as np

from ledgerwatch.llm.decontamination import common_subsequence, contaminated, document_contamination
from ledgerwatch.llm.latent_terms import leading_directions


def test_common_subsequence():
    draw = random.Random(3)
    for _ in range(200):
        a, b = ([draw.randrange(5) for _ in range(draw.randrange(20))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_subsequence(a, b) == best[-1][-1]


def test_subspace_is_that_of_the_svd(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((60, 4)) @ rng.standard_normal((4, 37))
    matrix[:, 30:] = 0
    rows = spark.createDataFrame([(list(range(37)), r.tolist()) for r in matrix], "terms array<int>, weights array<double>")
    basis = leading_directions(rows, 37, 10)
    right = np.linalg.svd(matrix)[2][:4]
    assert basis.shape[1] == 4 and np.allclose(basis @ basis.T, right.T @ right, atol=1e-6)


def test_made_up_documents(spark, documents):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    filler = [word() for _ in range(3000)]
    items = {k: [word() for _ in range(20 + 15 * k)] for k in range(6)}
    near = list(items[2])
    near[5:7], near[11] = ["other", "words"], "here"
    question = "Which river runs through the old town of Example and then on to the sea? The Silver Brook"
    text = lambda start, words: " ".join(filler[start:start + 150] + words + filler[start + 150:start + 400])
    rows = [(1, text(0, items[1])), (2, text(500, near).upper()), (3, text(900, items[5])), (4, text(50, items[3][:10])),
            (5, " ".join(items[0])), (6, text(10, [])), (7, None), (8, ""), (5, " ".join(items[0])),
            (9, question), (10, question.replace("Silver Brook", "Long Canal")), (11, "filler " * 60_000 + " ".join(items[4]))]
    benchmark = spark.createDataFrame([(k, " ".join(v), 1) for k, v in items.items()] + [
        (20, question, 1), (21, None, 1), (22, "", 1), (None, "no id", 1), (0, " ".join(items[0]), 1)], "item_id bigint, text string, doc_id int")
    found = contaminated(documents(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (3, 5), (5, 0), (5, 0), (9, 20), (11, 4)]
    assert contaminated(documents([]), benchmark).count() == 0
    assert contaminated(documents(rows), benchmark.limit(0)).count() == 0


def test_finds_all_copies_in_stored_documents(spark, sf_dir):
    plain = lambda t: f" {' '.join(re.findall(r'[^\W_]+', t.lower()))} "
    items = [(r.item_id, plain(r.text)) for r in spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")).collect()]
    texts = [(r.doc_id, plain(r.text)) for r in spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).collect()]
    expected = {(d, i) for d, text in texts for i, item in items if item in text}
    found = {(r.doc_id, r.item_id) for r in document_contamination(spark, sf_dir).collect()}
    assert expected and expected <= found and len(found - expected) <= len(expected) // 50
