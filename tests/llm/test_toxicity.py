"""Restored words, score contract on odd rows, and held-out accuracy."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa

from ledgerwatch.llm.deobfuscation import disguised, letter_model, restore
from ledgerwatch.llm.toxicity import document_toxicity, score_toxicity

CLEAN = ["the weather is fine today", "a quiet morning in the garden", "we met at the station"]


def test_restores_disguised_words(spark, documents):
    costs = letter_model(documents([(k, "you silly monster and other monsters of silliness") for k in range(20)]))
    for written in ("m0nster", "mon5ter", "monst3r", "m o n s t e r", "monsteeeeer", "m.o.n.s.t.e.r", "MON$TER", "mon573r"):
        assert restore(written, costs) == "monster"


def test_finds_disguised_runs():
    words, texts = disguised(pa.array(["plain text 2024", None, "a m0n$ter, sooo s i l l y", "x 1 2 3 4"]))
    assert sorted(zip(words, texts.tolist(), strict=True)) == [
        ("m0n$ter", 2), ("s i l l y", 2), ("sooo", 2), ("x 1 2 3 4", 3)]
    # Disguised endings and short spaced words, but no punctuation after a word and no plain numbers.
    words, texts = disguised(pa.array(["idio7 ki11 a$$", "really! why + 2024 $5", "s a d day"]))
    assert sorted(zip(words, texts.tolist(), strict=True)) == [("a$$", 0), ("idio7", 0), ("ki11", 0), ("s a d", 2)]


def test_scores_made_up_rows(spark, documents):
    # Made-up labelled texts: the toxic ones say "monster".
    rows = [(k, CLEAN[k % 3] + (" you monster" if k % 4 == 0 else "")) for k in range(400)]
    rows += [(1000, "you m0n5ter"), (1001, ""), (1002, None), (1003, "fine " * 50000), (None, "you monster"), (3, CLEAN[0])]
    labels = spark.createDataFrame([(k, int(k % 4 == 0), 1) for k in range(400)] + [(5, None, 1), (None, 1, 1)],
                                   "doc_id bigint, toxic int, text int")
    out = score_toxicity(documents(rows), labels).collect()
    assert len(out) == len(rows)
    by_id = {r.doc_id: r for r in out}
    assert by_id[1000].predicted == by_id[None].predicted == by_id[8].predicted == 1
    assert by_id[1001].score == by_id[1002].score and by_id[1003].predicted == 0
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in out)


def test_empty_tables(spark, documents):
    no_labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert score_toxicity(documents([]), no_labels).count() == 0
    assert {r.predicted for r in score_toxicity(documents([(1, "a"), (2, None)]), no_labels).collect()} == {0}


def test_held_out_accuracy(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.1")  # smaller tables hold too few held-out toxic documents
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet")).select("doc_id", "toxic")
    rows = document_toxicity(spark, sf_dir).filter("held_out").join(labels, "doc_id").collect()
    toxic = [r.score for r in rows if r.toxic == 1]
    clean = [r.score for r in rows if r.toxic == 0]
    wins = sum((t > c) + 0.5 * (t == c) for t in toxic for c in clean)
    assert wins / (len(toxic) * len(clean)) > 0.9
