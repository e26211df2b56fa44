"""Neighbour search against all pairs, and edited copies against plain Python."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from ledgerwatch.llm.fingerprints import edited_likeness, neighbours, text_fingerprints
from ledgerwatch.session import Stages


def test_finds_every_neighbour_within_radius(spark):
    draw = random.Random(1)
    values = []
    for _ in range(30):
        base = draw.getrandbits(128)
        values.append(base)
        values += [base ^ sum(1 << k for k in draw.sample(range(128), draw.randint(0, 9))) for _ in range(6)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = [(signed(v >> 64), signed(v & (1 << 64) - 1)) for v in values]
    table = spark.createDataFrame(rows, "high bigint, low bigint")
    for radius in (3, 6):
        expected = {(a, b) for a, x in zip(rows, values, strict=True) for b, y in zip(rows, values, strict=True)
                    if (x ^ y).bit_count() <= radius}
        found = neighbours(table, table, radius).collect()
        assert {((r.high, r.low), (r.near_high, r.near_low)) for r in found} == expected and len(found) == len(expected)


def test_fingerprints_of_close_and_odd_texts(spark, documents):
    words = [f"word{k * k}" for k in range(300)]
    rows = [(1, " ".join(words)), (2, "  ".join(words).upper()), (3, " ".join(words[:-5])), (4, " ".join(words[::-1][:150])),
            (5, None), (6, ""), (7, " \n"), (8, "a a a"), (9, "x" * 200_000)]
    out = {r.doc_id: (r.high % 2**64) << 64 | r.low % 2**64
           for r in text_fingerprints(documents(rows), ["doc_id"]).collect()}
    assert out[1] == out[2] and out[5] == out[6] == out[7] == 0
    assert (out[1] ^ out[3]).bit_count() < 20 < (out[1] ^ out[9]).bit_count()


def test_edited_copies(spark, documents):
    rows = [(1, "abcdef"), (5, "ÉÀü€xyz"), (3, ""), (9, None), (7, "q"), (None, "last one"), (5, "ÉÀü€xyz"), (20, "long " * 9000)]
    stages = Stages(spark, "test")
    out = edited_likeness(documents(rows), stages).collect()
    order = ["long " * 9000, "", "q", "ÉÀü€xyz", "", "abcdef", "last one"]
    expected = []
    for text, after in zip(order, order[1:] + order[:1], strict=True):
        third = len(text) // 3
        expected.append((len(text), hashlib.sha256((text[:len(text) - third] + after[:third]).encode()).hexdigest()))
    assert len(out) == len(rows) and {(r.n_chars, r.edited_sha256) for r in out} == set(expected)
    assert edited_likeness(documents([]), stages).count() == 0
    alone = edited_likeness(documents([(4, "only text")]), stages).withColumn("same", F.col("high") == F.col("next_high")).first()
    assert alone.same and alone.n_chars == 9
    stages.close()


def test_no_side_of_a_join_passes_through_the_driver(spark, documents):
    stages = Stages(spark, "test")
    found = edited_likeness(documents([(1, "one text"), (2, "another text")]), stages)
    for table in (found, neighbours(found, found)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
    stages.close()
