"""Kept lines against a comparison of all lines in plain Python."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from ledgerwatch.llm.repeated_lines import document_lines, kept_text, line_bitmaps


def expected(rows):
    """(doc_id, lines, dropped lines, remaining text) of each row; ids are unique or null once."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    rank = {i: -1 if i is None else i for i, _ in rows}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(rank[i])
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == rank[i]]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r))


def results(table):
    found = line_bitmaps(table).withColumnRenamed("doc_id", "id")
    joined = table.withColumn("text", F.coalesce("text", F.lit(""))).join(
        found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_key")))
    return by_id(tuple(r) for r in joined.select("doc_id", "n_lines", "n_dropped", kept_text(F.col("text"), F.col("keep"))).collect())


def made_up_rows():
    pick = random.Random(7)
    common = "Shared by nearly all of these invented documents"
    lines = [common, f"  {common.upper()}\r", *(f"invented line number {k} that is long enough to count" for k in range(40)),
             "short", "", "É" * 40, "é" * 40, "x" * 39, f"{'x' * 39} "]
    rows = [(i, "\n".join([common] * (i % 4) + pick.choices(lines, k=pick.randrange(1, 30)))) for i in range(1, 120)]
    return [*rows, (None, common), (500, None), (501, ""), (502, "\n\n"), (503, f"{common}\n" * 5000)]


def test_matches_a_comparison_of_all_lines(spark, documents):
    rows = made_up_rows()
    assert results(documents(rows)) == by_id(expected(rows))


def test_runs_that_span_many_ranges(spark, documents):
    wanted, before = made_up_rows(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert results(documents(wanted)) == by_id(expected(wanted))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_rows_that_repeat_an_id_count_as_one_document(spark, documents):
    line = "this invented line has more than forty characters"
    rows = [(1, line), (1, line), (1, f"{line}\nmore"), (2, line), (3, line), (4, line)]
    assert {r.n_dropped for r in line_bitmaps(documents(rows)).collect()} == {0}
    found = line_bitmaps(documents([*rows, (5, line)])).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped) for r in found) == [(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1), (5, 1, 0)]


def test_empty_table(spark, documents):
    assert line_bitmaps(documents([])).count() == 0


def test_matches_stored_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()]
    wanted = sorted((i, n, dropped, sha256(text.encode()).hexdigest()) for i, n, dropped, text in expected(rows))
    assert sorted(tuple(r) for r in document_lines(spark, small_dir).collect()) == wanted
    assert any(r[2] for r in wanted)
