"""Rates reach their targets, and memberships follow the labels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm.mixing import TARGETS, document_mix, document_rates, language_and_quality, mix_documents


def test_rates_meet_targets(spark):
    rows = [(10 + k % 7, [0.9, 0.1, 0.0]) for k in range(60)] + [(50, [0.2, 0.7, 0.1])] * 20 + [(5, [0.0, 0.3, 0.7])] * 9
    judged = spark.createDataFrame(rows, "tokens bigint, domains array<double>").repartition(3)
    for targets in ([0.2, 0.5, 0.3], [0.6, 0.3, 0.1]):
        out = judged.withColumn("rate", document_rates(judged, targets)).collect()
        total = sum(r.tokens for r in out)
        shares = [sum(r.rate * r.tokens * r.domains[d] for r in out) / total for d in range(3)]
        assert min(r.rate for r in out) >= 0 and shares == pytest.approx(targets, abs=1e-3)


def test_odd_rows(spark, documents):
    labelled = spark.createDataFrame([(1, "a"), (2, "b"), (None, "a"), (3, None), (4, "other")], "doc_id bigint, domain string")
    rows = [(1, "x x y " * 20), (2, "z q " * 20), (3, None), (4, ""), (5, "x y"), (5, "x y"), (None, "z"), (7, "q z " * 50_000)]
    out = mix_documents(documents(rows), labelled, {"a": 0.5, "b": 0.5}).collect()
    domain = {r.doc_id: r.domain for r in out}
    assert len(out) == len(rows) and domain[5] == "a" and domain[7] == "b" and all(r.rate >= 0 for r in out)
    assert mix_documents(documents([]), labelled, {"a": 0.5, "b": 0.5}).count() == 0
    assert {r.rate > 0 for r in mix_documents(documents(rows[:2]), labelled.limit(0), {"a": 0.5, "b": 0.5}).collect()} == {True}


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    mixed = document_mix(spark, folder)
    assert mixed.count() == documents.count()
    known = language_and_quality(documents, labels).withColumnRenamed("domain", "true")
    right = mixed.join(known, "doc_id").agg(F.avg((F.col("domain") == F.col("true")).cast("int"))).first()[0]
    assert right > 0.8
    share = mixed.agg(F.sum(F.col("rate") * F.col("tokens")) / F.sum("tokens")).first()[0]
    assert share == pytest.approx(sum(TARGETS.values()), abs=0.02)
