"""Ensemble decisions, evaluation metrics and history parsing on small known cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from ledgerwatch.operators.metrics import (
    average_precision, classification_report, roc_auc, threshold_metrics,
)
from ledgerwatch.sources.history import HISTORY_SCHEMA, history_row_range, paysim_ingest

F3 = [(0.50, 0.10, False, True, 0.5, "RandomForest(0.50)"),
      (0.49, 0.49, False, False, 0.49, "none"),
      (0.10, 0.30, True, True, 0.3, "IsolationForest(anomaly)"),
      (0.10, 0.29, True, False, 0.3, "none"),
      (0.90, 0.80, True, True, 0.9, "RandomForest(0.90) + XGBoost(0.80) + IsolationForest(anomaly)"),
      (0.125, 0.2, False, False, 0.2, "none"),
      (0.6251, 0.125, False, True, 0.6251, "RandomForest(0.63)")]


@pytest.fixture()
def f8(spark):
    rows = [("random_forest", 0, 0.1), ("random_forest", 0, 0.4), ("random_forest", 1, 0.35),
            ("random_forest", 1, 0.8)]
    return spark.createDataFrame(rows, "model string, label int, score double").withColumn(
        "pred", (F.col("score") >= 0.5).cast("int"))


def test_threshold_metrics_example(f8):
    r = threshold_metrics(f8).first()
    assert (r.tn, r.fp, r.fn, r.tp, r.precision, r.recall, r.f1) == (2, 0, 1, 1, 1.0, 0.5, 0.6667)


def test_curves_example(f8):
    assert roc_auc(f8).first().roc_auc == 0.75
    assert average_precision(f8).first().pr_auc == 0.8333


def test_curves_with_ties_and_one_class(spark):
    rows = [("m", 1, 0.5), ("m", 0, 0.5), ("m", 1, 0.9), ("m", 0, 0.1), ("one", 1, 0.3)]
    votes = spark.createDataFrame(rows, "model string, label int, score double").withColumn("pred", F.lit(1))
    auc = {r.model: r.roc_auc for r in roc_auc(votes).collect()}
    assert auc["m"] == 0.875 and auc["one"] is None
    ap = {r.model: r.pr_auc for r in average_precision(votes).collect()}
    assert ap["m"] == pytest.approx(round(0.5 * 1.0 + 0.5 * (2 / 3), 4))


def test_classification_report_rows(f8):
    got = {r.row: r for r in classification_report(f8).collect()}
    assert got["Fraud"].precision == 1.0 and got["Fraud"].recall == 0.5 and got["Fraud"].support == 2
    assert got["Normal"].recall == 1.0 and got["Normal"].precision == 0.6667
    assert got["accuracy"].f1 == 0.75 and got["accuracy"].precision is None
    assert got["macro avg"].support == 4


def _lines(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_paysim_parsing_rules(spark):
    good = ["1", "TRANSFER", "100.5", " C1 ", "200", "99.5", "C2", "0", "100.5", "1", "0"]
    rows = [(0, *good),
            (1, "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest",
             "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"),
            (2, *good[:2], "1,000.00", *good[3:]),
            (3, *good[:4], "1.5e3", *good[5:]),
            (4, "2", "CASH OUT", *good[2:]),
            (5, *good[:9], None, None)]
    got = {r.seq: r for r in paysim_ingest(_lines(spark, rows)).collect()}
    assert sorted(got) == [0, 3, 4]
    assert got[0].transaction_id == "paysim-0" and got[0].sender_id == " C1 " and got[0].is_fraud
    assert got[3].sender_balance_before == 1500.0
    assert got[4].type == "cash out"
    window = history_row_range(_lines(spark, rows), skip_rows=1, max_rows=3).collect()
    assert sorted(r.seq for r in window) == [3]
