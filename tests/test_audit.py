"""Audits of the stores, on small made-up tables with one planted case for each issue."""

from __future__ import annotations

import statistics
from datetime import datetime, timedelta

from ledgerwatch.operators import audit
from ledgerwatch.session import Stages

START = datetime(2026, 2, 1)
MESSAGE = ("transaction_id string, kafka_partition int, kafka_offset bigint, type string, amount double, sender_id string, "
           "receiver_id string, broker_time timestamp, event_time timestamp, is_fraud boolean, fraud_pattern string")
STORED = ("transaction_id string, kafka_partition int, kafka_offset bigint, type string, amount double, sender_id string, "
          "receiver_id string, created_at timestamp")
ALERT = "transaction_id string, graph_pattern string, created_at timestamp"


def _at(second: float) -> datetime:
    return START + timedelta(seconds=second)


def _message(name, offset, second=0, fraud=None, pattern=None, event=0.0, amount=5.0):
    return (name, 0, offset, "payment", amount, "C1", "M1", _at(second), None if event is None else _at(event), fraud, pattern)


def _stored(name, offset, kind="payment", amount=5.0, sender="C1", receiver="M1", second=100):
    return (name, 0, offset, kind, amount, sender, receiver, _at(second))


def test_each_issue_is_found(spark):
    names = ["right", "lost", "altered", "nan", "null", "moved", "twice", "pending"]
    messages = spark.createDataFrame([_message(n, k, 500 if n == "pending" else k) for k, n in enumerate(names)], MESSAGE)
    stored = spark.createDataFrame([
        _stored("right", 0), _stored("altered", 2, kind="synthetic", sender="c1"), _stored("nan", 3, amount=float("nan")),
        _stored("null", 4, receiver=None), _stored("moved", 99), _stored("twice", 6)], STORED)
    edges = spark.createDataFrame([(n,) for n in ["right", "altered", "nan", "null", "moved", "twice", "twice"]], "transaction_id string")
    alerts = spark.createDataFrame([("right", None, _at(1)), ("orphan", None, _at(1))], ALERT)
    found = [tuple(r) for r in audit.reconcile(messages, stored, alerts, edges).collect()]
    assert sorted(found, key=str) == sorted([
        ("lost", "not_stored", None), ("lost", "no_edge", None), ("altered", "differs", "type,sender_id"),
        ("nan", "differs", "amount"), ("null", "differs", "receiver_id"), ("moved", "no_message", None),
        ("twice", "repeated_edge", None), ("orphan", "alert_only", None)], key=str)
    # Nothing is due while the store is empty.
    assert {r.issue for r in audit.reconcile(messages, stored.limit(0), alerts, edges).collect()} == {"alert_only", "repeated_edge"}


def test_medians_equal_plain_python(spark):
    groups = {"odd": [5.0, 1.0, 9.0], "even": [4.0, 1.0, 1.0, 1e12], "ties": [2.0] * 7, "one": [3.5], "none": [None]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double").repartition(5)
    medians = {r.g: r.median for r in audit.group_medians(rows, "g", "v", Stages(spark, "medians")).collect()}
    assert medians == {g: statistics.median(v) for g, v in groups.items() if g != "none"}


def test_recall_counts_first_deliveries(spark):
    messages = spark.createDataFrame([
        _message("a", 0, 1, True, "ring", event=0.5), _message("b", 1, 2, True, "ring", event=1), _message("c", 2, 3, True, "ring", amount=7.5),
        _message("d", 3, 4, True, None, event=None), _message("e", 4, 5, False, "ring"), _message("e", 5, 6, True, "ring"),
        _message("late", 6, 900, True, "ring")], MESSAGE)
    stored = spark.createDataFrame([_stored("a", 0), _stored("b", 1), _stored("d", 3)], STORED)
    alerts = spark.createDataFrame([("a", "ring", _at(10)), ("b", None, _at(20)), ("d", None, _at(30))], ALERT)
    found = {r.pattern: tuple(r)[1:] for r in audit.detection_recall(messages, stored, alerts).collect()}
    assert found == {"ring": (3, 1, 2, 1, 0.6667, 7.5, 14.25), "unknown": (1, 0, 1, 0, 1.0, 0.0, None)}
