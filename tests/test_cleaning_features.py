"""Decode, validation, cleaning and history features against plain-Python rules."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.cleaning import split_valid, validate_messages, validation_stats
from ledgerwatch.operators.features import feature_vector
from ledgerwatch.sources.topic import decode, distinct_records, read_topic
from tests import brute


def _records(path):
    rows = duckdb.sql(f"select msg_partition, msg_offset, msg_value from '{path}'").fetchall()
    seen = {}
    for p, o, v in rows:
        seen.setdefault((p, o), v)
    return seen


@pytest.fixture(scope="module")
def topic_path(sf_dir):
    return os.path.join(sf_dir, "tx_messages.parquet")


def test_reject_reasons_match_rules(spark, topic_path):
    expected = {k: brute.reject_reason(brute.parse(v)) for k, v in _records(topic_path).items()}
    dec = decode(distinct_records(read_topic(spark, topic_path)))
    got = {(r.kafka_partition, r.kafka_offset): r.reject_reason
           for r in validate_messages(dec).collect()}
    assert got == expected


def test_validation_stats_add_up(spark, topic_path):
    dec = decode(distinct_records(read_topic(spark, topic_path)))
    row = validation_stats(dec).collect()[0]
    assert row.total == row.dropped + row.valid
    assert row.total == len(_records(topic_path))


def test_event_time_and_labels(spark, topic_path):
    recs = _records(topic_path)
    dec = decode(distinct_records(read_topic(spark, topic_path)))
    valid, _ = split_valid(dec)
    rows = valid.select("kafka_partition", "kafka_offset", "event_time", "is_fraud", "source").collect()
    assert rows
    for r in rows:
        obj = brute.parse(recs[(r.kafka_partition, r.kafka_offset)])
        exp = brute.event_time(obj.get("timestamp"))
        if exp is None:
            assert r.event_time is None
        else:
            assert abs(r.event_time.timestamp() - exp.timestamp()) < 1e-5
        label = obj.get("is_fraud")
        assert r.is_fraud == (label if isinstance(label, bool) else None)
        assert r.source == (obj.get("source") if obj.get("source") is not None else "unknown")


@pytest.mark.parametrize("range_size", [4, 1 << 16])
def test_history_features_match_brute_force(spark, topic_path, range_size):
    dec = decode(distinct_records(read_topic(spark, topic_path)))
    valid, _ = split_valid(dec)
    base = valid.select("kafka_partition", "kafka_offset", "sender_id", "amount",
                        F.coalesce(F.unix_micros("event_time") / 1e6, F.lit(0.0)).alias("ep")).collect()
    expected = brute.history_features(
        [(r.sender_id, (r.kafka_partition, r.kafka_offset), r.amount, r.ep) for r in base])
    got = feature_vector(valid, range_size=range_size).select(
        "kafka_partition", "kafka_offset", "sender_tx_count", "sender_avg_amount",
        "sender_max_amount", "sender_tx_frequency").collect()
    assert len(got) == len(expected)
    for r in got:
        c, mean, mx, freq = expected[(r.kafka_partition, r.kafka_offset)]
        assert r.sender_tx_count == c
        assert math.isclose(r.sender_avg_amount, mean, rel_tol=1e-5, abs_tol=1e-9)
        assert math.isclose(r.sender_max_amount, mx, rel_tol=1e-5, abs_tol=1e-9)
        assert math.isclose(r.sender_tx_frequency, freq, rel_tol=1e-4, abs_tol=1e-6)
