"""Decoded message text against the raw JSON characters."""

from __future__ import annotations

import datetime
import json
import os

from ledgerwatch.operators.cleaning import split_valid
from ledgerwatch.sources.topic import MESSAGE_FIELDS, RECORD_SCHEMA, decode, distinct_records, read_topic


class Number(str):
    """A number's own characters."""


def expected(value):
    """The message fields as text, or None where the value is not one JSON object."""
    try:
        found = json.loads(value.decode(), parse_float=Number, parse_int=Number, parse_constant=Number)
    except (ValueError, AttributeError):
        return None
    if not isinstance(found, dict):
        return None
    show = lambda x: x if x is None or isinstance(x, str) else json.dumps(x)
    return [show(found.get(n)) for n in MESSAGE_FIELDS]


def test_keeps_number_text(spark):
    # Made-up messages, most of them broken on purpose.
    values = ['{"amount": 12.50, "timestamp": 1769927371.112, "is_fraud": true}', '{"amount": 12345678.9}', '{"amount":1e5}',
              '{"amount": "12.50", "is_fraud": "true"}', '{"amount": NaN}', '{"amount": -0.0, "source": null}',
              '{"source": "a \\\\"b\\\\": 5, {c} 1.50"}', '{"source": "x\\\\\\\\", "amount": 7}', '{"a":1} {"a":2}', '{"a":1},{"a":2}',
              '{"a":1}}', "{'a': 1}", '{"amount": 1}\n', ' {"amount": 2} ', '{"amount": 01}', '{"amount": 1.2.3}', '{"amount": 1', '[]',
              '[{"amount": 1}]', '5', '', '{}', '{"amount": 1} x', '{"amount": 12345678901234567890.123456789}', '{"memo": {"amount": 3}}']
    values = [v.replace('\\\\', '\\').encode() for v in values] + [b'{"source": "\xff"}', None]
    now = datetime.datetime(2026, 1, 1)
    rows = spark.createDataFrame([(k, 0, None, v, now) for k, v in enumerate(values)], RECORD_SCHEMA)
    for r in decode(rows).collect():
        fields = expected(values[r.kafka_offset])
        assert r.parse_ok == (fields is not None), values[r.kafka_offset]
        assert [r[n] for n in MESSAGE_FIELDS] == (fields or [None] * len(MESSAGE_FIELDS)), values[r.kafka_offset]
        assert r.label == (True if r.kafka_offset == 0 else None)


def test_stored_messages(spark, sf_dir):
    records = distinct_records(read_topic(spark, os.path.join(sf_dir, "tx_messages.parquet")))
    raw = {(r.msg_partition, r.msg_offset): r.msg_value for r in records.collect()}
    rows = decode(records).collect()
    assert len(rows) == len(raw)
    wrong = [r for r in rows if ([r[n] for n in MESSAGE_FIELDS] if r.parse_ok else None)
             != expected(raw[r.kafka_partition, r.kafka_offset])]
    assert not wrong, wrong[:2]


def test_only_bare_words_are_labels(spark):
    # Made-up messages.
    values = {'{"is_fraud": true}': True, '{"is_fraud": false, "source": "true"}': False, '{"is_fraud": "false"}': None,
              r'{"is_fraud": "tr\u0075e"}': None, r'{"is_fraud": false, "source": "\\"}': False, '{"is_fraud": 1}': None}
    now = datetime.datetime(2026, 1, 1)
    rows = spark.createDataFrame([(k, 0, None, v.encode(), now) for k, v in enumerate(values)], RECORD_SCHEMA)
    assert [r.label for r in decode(rows).orderBy("kafka_offset").collect()] == list(values.values())


def test_filters_do_not_parse_again(spark):
    rows = spark.createDataFrame([], RECORD_SCHEMA)
    plan = split_valid(decode(rows))[0].select("kafka_offset", "amount")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType") == 1
