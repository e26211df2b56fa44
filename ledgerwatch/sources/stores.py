"""Schemas and readers of the three stores and the account graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerwatch.operators.io import read_parquet_or_empty

S, D, L, I, B, TS = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


TX_STORE_SCHEMA = _schema(
    ("transaction_id", S), ("timestamp", TS), ("type", S), ("amount", D), ("sender_id", S),
    ("sender_balance_before", D), ("sender_balance_after", D), ("receiver_id", S),
    ("receiver_balance_before", D), ("receiver_balance_after", D), ("source", S),
    ("kafka_partition", I), ("kafka_offset", L), ("created_at", TS))

ALERT_STORE_SCHEMA = _schema(
    ("transaction_id", S), ("timestamp", TS), ("sender_id", S), ("receiver_id", S), ("amount", D),
    ("confidence", D), ("reason", S), ("rf_score", D), ("xgb_score", D), ("iso_flag", B),
    ("is_fraud_label", B), ("fraud_pattern", S), ("graph_pattern", S), ("created_at", TS))

EDGE_SCHEMA = _schema(
    ("transaction_id", S), ("src_id", S), ("dst_id", S), ("amount", D), ("timestamp", TS),
    ("type", S), ("flagged", B), ("fraud_pattern", S), ("source", S))

SCAN_LOG_SCHEMA = _schema(
    ("scan_id", L), ("cycles_found", I), ("communities_found", I), ("bursts_found", I),
    ("hubs_found", I), ("scanned_at", TS))

ACCOUNT_SCHEMA = _schema(("account_id", S))

SCHEMAS = {"tx_store": TX_STORE_SCHEMA, "alert_store": ALERT_STORE_SCHEMA,
           "sent_edges": EDGE_SCHEMA, "scan_runs": SCAN_LOG_SCHEMA}


def read_store(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A store table by name; empty with the right schema before its first write."""
    return read_parquet_or_empty(spark, path, SCHEMAS[name])
