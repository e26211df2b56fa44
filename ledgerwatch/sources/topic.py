"""The transaction topic: raw records and their decoded JSON messages.

A record carries the columns of Spark's Kafka source under the names the
ingest service stored them with (``msg_partition``, ``msg_offset``,
``msg_key``, ``msg_value``, ``msg_time``). Messages are decoded against an
explicit schema in which every field is text, so nothing is inferred and the
cleaning step decides how each value is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.columns import computed_once

# The keys of a transaction message, in the order they are published.
MESSAGE_FIELDS = [
    "transaction_id", "timestamp", "type", "amount", "sender_id",
    "sender_balance_before", "sender_balance_after", "receiver_id",
    "receiver_balance_before", "receiver_balance_after", "is_fraud",
    "fraud_pattern", "source",
]

MESSAGE_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in MESSAGE_FIELDS])

LABEL_SCHEMA = T.StructType([T.StructField("is_fraud", T.BooleanType())])

# A JSON string, or a number (also NaN and infinities) with nothing of its kind after it.
STRING_OR_NUMBER = (r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
                    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![0-9.eE+-])|NaN|[+-]?Infinity)")

RECORD_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("msg_time", T.TimestampType()),
])


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read stored topic records with their fixed schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset): a redelivered copy of a record counts once."""
    return records.dropDuplicates(["msg_partition", "msg_offset"])


def exact_numbers(raw: Column) -> Column:
    """JSON text with every number in quotes, so that parsing keeps its characters."""
    return F.regexp_replace(raw, STRING_OR_NUMBER, '"$1$2"')


def decode(records: DataFrame) -> DataFrame:
    """Decode each record's value into text message fields.

    Adds ``kafka_partition``, ``kafka_offset``, ``kafka_key``, ``broker_time``,
    ``raw`` (the value as text), ``parse_ok``, the 13 message fields as text and
    ``label`` (the JSON boolean ``is_fraud``, else null). When the value is not
    valid UTF-8 or not one JSON object, ``parse_ok`` is false and every message
    field is null.
    """
    raw = F.col("msg_value").cast("string")
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    # Within brackets, anything before or after the one object is an error or a second element.
    alone = F.from_json(F.concat(F.lit("["), exact_numbers(F.col("raw")), F.lit("]")), T.ArrayType(MESSAGE_TEXT_SCHEMA), strict)
    parsed = records.select(
        F.col("msg_partition").alias("kafka_partition"),
        F.col("msg_offset").alias("kafka_offset"),
        F.col("msg_key").cast("string").alias("kafka_key"),
        F.col("msg_time").alias("broker_time"),
        F.when(F.is_valid_utf8(raw), raw).alias("raw"),
    ).withColumn("_all", alone)
    ok = (F.size("_all") == 1) & F.get("_all", F.lit(0)).isNotNull() & F.col("raw").rlike(r"^\s*\{")
    parsed = parsed.withColumn("parse_ok", F.coalesce(ok, F.lit(False))).withColumn(
        "_m", F.when(F.col("parse_ok"), F.get("_all", F.lit(0))))
    # Only a bare true or false is a label; the same word as a string is text. Without such a string
    # or an escaped one anywhere in the message, the word is bare.
    word = F.col("_m.is_fraud")
    quoted = F.contains("raw", F.lit('"true"')) | F.contains("raw", F.lit('"false"')) | F.contains("raw", F.lit("\\"))
    label = F.when(word.isin("true", "false"), F.when(quoted, F.from_json("raw", LABEL_SCHEMA, strict)["is_fraud"]).otherwise(word == "true"))
    return computed_once(parsed, ["kafka_partition", "kafka_offset", "kafka_key", "broker_time", "raw"], [
        F.col("parse_ok"), *(F.col(f"_m.{n}").alias(n) for n in MESSAGE_FIELDS), label.alias("label")])


DECODED_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_key", "broker_time", "parse_ok",
                   *MESSAGE_FIELDS]


def decode_messages(records: DataFrame) -> DataFrame:
    """Distinct records decoded to the published message columns."""
    return decode(distinct_records(records)).select(*DECODED_COLUMNS)
