"""Validation and cleaning of decoded messages.

Validation applies fixed rules in order and keeps the first failure as
``reject_reason``. Valid records become typed transactions; rejected ones go to
a quarantine together with their raw value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import (
    AMOUNT_SCALE, computed_once, encode_type, is_finite, parse_event_time, to_double_if_decimal,
)

# Fields a message must carry, in the order they are checked.
REQUIRED_FIELDS = [
    "transaction_id", "type", "amount", "sender_id", "sender_balance_before",
    "sender_balance_after", "receiver_id", "receiver_balance_before", "receiver_balance_after",
]

MONEY_FIELDS = ["amount", "sender_balance_before", "sender_balance_after",
                "receiver_balance_before", "receiver_balance_after"]

CLEAN_COLUMNS = [
    "kafka_partition", "kafka_offset", "transaction_id", "event_time", "type", "type_encoded",
    "amount", "amount_norm", "sender_id", "sender_balance_before", "sender_balance_after",
    "receiver_id", "receiver_balance_before", "receiver_balance_after", "is_fraud",
    "fraud_pattern", "source",
]


def with_reject_reason(decoded: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first failing rule, or null for a valid record."""
    df = computed_once(decoded, decoded.columns, [to_double_if_decimal(F.col(f)).alias(f"_n_{f}") for f in MONEY_FIELDS])
    reason = F.when(~F.col("parse_ok"), F.lit("malformed"))
    for field in REQUIRED_FIELDS:
        reason = reason.when(F.col(field).isNull(), F.lit(f"missing:{field}"))
    all_finite = None
    for f in MONEY_FIELDS:
        ok = is_finite(F.col(f"_n_{f}"))
        all_finite = ok if all_finite is None else (all_finite & ok)
    reason = (reason.when(~all_finite, F.lit("not_numeric"))
                    .when(F.col("_n_amount") < 0, F.lit("negative_amount"))
                    .when(encode_type(F.col("type")).isNull(), F.lit("unknown_type")))
    return df.withColumn("reject_reason", reason)


def validate_messages(decoded: DataFrame) -> DataFrame:
    """Position, transaction id and first validation failure of every record."""
    return with_reject_reason(decoded).select(
        "kafka_partition", "kafka_offset", "transaction_id", "reject_reason")


def _clean_projection(df: DataFrame) -> DataFrame:
    return df.select(
        "kafka_partition", "kafka_offset", "transaction_id",
        parse_event_time(F.col("timestamp")).alias("event_time"),
        "type",
        encode_type(F.col("type")).cast("int").alias("type_encoded"),
        F.col("_n_amount").alias("amount"),
        (F.col("_n_amount") / F.lit(AMOUNT_SCALE)).alias("amount_norm"),
        "sender_id",
        F.col("_n_sender_balance_before").alias("sender_balance_before"),
        F.col("_n_sender_balance_after").alias("sender_balance_after"),
        "receiver_id",
        F.col("_n_receiver_balance_before").alias("receiver_balance_before"),
        F.col("_n_receiver_balance_after").alias("receiver_balance_after"),
        F.col("label").alias("is_fraud"),
        "fraud_pattern",
        F.coalesce(F.col("source"), F.lit("unknown")).alias("source"),
        # Kept for downstream sinks: arrival time and the message's own time text.
        "broker_time", F.col("timestamp").alias("timestamp_text"),
    )


def split_valid(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean transactions with arrival columns, quarantined records)."""
    checked = with_reject_reason(decoded)
    valid = _clean_projection(checked.filter(F.col("reject_reason").isNull()))
    rejected = checked.filter(F.col("reject_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "broker_time", "reject_reason",
        F.col("raw").alias("raw_value"))
    return valid, rejected


def clean_transactions(decoded: DataFrame) -> DataFrame:
    """Typed, encoded and normalised transactions, one per valid record."""
    return split_valid(decoded)[0].select(*CLEAN_COLUMNS)


def validation_stats(decoded: DataFrame) -> DataFrame:
    """Records seen, dropped by validation and kept, in one pass."""
    checked = with_reject_reason(decoded)
    return checked.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("dropped"),
    ).select("total", "dropped", (F.col("total") - F.col("dropped")).alias("valid"))


def label_counts(df: DataFrame, feed: str, label_col: str = "is_fraud") -> DataFrame:
    """Rows, labelled-fraud rows and fraud percent of one feed."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label_col) == F.lit(True)).alias("fraud_rows"),
    ).select(
        F.lit(feed).alias("feed"), "rows", "fraud_rows",
        F.coalesce(F.round(F.try_divide(F.col("fraud_rows") * 100.0, F.col("rows")), 3),
                   F.lit(0.0)).alias("fraud_pct"))
